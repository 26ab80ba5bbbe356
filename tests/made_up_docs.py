"""Made-up feed documents for the tests: one valid document and variants
that each change one value, covering accepted oddities and every contract
rule. None of it is real feed data."""

import copy
import datetime as dt
import json


def valid_document():
    return {
        "network": {
            "id": "gotham-wheels",
            "name": "Gotham Wheels",
            "href": "/networks/example",
            "company": ["Example Co"],
            "location": {"city": "New York, NY", "country": "US", "latitude": 40.7, "longitude": -74.0},
            "stations": [
                {
                    "id": "a", "name": "First St", "latitude": 40.71, "longitude": -74.01,
                    "timestamp": "2024-01-22T09:58:00.123456+00:00Z", "free_bikes": 7, "empty_slots": 0,
                    "extra": {"uid": "101", "renting": 1, "returning": 0, "has_ebikes": True, "ebikes": 2,
                              "last_updated": 1705917480},
                },
                {
                    "id": "b", "name": "Second St", "latitude": 40.4, "longitude": -73.7,
                    "timestamp": "2024-01-22T04:59:00.000000-05:00", "free_bikes": 0, "empty_slots": 12,
                },
                {"id": "c", "name": "Third St", "latitude": 40.9, "longitude": -74.3, "free_bikes": 3, "empty_slots": 3},
            ],
        }
    }


_ABSENT = object()

# (where, key, value): where is "network", "location", "station" (station a)
# or "extra" (station a's extra); _ABSENT removes the key.
CHANGES = [
    ("root", "network", _ABSENT),
    ("network", "extra_key", 1),
    ("network", "id", "other"),
    ("network", "name", "The Gotham Wheels Co"),
    ("network", "name", "gotham wheels"),
    ("network", "company", [""]),
    ("network", "company", []),
    ("network", "company", ["x", 1]),
    ("network", "href", 5),
    ("location", "city", "New York"),
    ("location", "city", "New YorkNY"),
    ("location", "city", "New York City"),
    ("location", "city", "New York\n"),
    ("location", "country", "USA"),
    ("location", "country", "US\r"),
    ("location", "latitude", 41.5),
    ("network", "stations", []),
    ("network", "stations", [7]),
    ("network", "location", None),
    ("station", "id", " "),
    ("station", "id", ""),
    ("station", "id", 5),
    ("station", "id", _ABSENT),
    ("station", "latitude", 40.39),
    ("station", "latitude", 40.91),
    ("station", "longitude", "x"),
    ("station", "free_bikes", 0),
    ("station", "free_bikes", -1),
    ("station", "free_bikes", "7"),
    ("station", "free_bikes", True),
    ("station", "free_bikes", None),
    ("station", "free_bikes", 7.0),
    ("station", "timestamp", _ABSENT),
    ("station", "timestamp", "junk"),
    ("station", "timestamp", 1705917480),
    ("station", "timestamp", None),
    ("station", "timestamp", "\t2024-01-22 10:00:00\n"),
    ("station", "timestamp", "2024-01-22T10:00:00.123456789Z"),
    ("station", "timestamp", "10:00:00"),
    ("station", "timestamp", "None"),
    ("station", "timestamp", "nan"),
    ("station", "timestamp", ""),
    ("station", "timestamp", "2000-01-01T00:00:00"),
    ("station", "timestamp", "2100-01-01T00:00:00"),
    ("station", "timestamp", "1999-12-31T23:59:59"),
    ("station", "timestamp", "2100-01-01T00:00:01"),
    ("station", "timestamp", "2024-01-22"),
    ("station", "extra", _ABSENT),
    ("station", "extra", {}),
    ("station", "extra", None),
    ("station", "name", "  Padded Ü "),
    ("extra", "last_updated", 1000000000),
    ("extra", "last_updated", 999999999),
    ("extra", "has_ebikes", False),
    ("extra", "has_ebikes", 1),
    ("extra", "uid", 1),
    ("extra", "uid", 74.0),
    ("extra", "uid", "0"),
    ("extra", "uid", "0e1b3c4d-1111-2222-3333-444455556666"),
    ("extra", "uid", "-" * 36),
    ("extra", "uid", 0),
    ("extra", "uid", "abc"),
    ("extra", "uid", "0E1B3C4D-1111-2222-3333-444455556666"),
    ("extra", "uid", None),
    ("extra", "renting", "false"),
    ("extra", "renting", "0"),
    ("extra", "renting", ""),
    ("extra", "renting", None),
    ("extra", "renting", 2),
    ("extra", "renting", [1]),
    ("extra", "renting", {}),
    ("extra", "returning", _ABSENT),
    ("extra", "ebikes", "3"),
    ("extra", "ebikes", "x"),
    ("extra", "ebikes", "NaN"),
    ("extra", "payment", ["key"]),
]


def variants():
    """(label, body) pairs: the valid document, each change, odd bodies."""
    out = [("valid", json.dumps(valid_document()))]
    for where, key, value in CHANGES:
        doc = copy.deepcopy(valid_document())
        target = {
            "root": doc,
            "network": doc["network"],
            "location": doc["network"]["location"],
            "station": doc["network"]["stations"][0],
            "extra": doc["network"]["stations"][0]["extra"],
        }[where]
        if value is _ABSENT:
            target.pop(key, None)
        else:
            target[key] = value
        out.append((f"{where}.{key}={value!r}"[:60], json.dumps(doc, ensure_ascii=len(out) % 2 == 0)))
    out += [
        ("truncated", json.dumps(valid_document())[:-5]),
        ("trailing text", json.dumps(valid_document()) + " x"),
        ("two documents", json.dumps(valid_document()) + json.dumps(valid_document())),
        ("two comma documents", json.dumps(valid_document()) + "," + json.dumps(valid_document())),
        ("stray bracket", '{"network": 1}] , [2'),
        ("stray bracket and comma", '{"network": 1}, 0] ['),
        ("duplicate key", '{"network": {"id": "a", "id": "b"}}'),
        ("bare NaN", '{"network": NaN}'),
        ("array root", "[1, 2]"),
        ("empty", ""),
        ("padded", "  " + json.dumps(valid_document()) + "\n"),
    ]
    return out


def made_up_feed_rows():
    """Rows of a made-up feed_docs table, one per variant, plus one repeat."""
    base = dt.datetime(2024, 1, 22, 10, 0, 0)
    rows = []
    for i, (label, body) in enumerate(variants()):
        rows.append(("made-up", f"raw/station_status_{i:03d}.json", base + dt.timedelta(minutes=i), body))
    rows.append(rows[0])
    return rows
