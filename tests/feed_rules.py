"""A row-by-row Python statement of the feed-document rules.

Used only by the tests: it re-derives, with the standard ``json`` module and
plain Python, what the Spark jobs must return for a handful of documents.
"""

import datetime as dt
import hashlib
import json
import math
import re

NUMBER, STRING, OBJECT, ARRAY, BOOLEAN = "number", "string", "object", "array", "boolean"


def parse(body):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(body, object_pairs_hook=no_dupes, parse_constant=no_constants)
    except (ValueError, TypeError):
        return False, None


def json_type(v):
    if isinstance(v, bool):
        return BOOLEAN
    if isinstance(v, (int, float)):
        return NUMBER
    if isinstance(v, str):
        return STRING
    if isinstance(v, dict):
        return OBJECT
    if isinstance(v, list):
        return ARRAY
    return "null"


def between(low, high):
    return lambda v: ["minimum"] * (v < low) + ["maximum"] * (v > high)


def like(pattern):
    return lambda v: [] if re.search(pattern, v) else ["pattern"]


def filled(v):
    return [] if v else ["min_length"]


def some(v):
    return [] if v else ["min_items"]


def uid_form(v):
    digits_or_id = isinstance(v, str) and re.search(r"^([0-9]+|[a-f0-9\-]{36})$", v)
    return [] if digits_or_id or (json_type(v) == NUMBER and v >= 1) else ["any_of"]


NORTH, EAST, COUNT = between(40.4, 40.9), between(-74.3, -73.7), between(0, math.inf)

# What each place of a document must hold: a star marks an optional key, [] the items of a list.
PLACES = [
    ("network", OBJECT, None),
    ("network.id", STRING, like("^gotham-wheels$")),
    ("network.name", STRING, like("Gotham Wheels")),
    ("network.href", STRING, None),
    ("network.company", ARRAY, some),
    ("network.company[]", STRING, None),
    ("network.location", OBJECT, None),
    ("network.location.latitude", NUMBER, NORTH),
    ("network.location.longitude", NUMBER, EAST),
    ("network.location.city", STRING, like("^New York(,? ?NY)?$")),
    ("network.location.country", STRING, like("^US$")),
    ("network.stations", ARRAY, some),
    ("network.stations[]", OBJECT, None),
    ("network.stations[].id", STRING, filled),
    ("network.stations[].name", STRING, filled),
    ("network.stations[].latitude", NUMBER, NORTH),
    ("network.stations[].longitude", NUMBER, EAST),
    ("network.stations[].free_bikes", NUMBER, COUNT),
    ("network.stations[].empty_slots", NUMBER, COUNT),
    ("network.stations[].timestamp*", STRING, None),
    ("network.stations[].extra*", OBJECT, None),
    ("network.stations[].extra.uid", None, uid_form),
    ("network.stations[].extra.ebikes", NUMBER, COUNT),
    ("network.stations[].extra.has_ebikes", BOOLEAN, None),
    ("network.stations[].extra.last_updated", NUMBER, between(1_000_000_000, math.inf)),
]


def violations(body):
    """Every place that breaks a requirement; what lies below a value of the wrong type is not looked at."""
    ok, doc = parse(body)
    if not ok:
        return [("$", "malformed")]
    if json_type(doc) != OBJECT:
        return [("$", "type")]
    out, sound = [], {"": [("$", doc)]}
    for place, kind, test in PLACES:
        place, optional = place.removesuffix("*"), place.endswith("*")
        if place.endswith("[]"):
            values = [(f"{path}[{i}]", x) for path, v in sound[place[:-2]] for i, x in enumerate(v)]
        else:
            above, _, key = place.rpartition(".")
            holders = sound[above]
            values = [(f"{path}.{key}", v[key]) for path, v in holders if key in v]
            out += [(f"{path}.{key}", "required") for path, v in holders if key not in v and not optional]
        right = [(path, v) for path, v in values if kind is None or json_type(v) == kind]
        out += [(path, "type") for path, v in values if kind is not None and json_type(v) != kind]
        out += [(path, rule) for path, v in right if test for rule in test(v)]
        sound[place] = right
    return out


ISO = re.compile(
    r"^(?P<date>\d{4}-\d{2}-\d{2})"
    r"(?:[T ](?P<h>\d{2})(?::(?P<m>\d{2})(?::(?P<s>\d{2})(?:\.(?P<f>\d+))?)?)?)?"
    r"(?:(?P<sign>[+-])(?P<oh>\d{2})(?::?(?P<om>\d{2}))?)?$"
)
LOW = dt.datetime(2000, 1, 1)
HIGH = dt.datetime(2100, 1, 1)


def _parse_iso(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d = (int(x) for x in m["date"].split("-"))
    us = int((m["f"] + "000000")[:6]) if m["f"] else 0
    try:
        local = dt.datetime(y, mo, d, int(m["h"] or 0), int(m["m"] or 0), int(m["s"] or 0), us)
    except ValueError:
        return None
    if m["sign"]:
        off = dt.timedelta(hours=int(m["oh"]), minutes=int(m["om"] or 0))
        local = local - off if m["sign"] == "+" else local + off
    return local


def station_time(st):
    if "timestamp" not in st or st["timestamp"] is None:
        return "absent", None
    v = st["timestamp"]
    t = json_type(v)
    if t == NUMBER:
        return "numeric", None
    if t != STRING:
        return "unparseable", None
    text = v.strip().replace("Z", "")
    if text in ("", "None", "nan"):
        return "empty", None
    ts = _parse_iso(text)
    if ts is None:
        return "unparseable", None
    if not (LOW <= ts <= HIGH):
        return "out_of_range", ts
    return "ok", ts


def number(v):
    t = json_type(v)
    if t == NUMBER:
        return float(v)
    if t == STRING:
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return None if math.isnan(f) else f
    return None


def count(v):
    f = number(v)
    if f is None:
        return 0
    if f % 1:
        raise ValueError("fractional count")
    return int(f)


def truthy(v):
    if v is None:
        return False
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    return len(v) > 0


def uid_text(v):
    t = json_type(v)
    if t == "null":
        return None
    if t == STRING:
        return v
    if t == NUMBER:
        if float(v) % 1 == 0:
            return str(int(v))
        return json.dumps(v)
    return json.dumps(v)


def entries(row):
    """(doc, network, stations list) of a parseable row with a stations array."""
    ok, doc = parse(row["body"])
    if not ok or not isinstance(doc, dict):
        return None
    net = doc.get("network")
    if not isinstance(net, dict) or not isinstance(net.get("stations"), list):
        return None
    return doc, net, net["stations"]


def silver_rows(row):
    e = entries(row)
    out = []
    net = e[1]
    for st in e[2]:
        outcome, ts = station_time(st)
        if outcome != "ok":
            continue
        extra = st.get("extra") if isinstance(st.get("extra"), dict) else {}
        out.append((
            net.get("id"), net.get("name"), st.get("id"),
            number(st.get("latitude")) or 0.0, number(st.get("longitude")) or 0.0, ts,
            count(st.get("free_bikes")), count(st.get("empty_slots")),
            uid_text(extra.get("uid")) if "uid" in extra else None,
            truthy(extra.get("renting")), truthy(extra.get("returning")), truthy(extra.get("has_ebikes")),
            count(extra.get("ebikes")), row["fetched_at"],
        ))
    return out


def body_hash(body):
    return hashlib.sha256(body.encode("utf-8")).hexdigest()
