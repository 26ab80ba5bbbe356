"""Feed-document queries against a row-by-row Python statement of the rules,
on the real feed tables and on made-up documents covering every rule."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import velolake.plans.queries as Q
from tests import feed_rules as R
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from tests.made_up_docs import made_up_feed_rows
from velolake.operators.contract import format_violations
from velolake.plans.jobs import profile_feed


def _rows(folder):
    t = pq.read_table(os.path.join(folder, "feed_docs.parquet")).to_pylist()
    for r in t:
        r["fetched_at"] = r["fetched_at"].replace(tzinfo=None)
    return t


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd", "made_up"])
def feed(request, tmp_path_factory):
    if request.param == "made_up":
        folder = str(tmp_path_factory.mktemp("made_up"))
        rows = made_up_feed_rows()
        table = pa.table(
            {
                "source": [r[0] for r in rows],
                "snapshot_name": [r[1] for r in rows],
                "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
                "body": [r[3] for r in rows],
            }
        )
        pq.write_table(table, os.path.join(folder, "feed_docs.parquet"))
        return folder, _rows(folder)
    folder = os.path.join(data_dir(), request.param)
    return folder, _rows(folder)


def _doc_key(r):
    return (r["source"], r["snapshot_name"], r["fetched_at"])


def test_contract_violations(spark, feed):
    folder, rows = feed
    expected = [(*_doc_key(r), p, rule) for r in rows for p, rule in R.violations(r["body"])]
    assert_same_rows(spark_rows(Q.feed_contract_violations(spark, folder)), expected, "violations")


def test_violation_summary(spark, feed):
    folder, rows = feed
    groups = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        for _, rule in R.violations(r["body"]):
            g = groups[(r["source"], r["fetched_at"].date(), rule)]
            g[0] += 1
            g[1].add((r["snapshot_name"], r["fetched_at"], r["body"]))
    import datetime as dt

    expected = [(s, dt.datetime.combine(d, dt.time()), rule, n, len(docs)) for (s, d, rule), (n, docs) in groups.items()]
    assert_same_rows(spark_rows(Q.contract_violation_summary(spark, folder)), expected, "summary")


def test_bronze_and_quarantine_partition_input(spark, feed):
    folder, rows = feed
    import datetime as dt

    accepted = [r for r in rows if not R.violations(r["body"])]
    rejected = [r for r in rows if R.violations(r["body"])]
    bronze = spark_rows(Q.bronze_ingest(spark, folder))
    assert_same_rows(
        bronze,
        [(*_doc_key(r), dt.datetime.combine(r["fetched_at"].date(), dt.time()), r["body"]) for r in accepted],
        "bronze",
    )
    quarantine = spark_rows(Q.feed_quarantine(spark, folder))
    expected_q = []
    for r in rejected:
        v = R.violations(r["body"])
        expected_q.append((*_doc_key(r), r["body"], len(v), tuple(sorted({rule for _, rule in v}))))
    assert_same_rows(quarantine, expected_q, "quarantine")


def _canonical(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_canonical(x) for x in v]
    return {k: _canonical(x) for k, x in v.items()}


def _canonical_text(text):
    return json.dumps(_canonical(json.loads(text)), sort_keys=True)


def test_flatten_entries(spark, feed):
    folder, rows = feed
    expected = []
    for r in rows:
        e = R.entries(r)
        if e is None:
            continue
        _, net, stations = e
        nid = net.get("id") if isinstance(net.get("id"), str) else None
        nname = net.get("name") if isinstance(net.get("name"), str) else None
        for i, st in enumerate(stations):
            sid = st.get("id") if isinstance(st, dict) and isinstance(st.get("id"), str) else None
            expected.append((*_doc_key(r), i, nid, nname, sid, _canonical_text(json.dumps(st))))
    df = Q.flatten_station_entries(spark, folder)
    actual = [(*row[:7], _canonical_text(row[7])) for row in spark_rows(df)]
    expected = [(*e[:3], float(e[3]), *e[4:]) for e in expected]
    assert_same_rows(actual, expected, "entries")


def _object_entries(rows):
    for r in rows:
        e = R.entries(r)
        if e is None:
            continue
        for i, st in enumerate(e[2]):
            if isinstance(st, dict):
                yield r, i, st


def test_time_normalize(spark, feed):
    folder, rows = feed
    expected = []
    for r, i, st in _object_entries(rows):
        outcome, ts = R.station_time(st)
        raw = None if outcome == "absent" else _canonical_text(json.dumps(st["timestamp"]))
        sid = st.get("id") if isinstance(st.get("id"), str) else None
        expected.append((*_doc_key(r), float(i), sid, raw, outcome, ts))
    df = Q.station_time_normalize(spark, folder)
    actual = [(*row[:5], None if row[5] is None else _canonical_text(row[5]), *row[6:]) for row in spark_rows(df)]
    assert_same_rows(actual, expected, "times")


def test_value_coercion(spark, feed):
    folder, rows = feed
    expected = []
    for r, i, st in _object_entries(rows):
        extra = st.get("extra") if isinstance(st.get("extra"), dict) else {}
        sid = st.get("id") if isinstance(st.get("id"), str) else None
        expected.append((
            *_doc_key(r), float(i), sid,
            R.number(st.get("latitude")) or 0.0, R.number(st.get("longitude")) or 0.0,
            float(R.count(st.get("free_bikes"))), float(R.count(st.get("empty_slots"))), float(R.count(extra.get("ebikes"))),
            R.truthy(extra.get("renting")), R.truthy(extra.get("returning")), R.truthy(extra.get("has_ebikes")),
            R.uid_text(extra.get("uid")) if "uid" in extra else None,
        ))
    assert_same_rows(spark_rows(Q.station_value_coercion(spark, folder)), expected, "values")


def _float_row(row):
    return tuple(float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x for x in row)


def test_silver_clean(spark, feed):
    folder, rows = feed
    expected = [_float_row(s) for r in rows if not R.violations(r["body"]) for s in R.silver_rows(r)]
    assert_same_rows(spark_rows(Q.silver_clean(spark, folder)), expected, "silver")


def test_latest_transform(spark, feed):
    folder, rows = feed
    accepted = [r for r in rows if not R.violations(r["body"])]
    newest = max(r["snapshot_name"] for r in accepted)
    chosen = {(r["source"], r["snapshot_name"], r["fetched_at"], r["body"]): r for r in accepted if r["snapshot_name"] == newest}
    expected = [_float_row(s) for r in chosen.values() for s in R.silver_rows(r)]
    assert_same_rows(spark_rows(Q.silver_latest_transform(spark, folder)), expected, "latest")


def test_dropped_rows_report(spark, feed):
    folder, rows = feed
    expected = []
    for r in rows:
        if R.violations(r["body"]):
            continue
        outcomes = [R.station_time(st)[0] for st in R.entries(r)[2]]
        c = collections.Counter(outcomes)
        expected.append((*_doc_key(r), float(len(outcomes)), float(c["ok"]), float(c["absent"]),
                         float(c["empty"] + c["unparseable"] + c["numeric"]), float(c["out_of_range"])))
    assert_same_rows(spark_rows(Q.dropped_station_rows_report(spark, folder)), expected, "dropped")


def test_network_document_counts(spark, feed):
    folder, rows = feed
    groups = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        ok, doc = R.parse(r["body"])
        if not ok:
            continue
        net = doc.get("network") if isinstance(doc, dict) else None
        nid = net.get("id") if isinstance(net, dict) and isinstance(net.get("id"), str) else None
        sts = net.get("stations") if isinstance(net, dict) else None
        g = groups[nid]
        g[0] += 1
        g[1] += 0 if R.violations(r["body"]) else 1
        g[2] += len(sts) if isinstance(sts, list) else 0
    expected = [(k, float(a), float(b), float(c)) for k, (a, b, c) in groups.items()]
    assert_same_rows(spark_rows(Q.network_document_counts(spark, folder)), expected, "networks")


KNOWN = {
    "root": {"network"},
    "network": {"id", "name", "href", "company", "location", "stations"},
    "location": {"city", "country", "latitude", "longitude"},
    "station": {"id", "name", "latitude", "longitude", "timestamp", "free_bikes", "empty_slots", "extra"},
    "extra": {"uid", "renting", "returning", "has_ebikes", "ebikes", "last_updated"},
}


def test_unknown_keys(spark, feed):
    folder, rows = feed
    occ = collections.Counter()
    docs = collections.Counter()
    for r in rows:
        ok, doc = R.parse(r["body"])
        if not ok:
            continue
        found = []
        objects = []
        if isinstance(doc, dict):
            objects.append(("root", doc))
            net = doc.get("network")
            if isinstance(net, dict):
                objects.append(("network", net))
                if isinstance(net.get("location"), dict):
                    objects.append(("location", net["location"]))
                if isinstance(net.get("stations"), list):
                    for st in net["stations"]:
                        if isinstance(st, dict):
                            objects.append(("station", st))
                            if isinstance(st.get("extra"), dict):
                                objects.append(("extra", st["extra"]))
        for level, obj in objects:
            for k in obj:
                if k not in KNOWN[level]:
                    found.append((level, k))
        occ.update(found)
        docs.update(set(found))
    expected = [(lv, k, float(n), float(docs[(lv, k)])) for (lv, k), n in occ.items()]
    assert_same_rows(spark_rows(Q.unknown_feed_keys(spark, folder)), expected, "unknown keys")


def test_station_directory(spark, feed):
    folder, rows = feed
    best = {}
    for r in rows:
        if R.violations(r["body"]):
            continue
        for st in R.entries(r)[2]:
            extra = st.get("extra") if isinstance(st.get("extra"), dict) else {}
            uid = R.uid_text(extra.get("uid")) if "uid" in extra else None
            cand = (r["fetched_at"], st["name"], uid, float(st["latitude"]), float(st["longitude"]))
            b = best.setdefault(st["id"], {"first": r["fetched_at"], "last": r["fetched_at"], "n": 0, "best": cand})
            b["first"] = min(b["first"], r["fetched_at"])
            b["last"] = max(b["last"], r["fetched_at"])
            b["n"] += 1
            key = lambda c: tuple((x is not None, x) for x in c)
            if key(cand) > key(b["best"]):
                b["best"] = cand
    expected = [(sid, *b["best"][1:], b["first"], b["last"], float(b["n"])) for sid, b in best.items()]
    assert_same_rows(spark_rows(Q.station_directory(spark, folder)), expected, "directory")


RFC3339 = r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}):(\d{2})(\.\d+)?(?:Z|[+-](\d{2}:\d{2}))"


def is_date_time(text):
    found = re.fullmatch(RFC3339, text)
    if not found:
        return False
    date, minute, second, _, offset = found.groups()
    try:
        dt.date.fromisoformat(date), dt.time.fromisoformat(minute), dt.time.fromisoformat(offset or "00:00")
    except ValueError:
        return False
    return int(second) <= 60


def test_format_violations(spark, feed):
    folder, rows = feed
    expected = []
    for r in rows:
        ok, doc = R.parse(r["body"])
        if not ok or not isinstance(doc, dict) or not isinstance(doc.get("network"), dict):
            continue
        net = doc["network"]
        href = net.get("href")
        if isinstance(href, str) and not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", href):
            expected.append((*_doc_key(r), "$.network.href", "uri", href))
        if isinstance(net.get("stations"), list):
            for i, st in enumerate(net["stations"]):
                if isinstance(st, dict) and isinstance(st.get("timestamp"), str):
                    if not is_date_time(st["timestamp"]):
                        expected.append((*_doc_key(r), f"$.network.stations[{i}].timestamp", "date-time", st["timestamp"]))
    assert_same_rows(spark_rows(Q.feed_format_violations(spark, folder)), expected, "formats")


def test_impossible_dates_are_reported(spark):
    times = ["2025-02-30T10:00:00Z", "2025-13-45T99:99:99Z", "2025-02-28T24:00:00Z", "2025-02-28T10:00:00+25:00", "2025-02-28T23:59:60Z", "2024-02-29 10:00:00.5+01:00"]
    body = json.dumps({"network": {"stations": [{"timestamp": t} for t in times]}})
    docs = spark.createDataFrame([("made-up", "a", None, body)], "source string, snapshot_name string, fetched_at timestamp, body string")
    assert [r.value for r in format_violations(docs).collect()] == times[:4]


def _walk(value, path="$"):
    yield path, value
    if isinstance(value, dict):
        for key, below in value.items():
            yield from _walk(below, f"{path}.{key}")
    if isinstance(value, list):
        for item in value:
            yield from _walk(item, f"{path}[*]")


def _expected_profile(bodies):
    values, broken = collections.defaultdict(list), collections.Counter()
    for body in bodies:
        ok, doc = R.parse(body)
        if ok:
            for path, value in _walk(doc):
                values[path].append(value)
            broken.update(re.sub(r"\[\d+\]", "[*]", path) for path, _ in R.violations(body))
    rules = {"$": False} | {"$." + place.rstrip("*").replace("[]", "[*]"): place.endswith("*") for place, *_ in R.PLACES}
    for path in values.keys() | broken.keys():
        found = values[path]
        numbers = [float(v) for v in found if R.json_type(v) == R.NUMBER]
        lengths = [len(v) for v in found if isinstance(v, str)]
        holders = sum(isinstance(v, dict) for v in values[path.rpartition(".")[0]])
        mismatch = "always_sent" if rules.get(path) and len(found) == holders else None
        mismatch = "unlisted" if path not in rules else "violated" if broken[path] else mismatch
        ranges = (min(x, default=None) if first else max(x, default=None) for x in (numbers, lengths) for first in (True, False))
        yield (path, len(found), sorted({R.json_type(v) for v in found}), *ranges, broken[path], mismatch)


def test_contract_profile(spark, feed):
    folder, rows = feed
    assert_same_rows(spark_rows(Q.feed_contract_profile(spark, folder)), list(_expected_profile(r["body"] for r in rows)), "profile")


def test_profile_reaches_every_depth(spark):
    deep = {"a": [[[{"b": {"c": [1, None, "x", {}, [], [{"d.e": True}]]}}]]]}
    bodies = [json.dumps(deep), "[]", "3", "null", '{"network": {}}', '{"network": []}', "no document"]
    docs = spark.createDataFrame([("made-up", str(i), None, b) for i, b in enumerate(bodies)], "source string, snapshot_name string, fetched_at timestamp, body string")
    assert_same_rows(spark_rows(profile_feed(docs, Q.FEED_CONTRACT, levels=2)), list(_expected_profile(bodies)), "deep")
    assert profile_feed(docs.limit(0), Q.FEED_CONTRACT).isEmpty()
