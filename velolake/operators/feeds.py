"""Reports over landed feed documents and the endpoint list.

Bodies are large, so no report shuffles them: grouping on a body uses its
SHA-256, and per-document facts are computed in the scan's projection before
any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions import cleaning as C
from velolake.functions import variants as V
from velolake.operators.contract import FeedContract, with_verdict
from velolake.operators.gaps import max_gap
from velolake.operators.stations import explode_stations, parsed_documents

# Keys the feed contract knows, per object level; anything else is drift.
KNOWN_KEYS = {
    "root": ("network",),
    "network": ("id", "name", "href", "company", "location", "stations"),
    "location": ("city", "country", "latitude", "longitude"),
    "station": ("id", "name", "latitude", "longitude", "timestamp", "free_bikes", "empty_slots", "extra"),
    "extra": ("uid", "renting", "returning", "has_ebikes", "ebikes", "last_updated"),
}


def latest_snapshot_per_source(docs: DataFrame) -> DataFrame:
    """Per source, the greatest object name, its copies and last landing."""
    per_name = docs.groupBy("source", "snapshot_name").agg(
        F.count(F.lit(1)).alias("copies"), F.max("fetched_at").alias("fetched_at")
    )
    best = per_name.groupBy("source").agg(F.max(F.struct("snapshot_name", "copies", "fetched_at")).alias("_b"))
    return best.select("source", "_b.snapshot_name", "_b.copies", "_b.fetched_at")


def duplicate_landings(docs: DataFrame) -> DataFrame:
    """Bodies landed more than once, by retries or under other names."""
    hashed = docs.select(F.sha2("body", 256).alias("body_hash"), "snapshot_name", "source", "fetched_at")
    grouped = hashed.groupBy("body_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("snapshot_name").alias("names"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return grouped.filter(F.col("copies") > 1)


def landing_gaps(endpoints: DataFrame, docs: DataFrame) -> DataFrame:
    """Per endpoint: distinct landings, first and last, longest silence."""
    per_source = max_gap(docs, ["source"], "fetched_at", bucket="day")
    joined = endpoints.select("endpoint_id", "source", "enabled").join(per_source, "source", "left")
    return joined.select(
        "endpoint_id",
        "source",
        "enabled",
        F.coalesce(F.col("times"), F.lit(0)).cast("bigint").alias("landings"),
        F.col("first_time").alias("first_fetched_at"),
        F.col("last_time").alias("last_fetched_at"),
        "max_gap_seconds",
    )


def network_document_counts(docs: DataFrame, contract: FeedContract) -> DataFrame:
    """Per network id: parseable documents, accepted ones, stations carried."""
    checked = with_verdict(docs, contract).filter(F.col("doc").isNotNull())
    doc = F.col("doc")
    per_doc = checked.select(
        V.string_value(V.get(doc, "$.network.id")).alias("network_id"),
        "accepted",
        F.coalesce(F.array_size(V.as_array(V.get(doc, "$.network.stations"))), F.lit(0)).alias("_stations"),
    )
    return per_doc.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("accepted").alias("accepted"),
        F.sum("_stations").cast("bigint").alias("stations"),
    )


def _object_keys(v):
    return F.map_keys(V.get(v, "$", "map<string,variant>"))


def _unknown(level: str, keys):
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS[level]])
    return F.transform(
        F.filter(keys, lambda k: ~F.array_contains(known, k)),
        lambda k: F.struct(F.lit(level).alias("level"), k.alias("field")),
    )


def unknown_keys(docs: DataFrame) -> DataFrame:
    """Keys beyond the contract per object level, with their frequency.

    ``occurrences`` counts objects carrying the key; ``documents`` counts
    input rows with at least one, repeated rows separately.
    """
    parsed = parsed_documents(docs)
    doc = F.col("doc")
    network = V.get(doc, "$.network")
    stations = V.as_array(V.get(network, "$.stations"))
    station_objects = F.filter(stations, lambda st: V.is_object(st))
    per_station = F.transform(
        station_objects,
        lambda st: F.concat(
            _unknown("station", _object_keys(st)), _unknown("extra", F.coalesce(_object_keys(V.get(st, "$.extra")), F.array().cast("array<string>")))
        ),
    )
    empty = F.array().cast("array<string>")
    found = F.concat(
        _unknown("root", F.coalesce(_object_keys(doc), empty)),
        _unknown("network", F.coalesce(_object_keys(network), empty)),
        _unknown("location", F.coalesce(_object_keys(V.get(network, "$.location")), empty)),
        F.coalesce(F.flatten(per_station), F.array().cast("array<struct<level:string,field:string>>")),
    )
    rows = parsed.select(F.monotonically_increasing_id().alias("_row"), found.alias("_found"))
    per_doc = rows.select("_row", F.explode("_found").alias("k")).groupBy("k.level", "k.field", "_row").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_doc.groupBy("level", "field").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )


def station_directory(accepted: DataFrame) -> DataFrame:
    """Latest name, uid and position of each station, first and last sighting.

    ``accepted`` holds accepted documents with their parsed ``doc``.
    """
    rows = explode_stations(accepted, keep=("fetched_at",))
    st = F.col("st")
    sightings = rows.select(
        V.string_value(V.get(st, "$.id")).alias("station_id"),
        "fetched_at",
        V.string_value(V.get(st, "$.name")).alias("name"),
        C.uid_text(V.get(V.get(st, "$.extra"), "$.uid")).alias("extra_uid"),
        V.number_value(V.get(st, "$.latitude")).alias("latitude"),
        V.number_value(V.get(st, "$.longitude")).alias("longitude"),
    )
    best = sightings.groupBy("station_id").agg(
        F.max(F.struct("fetched_at", "name", "extra_uid", "latitude", "longitude")).alias("_b"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return best.select(
        "station_id", "_b.name", "_b.extra_uid", "_b.latitude", "_b.longitude", "first_seen", "last_seen", "sightings"
    )


def normalize_url(url):
    """Trim surrounding white space and lower-case the scheme before '://'."""
    trimmed = C.strip_text(url)
    scheme = F.regexp_extract(trimmed, r"^([^:/]+)://", 1)
    rest = trimmed.substr(F.length(scheme) + 1, F.lit(1 << 30))
    return F.when(scheme != "", F.concat(F.lower(scheme), rest)).otherwise(trimmed)


def poll_targets(endpoints: DataFrame) -> DataFrame:
    """Distinct normalised addresses of enabled endpoints."""
    enabled = endpoints.filter(F.col("enabled")).withColumn("url", normalize_url(F.col("url")))
    grouped = enabled.groupBy("url").agg(
        F.array_sort(F.collect_list("endpoint_id")).alias("endpoint_ids"),
        F.array_sort(F.collect_list("source")).alias("sources"),
        F.count_distinct("network_id").alias("_networks"),
        F.max("network_id").alias("_network"),
    )
    return grouped.select(
        "url", "endpoint_ids", "sources", F.when(F.col("_networks") == 1, F.col("_network")).alias("network_id")
    )
