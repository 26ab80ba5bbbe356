"""Station entries of feed documents: flattening, time normalisation,
value coercion and the silver cleaning step.

A document never splits: parallelism comes from many documents, and each is
parsed once into a Variant, exploded into one row per ``network.stations``
element and then cleaned with column expressions only (one stage, no shuffle,
no Python).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from velolake.functions import cleaning as C
from velolake.functions import variants as V
from velolake.schemas import STAGING_COLUMNS

DOC_COLUMNS = ("source", "snapshot_name", "fetched_at")


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body parses, with the parsed ``doc``; body dropped."""
    parsed = V.with_document(docs.select(*DOC_COLUMNS, "body"))
    return parsed.drop("body").filter(F.col("doc").isNotNull())


def explode_stations(parsed: DataFrame, keep=DOC_COLUMNS) -> DataFrame:
    """One row per element of ``network.stations`` (an array), in position order.

    Adds ``position`` (zero-based), ``network_id`` and ``network_name`` (when
    strings) and ``st``, the element as a Variant.
    """
    doc = F.col("doc")
    return parsed.select(
        *keep,
        V.string_value(V.get(doc, "$.network.id")).alias("network_id"),
        V.string_value(V.get(doc, "$.network.name")).alias("network_name"),
        F.posexplode(V.as_array(V.get(doc, "$.network.stations"))).alias("position", "st"),
    )


def station_entries(docs: DataFrame) -> DataFrame:
    """Raw station entries of parseable documents, without contract checks."""
    rows = explode_stations(parsed_documents(docs))
    st = F.col("st")
    return rows.select(
        *DOC_COLUMNS,
        F.col("position").cast("int").alias("position"),
        "network_id",
        "network_name",
        V.string_value(V.get(st, "$.id")).alias("station_id"),
        F.to_json(st).alias("entry"),
    )


def _object_entries(docs: DataFrame) -> DataFrame:
    rows = explode_stations(parsed_documents(docs))
    return rows.filter(V.is_object(F.col("st")))


def station_times(docs: DataFrame) -> DataFrame:
    """Outcome of normalising each object entry's time, drops included."""
    rows = _object_entries(docs)
    st = F.col("st")
    raw = V.get(st, "$.timestamp")
    return rows.select(
        *DOC_COLUMNS,
        F.col("position").cast("int").alias("position"),
        V.string_value(V.get(st, "$.id")).alias("station_id"),
        F.when(~V.is_absent_or_null(raw), F.to_json(raw)).alias("raw"),
        C.station_time(raw).alias("t"),
    ).select(*DOC_COLUMNS, "position", "station_id", "raw", "t.outcome", "t.ts")


@functools.lru_cache(maxsize=4)
def _station_columns(jvm_id: int) -> tuple:
    """Time outcome, numbers and coerced values of column ``st``, built once per JVM."""
    st = F.col("st")
    return C.station_time(V.get(st, "$.timestamp")), read_numbers(st), tuple(coerced_values(st))


NUMBER_PATHS = {
    "latitude": "$.latitude",
    "longitude": "$.longitude",
    "free_bikes": "$.free_bikes",
    "empty_slots": "$.empty_slots",
    "ebikes": "$.extra.ebikes",
}


def read_numbers(st: Column) -> Column:
    """The numbers of a station entry, to be held in column ``numbers`` so that each is read once."""
    return F.struct(*(C.read_number(V.get(st, path)).alias(name) for name, path in NUMBER_PATHS.items()))


def coerced_values(st: Column) -> list:
    """Typed station values as the silver layer reads them, given column ``numbers``."""
    extra = V.get(st, "$.extra")
    return [
        *(C.number_or_zero(F.col(f"numbers.{name}")).alias(name) for name in ("latitude", "longitude")),
        *(
            C.coerce_count(V.get(st, NUMBER_PATHS[name]), F.col(f"numbers.{name}"), name).alias(name)
            for name in ("free_bikes", "empty_slots", "ebikes")
        ),
        C.coerce_boolean(V.get(extra, "$.renting")).alias("renting"),
        C.coerce_boolean(V.get(extra, "$.returning")).alias("returning"),
        C.coerce_boolean(V.get(extra, "$.has_ebikes")).alias("has_ebikes"),
        C.uid_text(V.get(extra, "$.uid")).alias("extra_uid"),
    ]


def station_values(docs: DataFrame) -> DataFrame:
    """Coerced counts, coordinates, flags and uid of each object entry."""
    st = F.col("st")
    rows = V.materialize(_object_entries(docs), numbers=read_numbers(st))
    return rows.select(
        *DOC_COLUMNS,
        F.col("position").cast("int").alias("position"),
        V.string_value(V.get(st, "$.id")).alias("station_id"),
        *coerced_values(st),
    )


def clean_stations(
    accepted: DataFrame,
    snapshot_time: Column | None = None,
    epoch: tuple[str, str] | None = None,
    counts: Observation | None = None,
) -> DataFrame:
    """Silver rows of accepted documents (with a parsed ``doc`` column).

    One row per station entry whose cleaned time lies in the valid range, in
    the declared staging schema. ``snapshot_time`` defaults to each
    document's ``fetched_at``, so reprocessing a document reproduces its rows
    exactly and documents of one batch never tie. ``epoch`` names a field of
    the entry that holds its time as a number, and the unit (s, ms, us or ns),
    as in ``("extra.last_updated", "s")``; the entry's time text is then not read.
    ``counts`` observes the number of ``entries`` and of those ``dropped`` for their time.
    """
    if snapshot_time is None:
        snapshot_time = F.col("fetched_at")
    rows = explode_stations(accepted.withColumn("snapshot_time", snapshot_time), keep=("snapshot_time",))
    st = F.col("st")
    time_col, numbers, value_cols = _station_columns(id(accepted.sparkSession.sparkContext._jvm))
    if epoch is not None:
        field, unit = epoch
        time_col = C.epoch_time(V.get(st, f"$.{field}"), unit)
    timed = V.materialize(rows, t=time_col)
    if counts is not None:
        dropped = F.count_if(F.col("t.outcome") != C.TIME_OK)
        timed = timed.observe(counts, F.count(F.lit(1)).alias("entries"), dropped.alias("dropped"))
    kept = timed.filter(F.col("t.outcome") == C.TIME_OK)
    out = V.materialize(kept, numbers=numbers).select(
        "network_id",
        "network_name",
        V.string_value(V.get(st, "$.id")).alias("station_id"),
        F.col("t.ts").alias("timestamp"),
        *value_cols,
        "snapshot_time",
    )
    return out.select(*STAGING_COLUMNS)


def dropped_entry_counts(accepted: DataFrame) -> DataFrame:
    """Per accepted document row: entries, kept, and drops by time outcome.

    Counted per row with higher-order functions over the stations array, so
    repeated rows stay separate and nothing is shuffled.
    """
    stations = V.as_array(V.get(F.col("doc"), "$.network.stations"))
    outcomes = F.transform(stations, lambda st: C.station_time(V.get(st, "$.timestamp"))["outcome"])

    def count_of(*names):
        return F.size(F.filter("outcomes", lambda o: o.isin(*names))).cast("bigint")

    return V.materialize(accepted, outcomes=outcomes).select(
        *DOC_COLUMNS,
        F.size("outcomes").cast("bigint").alias("entries"),
        count_of(C.TIME_OK).alias("kept"),
        count_of(C.TIME_ABSENT).alias("dropped_absent"),
        count_of(C.TIME_EMPTY, C.TIME_UNPARSEABLE, C.TIME_NUMERIC).alias("dropped_unparseable"),
        count_of(C.TIME_OUT_OF_RANGE).alias("dropped_out_of_range"),
    )
