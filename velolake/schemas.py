"""Table schemas of the lake, in declared column order."""

from __future__ import annotations

from pyspark.sql import types as T

# Observation key: one station report at one station-reported time.
OBSERVATION_KEY = ("station_id", "timestamp")

# Columns a later staged version overwrites on a key match; the other master
# columns keep the value of the first merged version.
UPDATABLE_COLUMNS = ("free_bikes", "empty_slots", "ebikes", "renting", "returning", "has_ebikes")

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("network_id", T.StringType()),
        T.StructField("network_name", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("free_bikes", T.LongType()),
        T.StructField("empty_slots", T.LongType()),
        T.StructField("extra_uid", T.StringType()),
        T.StructField("renting", T.BooleanType()),
        T.StructField("returning", T.BooleanType()),
        T.StructField("has_ebikes", T.BooleanType()),
        T.StructField("ebikes", T.LongType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    MASTER_SCHEMA.fields + [T.StructField("snapshot_time", T.TimestampType())]
)

MASTER_COLUMNS = tuple(MASTER_SCHEMA.fieldNames())
STAGING_COLUMNS = tuple(STAGING_SCHEMA.fieldNames())

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("network_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("is_frequently_full", T.BooleanType()),
        T.StructField("is_frequently_empty", T.BooleanType()),
        T.StructField("avg_free_bikes", T.DoubleType()),
        T.StructField("avg_empty_slots", T.DoubleType()),
    ]
)

# Landed feed documents: one row per stored object, the body kept as text.
FEED_DOC_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("snapshot_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    FEED_DOC_SCHEMA.fields[:3]
    + [T.StructField("fetch_date", T.DateType()), FEED_DOC_SCHEMA.fields[3]]
)

QUARANTINE_SCHEMA = T.StructType(
    FEED_DOC_SCHEMA.fields
    + [
        T.StructField("violation_count", T.LongType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
    ]
)
