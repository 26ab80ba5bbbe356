"""Plain-SQL statements of what the tabular queries return.

Each statement runs in DuckDB over the input tables registered as views
under their names (``station_staging``, ``station_master``,
``silver_batches``, ``feed_docs``, ``feed_endpoints``). They restate each
query's definition independently of the Spark plans and serve as oracles
in the test suite. Times are compared in UTC.
"""

_STAGING_COLS = (
    'network_id, network_name, station_id, latitude, longitude, "timestamp", free_bikes, '
    'empty_slots, extra_uid, renting, "returning", has_ebikes, ebikes'
)

# Newest version first: greatest snapshot time, then the remaining columns
# in table order, NULL lowest.
_NEWEST_FIRST = (
    "snapshot_time DESC NULLS LAST, network_id DESC NULLS LAST, network_name DESC NULLS LAST, "
    "latitude DESC NULLS LAST, longitude DESC NULLS LAST, free_bikes DESC NULLS LAST, "
    "empty_slots DESC NULLS LAST, extra_uid DESC NULLS LAST, renting DESC NULLS LAST, "
    '"returning" DESC NULLS LAST, has_ebikes DESC NULLS LAST, ebikes DESC NULLS LAST'
)

STAGING_LATEST_VERSIONS_SQL = f"""
SELECT {_STAGING_COLS}, snapshot_time FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY {_NEWEST_FIRST}) AS rn
  FROM station_staging) WHERE rn = 1
"""

MASTER_UPSERT_SQL = f"""
WITH w AS ({STAGING_LATEST_VERSIONS_SQL})
SELECT
  CASE WHEN m.station_id IS NOT NULL THEN m.network_id ELSE w.network_id END AS network_id,
  CASE WHEN m.station_id IS NOT NULL THEN m.network_name ELSE w.network_name END AS network_name,
  coalesce(m.station_id, w.station_id) AS station_id,
  CASE WHEN m.station_id IS NOT NULL THEN m.latitude ELSE w.latitude END AS latitude,
  CASE WHEN m.station_id IS NOT NULL THEN m.longitude ELSE w.longitude END AS longitude,
  CASE WHEN m.station_id IS NOT NULL THEN m."timestamp" ELSE w."timestamp" END AS "timestamp",
  CASE WHEN w.station_id IS NOT NULL THEN w.free_bikes ELSE m.free_bikes END AS free_bikes,
  CASE WHEN w.station_id IS NOT NULL THEN w.empty_slots ELSE m.empty_slots END AS empty_slots,
  CASE WHEN m.station_id IS NOT NULL THEN m.extra_uid ELSE w.extra_uid END AS extra_uid,
  CASE WHEN w.station_id IS NOT NULL THEN w.renting ELSE m.renting END AS renting,
  CASE WHEN w.station_id IS NOT NULL THEN w."returning" ELSE m."returning" END AS "returning",
  CASE WHEN w.station_id IS NOT NULL THEN w.has_ebikes ELSE m.has_ebikes END AS has_ebikes,
  CASE WHEN w.station_id IS NOT NULL THEN w.ebikes ELSE m.ebikes END AS ebikes
FROM station_master m FULL OUTER JOIN w
  ON m.station_id = w.station_id AND m."timestamp" = w."timestamp"
"""

MASTER_WEEKLY_REPLAY_SQL = f"""
WITH s AS (
  SELECT *, CAST(date_trunc('week', CAST(timezone('UTC', snapshot_time) AS DATE)) AS DATE) AS wk
  FROM station_staging),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY {_NEWEST_FIRST}) AS rn_all,
         row_number() OVER (PARTITION BY station_id, "timestamp", wk ORDER BY {_NEWEST_FIRST}) AS rn_week,
         min(wk) OVER (PARTITION BY station_id, "timestamp") AS first_week
  FROM s),
w AS (SELECT * FROM r WHERE rn_all = 1),
f AS (SELECT * FROM r WHERE wk = first_week AND rn_week = 1),
n AS (
  SELECT f.network_id, f.network_name, w.station_id, f.latitude, f.longitude, w."timestamp",
         w.free_bikes, w.empty_slots, f.extra_uid, w.renting, w."returning", w.has_ebikes, w.ebikes
  FROM w JOIN f ON w.station_id = f.station_id AND w."timestamp" = f."timestamp")
SELECT
  CASE WHEN m.station_id IS NOT NULL THEN m.network_id ELSE n.network_id END AS network_id,
  CASE WHEN m.station_id IS NOT NULL THEN m.network_name ELSE n.network_name END AS network_name,
  coalesce(m.station_id, n.station_id) AS station_id,
  CASE WHEN m.station_id IS NOT NULL THEN m.latitude ELSE n.latitude END AS latitude,
  CASE WHEN m.station_id IS NOT NULL THEN m.longitude ELSE n.longitude END AS longitude,
  CASE WHEN m.station_id IS NOT NULL THEN m."timestamp" ELSE n."timestamp" END AS "timestamp",
  CASE WHEN n.station_id IS NOT NULL THEN n.free_bikes ELSE m.free_bikes END AS free_bikes,
  CASE WHEN n.station_id IS NOT NULL THEN n.empty_slots ELSE m.empty_slots END AS empty_slots,
  CASE WHEN m.station_id IS NOT NULL THEN m.extra_uid ELSE n.extra_uid END AS extra_uid,
  CASE WHEN n.station_id IS NOT NULL THEN n.renting ELSE m.renting END AS renting,
  CASE WHEN n.station_id IS NOT NULL THEN n."returning" ELSE m."returning" END AS "returning",
  CASE WHEN n.station_id IS NOT NULL THEN n.has_ebikes ELSE m.has_ebikes END AS has_ebikes,
  CASE WHEN n.station_id IS NOT NULL THEN n.ebikes ELSE m.ebikes END AS ebikes
FROM station_master m FULL OUTER JOIN n
  ON m.station_id = n.station_id AND m."timestamp" = n."timestamp"
"""

MERGE_OUTCOME_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT station_id, "timestamp" FROM station_master),
     s AS (SELECT DISTINCT station_id, "timestamp" FROM station_staging),
     j AS (SELECT m.station_id IS NOT NULL AS in_m, s.station_id IS NOT NULL AS in_s
           FROM m FULL OUTER JOIN s ON m.station_id = s.station_id AND m."timestamp" = s."timestamp")
SELECT CAST(count_if(in_m AND in_s) AS BIGINT) AS updated,
       CAST(count_if(in_s AND NOT in_m) AS BIGINT) AS inserted,
       CAST(count_if(in_m AND NOT in_s) AS BIGINT) AS untouched,
       CAST(count(*) AS BIGINT) AS master_rows_after
FROM j
"""

MERGE_CHANGE_PREVIEW_SQL = f"""
WITH w AS ({STAGING_LATEST_VERSIONS_SQL}),
j AS (
  SELECT w.station_id, w."timestamp", m.station_id IS NULL AS is_new,
         (m.free_bikes IS DISTINCT FROM w.free_bikes OR m.empty_slots IS DISTINCT FROM w.empty_slots
          OR m.ebikes IS DISTINCT FROM w.ebikes OR m.renting IS DISTINCT FROM w.renting
          OR m."returning" IS DISTINCT FROM w."returning" OR m.has_ebikes IS DISTINCT FROM w.has_ebikes) AS differs,
         m.free_bikes AS old_free_bikes, w.free_bikes AS new_free_bikes,
         m.empty_slots AS old_empty_slots, w.empty_slots AS new_empty_slots,
         w.snapshot_time AS winner_snapshot_time
  FROM w LEFT JOIN station_master m ON m.station_id = w.station_id AND m."timestamp" = w."timestamp")
SELECT station_id, "timestamp", CASE WHEN is_new THEN 'insert' ELSE 'update' END AS action,
       old_free_bikes, new_free_bikes, old_empty_slots, new_empty_slots, winner_snapshot_time
FROM j WHERE is_new OR differs
"""

MASTER_STAGING_RECONCILE_SQL = """
WITH m AS (SELECT DISTINCT station_id, "timestamp" FROM station_master),
     s AS (SELECT station_id, "timestamp", count(*) AS n, max(snapshot_time) AS last_t
           FROM station_staging GROUP BY station_id, "timestamp")
SELECT coalesce(m.station_id, s.station_id) AS station_id,
       coalesce(m."timestamp", s."timestamp") AS "timestamp",
       CASE WHEN m.station_id IS NULL THEN 'staging_only' ELSE 'master_only' END AS side,
       CAST(coalesce(s.n, 0) AS BIGINT) AS staged_rows,
       s.last_t AS last_snapshot_time
FROM m FULL OUTER JOIN s ON m.station_id = s.station_id AND m."timestamp" = s."timestamp"
WHERE m.station_id IS NULL OR s.station_id IS NULL
"""

STAGING_DUPLICATE_AUDIT_SQL = f"""
WITH loads AS (SELECT snapshot_time, CAST(count(*) AS BIGINT) AS rows FROM station_staging GROUP BY snapshot_time),
d AS (SELECT snapshot_time, CAST(count(*) AS BIGINT) AS d
      FROM (SELECT DISTINCT {_STAGING_COLS}, snapshot_time FROM station_staging) GROUP BY snapshot_time),
k AS (SELECT DISTINCT snapshot_time, station_id, "timestamp" FROM station_staging),
f AS (SELECT station_id, "timestamp", min(snapshot_time) AS first_t FROM station_staging GROUP BY station_id, "timestamp"),
kk AS (SELECT k.snapshot_time, CAST(count(*) AS BIGINT) AS keys,
              CAST(count_if(k.snapshot_time > f.first_t) AS BIGINT) AS keys_seen_before
       FROM k JOIN f ON k.station_id = f.station_id AND k."timestamp" = f."timestamp" GROUP BY k.snapshot_time)
SELECT loads.snapshot_time, loads.rows, loads.rows - d.d AS repeated_rows, kk.keys, kk.keys_seen_before
FROM loads JOIN d USING (snapshot_time) JOIN kk USING (snapshot_time)
"""

STALE_REPORTS_SQL = """
SELECT station_id, "timestamp", CAST(count(*) AS BIGINT) AS versions,
       min(snapshot_time) AS first_snapshot_time, max(snapshot_time) AS last_snapshot_time,
       CAST(floor((epoch_us(max(snapshot_time)) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS max_lag_seconds
FROM station_staging GROUP BY station_id, "timestamp"
HAVING epoch_us(max(snapshot_time)) - epoch_us("timestamp") > 86400000000
"""

STATION_COORDINATE_DRIFT_SQL = """
SELECT station_id, CAST(count(*) AS BIGINT) AS positions, min(latitude) AS latitude_min,
       max(latitude) AS latitude_max, min(longitude) AS longitude_min, max(longitude) AS longitude_max
FROM (SELECT DISTINCT station_id, latitude, longitude FROM station_staging
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY station_id HAVING count(*) > 1
"""

STAGING_COORDINATE_OUTLIERS_SQL = """
SELECT * FROM (
  SELECT station_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if(latitude IS NOT NULL AND longitude IS NOT NULL
                       AND NOT (latitude BETWEEN 40.4 AND 40.9 AND longitude BETWEEN -74.3 AND -73.7)) AS BIGINT) AS outside,
         CAST(count_if(latitude IS NULL OR longitude IS NULL) AS BIGINT) AS missing
  FROM station_staging GROUP BY station_id)
WHERE outside + missing > 0
"""

STAGING_DAY_LAYOUT_SQL = f"""
SELECT {_STAGING_COLS}, snapshot_time, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM station_staging
"""

NETWORK_NAME_HISTORY_SQL = """
SELECT network_id, network_name, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(*) AS BIGINT) AS rows
FROM station_staging GROUP BY network_id, network_name
"""

PARTITION_DAY_STATS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, station_id, count(*) AS n
           FROM station_master GROUP BY 1, 2)
SELECT event_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS stations,
       CAST(max(n) AS BIGINT) AS top_station_rows, max(n) / sum(n) AS top_station_share
FROM d GROUP BY event_date
"""

SILVER_ALREADY_STAGED_SQL = """
WITH f AS (SELECT file_name, CAST(count(*) AS BIGINT) AS rows, max(snapshot_time) AS batch_time
           FROM silver_batches GROUP BY file_name),
t AS (SELECT DISTINCT file_name, snapshot_time FROM silver_batches),
l AS (SELECT snapshot_time, count(*) AS n FROM station_staging GROUP BY snapshot_time),
h AS (SELECT t.file_name, sum(l.n) AS staged FROM t JOIN l USING (snapshot_time) GROUP BY t.file_name)
SELECT f.file_name, f.rows, f.batch_time, CAST(coalesce(h.staged, 0) AS BIGINT) AS staged_rows,
       coalesce(h.staged, 0) > 0 AS already_staged
FROM f LEFT JOIN h USING (file_name)
"""

STAGING_LOAD_SQL = """
SELECT network_id, network_name, station_id, latitude, longitude,
       make_timestamp(CAST("timestamp" AS BIGINT)) AS "timestamp",
       CAST(free_bikes AS BIGINT) AS free_bikes, CAST(empty_slots AS BIGINT) AS empty_slots,
       extra_uid, renting, "returning", has_ebikes, CAST(ebikes AS BIGINT) AS ebikes, snapshot_time
FROM silver_batches
WHERE file_name <> 'station-feed/latest_data.parquet'
"""

POLL_TARGETS_SQL = r"""
WITH e AS (SELECT endpoint_id, source, network_id,
                  regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM feed_endpoints WHERE enabled),
n AS (SELECT endpoint_id, source, network_id,
             CASE WHEN regexp_matches(u, '^[^:/]+://')
                  THEN lower(regexp_extract(u, '^([^:/]+)://', 1))
                       || substr(u, length(regexp_extract(u, '^([^:/]+)://', 1)) + 1)
                  ELSE u END AS url FROM e)
SELECT url, list_sort(list(endpoint_id)) AS endpoint_ids, list_sort(list(source)) AS sources,
       CASE WHEN count(DISTINCT network_id) = 1 THEN max(network_id) END AS network_id
FROM n GROUP BY url
"""

HEAVY_HITTER_STATIONS_SQL = """
WITH c AS (SELECT station_id, count(*) AS n FROM station_staging GROUP BY station_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT station_id, CAST(n AS BIGINT) AS rows_estimate, n / total AS share_estimate
FROM c, t WHERE n >= 0.01 * total
"""

STATION_REPORT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station_id, "timestamp" FROM station_master),
g AS (SELECT station_id, "timestamp", lag("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS prev FROM d),
s AS (SELECT station_id, CAST(floor((epoch_us("timestamp") - epoch_us(prev)) / 1000000) AS BIGINT) AS gap, prev FROM g WHERE prev IS NOT NULL),
b AS (SELECT station_id, gap, prev, row_number() OVER (PARTITION BY station_id ORDER BY gap DESC, prev ASC) AS rn FROM s),
c AS (SELECT station_id, CAST(count(*) AS BIGINT) AS observations FROM station_master GROUP BY station_id)
SELECT c.station_id, c.observations, b.gap AS max_gap_seconds, b.prev AS gap_start
FROM c LEFT JOIN (SELECT * FROM b WHERE rn = 1) b USING (station_id)
"""


def _weekly(source: str, where: str = "") -> str:
    return f"""
SELECT station_id, network_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start,
       count_if(coalesce(empty_slots = 0, false)) / count(*) > 0.8 AS is_frequently_full,
       count_if(coalesce(free_bikes = 0, false)) / count(*) > 0.8 AS is_frequently_empty,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots
FROM {source} {where}
GROUP BY 1, 2, 3
"""


GOLD_WEEKLY_UTILIZATION_SQL = _weekly(
    "station_master", "WHERE timezone('UTC', \"timestamp\") >= TIMESTAMP '2025-03-03 00:00:00'"
)
GOLD_FULL_HISTORY_SQL = _weekly("station_master")
STAGING_WEEKLY_UTILIZATION_SQL = _weekly(f"({STAGING_LATEST_VERSIONS_SQL})")

STATION_WEEK_SAMPLE_COUNTS_SQL = """
SELECT station_id, network_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS samples, CAST(count_if(coalesce(empty_slots = 0, false)) AS BIGINT) AS full_samples,
       CAST(count_if(coalesce(free_bikes = 0, false)) AS BIGINT) AS empty_samples,
       CAST(count_if(free_bikes IS NULL OR empty_slots IS NULL) AS BIGINT) AS null_samples,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM station_master GROUP BY 1, 2, 3
"""

STATION_LATEST_STATUS_SQL = f"""
SELECT {_STAGING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) AS rn FROM station_master)
WHERE rn = 1
"""

LIVE_STATION_STATUS_SQL = f"""
SELECT {_STAGING_COLS}, snapshot_time FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC, {_NEWEST_FIRST}) AS rn
  FROM station_staging)
WHERE rn = 1
"""

APPROX_STATION_COUNT_PER_DAY_SQL = """
SELECT network_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM station_staging GROUP BY 1, 2
"""

AVAILABILITY_QUANTILES_WEEKLY_SQL = """
WITH r AS (
  SELECT station_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start, free_bikes,
         row_number() OVER (PARTITION BY station_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE)
                            ORDER BY free_bikes) AS rk,
         count(*) OVER (PARTITION BY station_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE)) AS n
  FROM station_master WHERE free_bikes IS NOT NULL)
SELECT station_id, week_start, CAST(max(n) AS BIGINT) AS samples,
       max(CASE WHEN rk = ceil(0.5 * n) THEN free_bikes END) AS p50_free_bikes,
       max(CASE WHEN rk = ceil(0.9 * n) THEN free_bikes END) AS p90_free_bikes
FROM r GROUP BY 1, 2
"""

LATEST_SNAPSHOT_PER_SOURCE_SQL = """
WITH n AS (SELECT source, max(snapshot_name) AS snapshot_name FROM feed_docs GROUP BY source)
SELECT n.source, n.snapshot_name, CAST(count(*) AS BIGINT) AS copies, max(d.fetched_at) AS fetched_at
FROM n JOIN feed_docs d ON d.source = n.source AND d.snapshot_name = n.snapshot_name
GROUP BY n.source, n.snapshot_name
"""

DUPLICATE_LANDINGS_SQL = """
SELECT sha256(body) AS body_hash, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT snapshot_name) AS BIGINT) AS names, list_sort(list(DISTINCT source)) AS sources,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_docs GROUP BY body HAVING count(*) > 1
"""

FEED_LANDING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source, fetched_at FROM feed_docs),
g AS (SELECT source, fetched_at, lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at) AS prev FROM d),
s AS (SELECT source, CAST(count(*) AS BIGINT) AS landings, min(fetched_at) AS first_fetched_at,
             max(fetched_at) AS last_fetched_at,
             CAST(max(floor((epoch_us(fetched_at) - epoch_us(prev)) / 1000000)) AS BIGINT) AS max_gap_seconds
      FROM g GROUP BY source)
SELECT e.endpoint_id, e.source, e.enabled, coalesce(s.landings, 0) AS landings,
       s.first_fetched_at, s.last_fetched_at, s.max_gap_seconds
FROM feed_endpoints e LEFT JOIN s ON e.source = s.source
"""

SILVER_LOAD_PREFLIGHT_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS rows,
       file_name = 'station-feed/latest_data.parquet' AS latest_copy,
       CAST(count_if(coalesce(free_bikes, 0) <> floor(coalesce(free_bikes, 0))
                     OR coalesce(empty_slots, 0) <> floor(coalesce(empty_slots, 0))
                     OR coalesce(ebikes, 0) <> floor(coalesce(ebikes, 0))) AS BIGINT) AS fractional_count_rows,
       CAST(count_if(station_id IS NULL OR "timestamp" IS NULL) AS BIGINT) AS missing_key_rows,
       make_timestamp(min("timestamp")) AS first_time,
       make_timestamp(max("timestamp")) AS last_time,
       file_name <> 'station-feed/latest_data.parquet'
         AND count_if(coalesce(free_bikes, 0) <> floor(coalesce(free_bikes, 0))
                      OR coalesce(empty_slots, 0) <> floor(coalesce(empty_slots, 0))
                      OR coalesce(ebikes, 0) <> floor(coalesce(ebikes, 0))) = 0 AS loads
FROM silver_batches GROUP BY file_name
"""

EMPTY_FULL_EPISODES_SQL = """
WITH r AS (SELECT station_id, 'empty' AS state, "timestamp" AS ts, free_bikes = 0 AS inside FROM station_master WHERE free_bikes IS NOT NULL
           UNION ALL
           SELECT station_id, 'full', "timestamp", empty_slots = 0 FROM station_master WHERE empty_slots IS NOT NULL),
g AS (SELECT *, lead(ts) OVER w AS next_ts, count_if(NOT inside) OVER w AS outside_before FROM r
      WINDOW w AS (PARTITION BY station_id, state ORDER BY ts)),
e AS (SELECT station_id, state, min(ts) AS start_time, arg_max(struct_pack(t := next_ts), ts).t AS end_time, CAST(count(*) AS BIGINT) AS observations
      FROM g WHERE inside GROUP BY station_id, state, outside_before)
SELECT *, CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000) AS BIGINT) AS duration_seconds FROM e
"""

STATION_USAGE_PROFILE_SQL = """
WITH c AS (SELECT station_id, "timestamp", free_bikes - lag(free_bikes) OVER (PARTITION BY station_id ORDER BY "timestamp") AS change
           FROM station_master WHERE free_bikes IS NOT NULL)
SELECT m.station_id, CAST(isodow(m."timestamp") AS INTEGER) AS weekday, CAST(hour(m."timestamp") AS INTEGER) AS hour,
       count(*) AS samples, avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
       count(*) FILTER (free_bikes = 0) / count(*) AS empty_share, count(*) FILTER (empty_slots = 0) / count(*) AS full_share,
       CAST(coalesce(sum(-change) FILTER (change < 0), 0) AS BIGINT) AS bikes_out,
       CAST(coalesce(sum(change) FILTER (change > 0), 0) AS BIGINT) AS bikes_in
FROM station_master m LEFT JOIN c USING (station_id, "timestamp") GROUP BY ALL
"""

STATION_STATE_AT_SQL = """
WITH span AS (SELECT min("timestamp") AS first, date_trunc('hour', max("timestamp")) AS last FROM station_master),
moments AS (
  SELECT unnest(generate_series(date_trunc('hour', first), last, INTERVAL 1 HOUR)) AS moment FROM span),
stations AS (SELECT DISTINCT station_id FROM station_master)
SELECT p.moment, p.station_id, m."timestamp" AS reported_at, m.free_bikes, m.empty_slots, m.renting, m."returning",
       CAST(floor(epoch(p.moment) - epoch(m."timestamp")) AS BIGINT) AS age_seconds
FROM (SELECT * FROM moments CROSS JOIN stations) p
ASOF JOIN (SELECT DISTINCT * FROM station_master) m ON p.station_id = m.station_id AND p.moment >= m."timestamp"
"""

MASTER_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, "timestamp", snapshot_time ORDER BY {_NEWEST_FIRST}) AS rn
    FROM station_staging) WHERE rn = 1),
s AS (
  SELECT *, row(free_bikes, empty_slots, ebikes, renting, "returning", has_ebikes) AS state, row_number() OVER k AS n FROM v
  WINDOW k AS (PARTITION BY station_id, "timestamp" ORDER BY snapshot_time)),
c AS (
  SELECT s.*, f.network_id AS id1, f.network_name AS name1, f.latitude AS lat1, f.longitude AS lon1, f.extra_uid AS uid1
  FROM s JOIN s f ON s.station_id = f.station_id AND s."timestamp" = f."timestamp" AND f.n = 1
  LEFT JOIN s b ON s.station_id = b.station_id AND s."timestamp" = b."timestamp" AND b.n = s.n - 1
  WHERE b.n IS NULL OR s.state IS DISTINCT FROM b.state)
SELECT id1 AS network_id, name1 AS network_name, station_id, lat1 AS latitude, lon1 AS longitude, "timestamp", free_bikes,
       empty_slots, uid1 AS extra_uid, renting, "returning", has_ebikes, ebikes, snapshot_time AS valid_from,
       lead(snapshot_time) OVER (PARTITION BY station_id, "timestamp" ORDER BY snapshot_time) AS valid_to
FROM c
"""

STATION_SILENCE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT station_id, "timestamp" FROM station_staging),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS resumed_at FROM r)
SELECT station_id, "timestamp" AS silent_since, "timestamp" + INTERVAL 3 HOUR AS overdue_at, resumed_at
FROM n WHERE coalesce(resumed_at, (SELECT max("timestamp") FROM r)) - "timestamp" > INTERVAL 3 HOUR
"""

STATION_CHURN_WEEKLY_SQL = """
WITH r AS (
  SELECT DISTINCT network_id, station_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS w FROM station_master),
every AS (
  SELECT network_id, CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start FROM r GROUP BY network_id)
SELECT e.network_id, e.week_start,
  (SELECT count(*) FROM r WHERE r.network_id = e.network_id AND r.w = e.week_start) AS stations,
  (SELECT count(*) FROM r WHERE r.network_id = e.network_id AND r.w = e.week_start AND NOT EXISTS (
    SELECT 1 FROM r b WHERE b.network_id = r.network_id AND b.station_id = r.station_id AND b.w = r.w - 7)) AS gained,
  (SELECT count(*) FROM r WHERE r.network_id = e.network_id AND r.w = e.week_start - 7 AND NOT EXISTS (
    SELECT 1 FROM r b WHERE b.network_id = r.network_id AND b.station_id = r.station_id AND b.w = r.w + 7)) AS lost
FROM every e
"""

QUERY_SQL = {
    "empty_full_episodes": EMPTY_FULL_EPISODES_SQL,
    "station_usage_profile": STATION_USAGE_PROFILE_SQL,
    "silver_load_preflight": SILVER_LOAD_PREFLIGHT_SQL,
    "staging_latest_versions": STAGING_LATEST_VERSIONS_SQL,
    "master_upsert": MASTER_UPSERT_SQL,
    "merge_outcome_counts": MERGE_OUTCOME_COUNTS_SQL,
    "master_weekly_replay": MASTER_WEEKLY_REPLAY_SQL,
    "merge_change_preview": MERGE_CHANGE_PREVIEW_SQL,
    "master_staging_reconcile": MASTER_STAGING_RECONCILE_SQL,
    "staging_duplicate_audit": STAGING_DUPLICATE_AUDIT_SQL,
    "stale_reports": STALE_REPORTS_SQL,
    "station_coordinate_drift": STATION_COORDINATE_DRIFT_SQL,
    "staging_coordinate_outliers": STAGING_COORDINATE_OUTLIERS_SQL,
    "staging_day_layout": STAGING_DAY_LAYOUT_SQL,
    "network_name_history": NETWORK_NAME_HISTORY_SQL,
    "partition_day_stats": PARTITION_DAY_STATS_SQL,
    "silver_already_staged": SILVER_ALREADY_STAGED_SQL,
    "staging_load": STAGING_LOAD_SQL,
    "poll_targets": POLL_TARGETS_SQL,
    "heavy_hitter_stations": HEAVY_HITTER_STATIONS_SQL,
    "station_report_gaps": STATION_REPORT_GAPS_SQL,
    "gold_weekly_utilization": GOLD_WEEKLY_UTILIZATION_SQL,
    "gold_full_history": GOLD_FULL_HISTORY_SQL,
    "staging_weekly_utilization": STAGING_WEEKLY_UTILIZATION_SQL,
    "station_week_sample_counts": STATION_WEEK_SAMPLE_COUNTS_SQL,
    "station_latest_status": STATION_LATEST_STATUS_SQL,
    "approx_station_count_per_day": APPROX_STATION_COUNT_PER_DAY_SQL,
    "availability_quantiles_weekly": AVAILABILITY_QUANTILES_WEEKLY_SQL,
    "latest_snapshot_per_source": LATEST_SNAPSHOT_PER_SOURCE_SQL,
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "feed_landing_gaps": FEED_LANDING_GAPS_SQL,
    "station_state_at": STATION_STATE_AT_SQL,
    "master_history": MASTER_HISTORY_SQL,
    "station_churn_weekly": STATION_CHURN_WEEKLY_SQL,
}
