"""Reference SQL (DuckDB dialect) stating what each trip job returns.

The statements run over the source tables registered as views under their
own names (``taxi_trips``, ``trip_resend``); tests compare each job's result
with them.  They are written for clarity, not speed.
"""

TRIP_COLS = "trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip"

TRIP_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_zip,
       SUM(trip_distance) AS trip_distance, SUM(fare_amount) AS fare_amount
FROM taxi_trips
GROUP BY 1, 2
"""

TRIP_KEY_GRAIN_SQL = """
SELECT CAST(count(DISTINCT d) AS BIGINT) AS dt_count, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d, pickup_zip FROM taxi_trips) g
"""

TRIP_SUMMARY_RECONCILIATION_SQL = f"""
WITH g AS ({TRIP_KEY_GRAIN_SQL})
SELECT 'dt_count' AS metric, dt_count AS summary_value, dt_count AS source_value, true AS passed FROM g
UNION ALL
SELECT 'rows', rows, rows, true FROM g
UNION ALL
SELECT 'shared_keys', rows, rows, true FROM g
"""

TRIP_SUMMARY_TEST_RUN_SQL = f"""
WITH g AS ({TRIP_KEY_GRAIN_SQL})
SELECT 'dt_count' AS "check", dt_count AS expected, dt_count AS actual, true AS passed FROM g
UNION ALL
SELECT 'rows', rows, rows, true FROM g
"""

TRIP_SUMMARY_TOTALS_SQL = f"""
SELECT 'trip_distance' AS measure, SUM(trip_distance) AS source_total,
       SUM(trip_distance) AS summary_total, true AS passed
FROM taxi_trips
UNION ALL
SELECT 'fare_amount', SUM(fare_amount), SUM(fare_amount), true FROM taxi_trips
UNION ALL
SELECT 'rows', CAST(rows AS DOUBLE), CAST(rows AS DOUBLE), true FROM ({TRIP_KEY_GRAIN_SQL}) g
"""

CAPPED_TRIPS_SQL = f"""
SELECT {TRIP_COLS} FROM taxi_trips
ORDER BY trip_id NULLS LAST, tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST,
         trip_distance NULLS LAST, fare_amount NULLS LAST, pickup_zip NULLS LAST, dropoff_zip NULLS LAST
LIMIT 10000
"""

FARE_FILTER_JOB_SQL = f"SELECT * FROM ({CAPPED_TRIPS_SQL}) c WHERE fare_amount < 30"

FARE_FILTER_FULL_SQL = f"SELECT {TRIP_COLS} FROM taxi_trips WHERE fare_amount < 30"

DAILY_TRIP_REFRESH_SQL = f"""
SELECT 'trip_summary' AS table_name, rows FROM ({TRIP_KEY_GRAIN_SQL}) g
UNION ALL
SELECT 'filtered_taxis', CAST(count(*) AS BIGINT) FROM ({FARE_FILTER_JOB_SQL}) f
"""

TRIP_COUNT_SMOKE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, count(*) > 5 AS passed FROM taxi_trips
"""

TRIP_DAILY_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       SUM(trip_distance) AS trip_distance, SUM(fare_amount) AS fare_amount
FROM taxi_trips
GROUP BY 1
"""

TRIP_COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS rows FROM taxi_trips"
    for c in TRIP_COLS.split(", ")
)

DUPLICATE_TRIP_IDS_SQL = f"""
WITH v AS (SELECT {TRIP_COLS}, count(*) AS n FROM taxi_trips GROUP BY ALL)
SELECT trip_id, CAST(SUM(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY trip_id HAVING SUM(n) >= 2
"""

RESENT_DATES_SQL = "SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM trip_resend"

TRIP_RESEND_DIFF_SQL = f"""
WITH tagged AS (
  SELECT {TRIP_COLS}, 1 AS s FROM taxi_trips
  WHERE CAST(tpep_pickup_datetime AS DATE) IN ({RESENT_DATES_SQL})
  UNION ALL
  SELECT {TRIP_COLS}, -1 AS s FROM trip_resend
)
SELECT {TRIP_COLS}, CAST(SUM(s) AS BIGINT) AS diff FROM tagged GROUP BY ALL HAVING SUM(s) <> 0
"""

TRIP_RESEND_UPSERT_SQL = f"""
SELECT {TRIP_COLS} FROM taxi_trips t
WHERE NOT EXISTS (SELECT 1 FROM trip_resend r WHERE r.trip_id = t.trip_id)
UNION ALL
SELECT {TRIP_COLS} FROM trip_resend
"""

TRIP_RESEND_MERGE_SQL = f"""
SELECT {TRIP_COLS} FROM taxi_trips
WHERE CAST(tpep_pickup_datetime AS DATE) IS NULL
   OR CAST(tpep_pickup_datetime AS DATE) NOT IN ({RESENT_DATES_SQL})
UNION ALL
SELECT {TRIP_COLS} FROM trip_resend
"""

TRIP_SUMMARY_REFRESH_DATES_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_zip,
       SUM(trip_distance) AS trip_distance, SUM(fare_amount) AS fare_amount
FROM ({TRIP_RESEND_MERGE_SQL}) merged
GROUP BY 1, 2
"""

TRIP_SUMMARY_KEY_RECONCILIATION_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_zip, CAST(0 AS BIGINT) AS diff
FROM taxi_trips WHERE 1 = 0
"""

TRIP_QUALITY_PROFILE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS null_fares,
       CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fares,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distances,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS dropoffs_before_pickup,
       CAST(count(*) FILTER (WHERE pickup_zip IS NULL) AS BIGINT) AS missing_pickup_zips
FROM taxi_trips
GROUP BY 1
"""


_KEY_TOTALS = """SELECT CAST(tpep_pickup_datetime AS DATE) AS d, pickup_zip AS z, count(*) AS trips,
         sum(trip_distance) AS distance, sum(fare_amount) AS fare FROM"""

TRIP_REDELIVERY_RUN_SQL = f"""
WITH o AS ({_KEY_TOTALS} taxi_trips WHERE CAST(tpep_pickup_datetime AS DATE) IN ({RESENT_DATES_SQL}) GROUP BY 1, 2),
n AS ({_KEY_TOTALS} trip_resend GROUP BY 1, 2)
SELECT coalesce(o.d, n.d) AS pickup_date, coalesce(o.z, n.z) AS pickup_zip,
       CAST(coalesce(o.trips, 0) AS BIGINT) AS old_trips, CAST(coalesce(n.trips, 0) AS BIGINT) AS new_trips,
       o.distance AS old_distance, n.distance AS new_distance, o.fare AS old_fare, n.fare AS new_fare
FROM o FULL JOIN n ON o.d IS NOT DISTINCT FROM n.d AND o.z IS NOT DISTINCT FROM n.z
"""

STREAM_TRIP_DEMAND_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, pickup_zip,
       CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fare_amount
FROM (SELECT DISTINCT {TRIP_COLS} FROM taxi_trips) t GROUP BY 1, 2
"""

TRIP_TOTALS_ALL_LEVELS_SQL = """
SELECT ['pair', 'pickup', 'dropoff', 'all'][1 + grouping_id(pickup_zip, dropoff_zip)] AS level, pickup_zip, dropoff_zip,
       count(*) AS trips, sum(trip_distance) AS trip_distance, sum(fare_amount) AS fare_amount, median(fare_amount) AS fare_median
FROM taxi_trips GROUP BY GROUPING SETS ((pickup_zip, dropoff_zip), (pickup_zip), (dropoff_zip), ())
"""

TRIPS_UNDER_WAY_PEAKS_SQL = f"""
WITH t AS (
    SELECT DISTINCT {TRIP_COLS} FROM taxi_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), d AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', tpep_pickup_datetime),
                                       tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS trip_date,
           tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
    FROM t
), e AS (
    SELECT trip_date, greatest(a, CAST(trip_date AS TIMESTAMP)) AS moment, 1 AS change, 1 AS trip FROM d
    UNION ALL
    SELECT trip_date, b, -1, 0 FROM d WHERE CAST(b AS DATE) = trip_date
), m AS (
    SELECT trip_date, moment, sum(trip) AS trips, sum(sum(change)) OVER (PARTITION BY trip_date ORDER BY moment) AS under_way
    FROM e GROUP BY 1, 2
)
SELECT trip_date, CAST(sum(trips) AS BIGINT) AS trips, CAST(max(under_way) AS BIGINT) AS peak,
       min(moment) FILTER (WHERE under_way = most) AS peak_at
FROM (SELECT *, max(under_way) OVER (PARTITION BY trip_date) AS most FROM m) GROUP BY 1
"""

TRIP_CORRECTION_DIFF_SQL = f"""
SELECT {TRIP_COLS}, CAST(sum(side) AS BIGINT) AS diff
FROM (SELECT {TRIP_COLS}, 1 AS side FROM taxi_trips UNION ALL SELECT {TRIP_COLS}, -1 FROM ({TRIP_RESEND_UPSERT_SQL}))
GROUP BY ALL HAVING sum(side) <> 0
"""

TRIP_WEEKLY_ZIP_OVERLAP_SQL = """
WITH w AS (
    SELECT DISTINCT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week, pickup_zip FROM taxi_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pickup_zip IS NOT NULL
)
SELECT n.week, count(*) AS "values", count(b.week) AS seen_before
FROM w n LEFT JOIN w b ON b.week = n.week - 7 AND b.pickup_zip = n.pickup_zip GROUP BY 1
"""

TRIP_HISTORY_SQL = f"""
WITH v AS (
    SELECT {TRIP_COLS}, min(delivery) AS valid_from, max(delivery) AS latest
    FROM (SELECT *, 1 AS delivery FROM taxi_trips UNION ALL SELECT *, 2 FROM trip_resend) GROUP BY ALL
)
SELECT {TRIP_COLS}, valid_from,
       CASE WHEN latest = 1 AND CAST(tpep_pickup_datetime AS DATE) IN ({RESENT_DATES_SQL}) THEN 2 END AS valid_to
FROM v
"""
