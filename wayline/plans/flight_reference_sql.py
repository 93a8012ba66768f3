"""Reference SQL (DuckDB dialect) stating what each flight analysis returns.

The statements run over ``flight_records`` registered as a view; tests
compare each analysis with them.  Column lists are generated from the
declared layout.
"""

from wayline.layout import FLIGHT_COLUMNS, FLIGHT_LAYOUT

FLIGHT_COLS = ", ".join(FLIGHT_COLUMNS)

DELAY_TYPE_CASE = """CASE WHEN WeatherDelay <> 'NA' THEN 'WeatherDelay'
     WHEN NASDelay <> 'NA' THEN 'NASDelay'
     WHEN SecurityDelay <> 'NA' THEN 'SecurityDelay'
     WHEN LateAircraftDelay <> 'NA' THEN 'LateAircraftDelay'
     WHEN IsArrDelayed = 'YES' OR IsDepDelayed = 'YES' THEN 'UncategorizedDelay'
END"""

LABELLED_SQL = f"SELECT *, {DELAY_TYPE_CASE} AS delay_type FROM flight_records"

DELAY_CLASSIFICATION_SQL = LABELLED_SQL

FLIGHTS_BY_DELAY_TYPE_SQL = f"SELECT * FROM ({LABELLED_SQL}) l WHERE delay_type = 'WeatherDelay'"

REPORTED_DELAY_CAUSES_SQL = """
SELECT WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, IsArrDelayed
FROM flight_records
WHERE WeatherDelay <> 'NA' OR NASDelay <> 'NA' OR SecurityDelay <> 'NA' OR LateAircraftDelay <> 'NA'
"""

DELAY_TYPE_COUNTS_SQL = f"""
SELECT delay_type, CAST(count(*) AS BIGINT) AS flights FROM ({LABELLED_SQL}) l GROUP BY 1
"""

DELAY_TYPE_BY_CARRIER_MONTH_SQL = f"""
SELECT UniqueCarrier, Year, Month, delay_type, CAST(count(*) AS BIGINT) AS flights
FROM ({LABELLED_SQL}) l GROUP BY 1, 2, 3, 4
"""

DELAY_TYPE_BY_ORIGIN_SQL = f"""
SELECT Origin, delay_type, CAST(count(*) AS BIGINT) AS flights,
       count(*) / SUM(count(*)) OVER (PARTITION BY Origin) AS share
FROM ({LABELLED_SQL}) l GROUP BY 1, 2
"""

_FLAG_COLUMNS = ("IsArrDelayed", "IsDepDelayed", "CancellationCode")
_MINUTE_COLUMNS = ("WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "CarrierDelay")

FLAG_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM flight_records GROUP BY 2"
        for c in _FLAG_COLUMNS
    ]
    + [
        f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM flight_records "
        f"WHERE {c} IS NULL OR NOT regexp_full_match({c}, '[+-]?[0-9]+') GROUP BY 2"
        for c in _MINUTE_COLUMNS
    ]
)

FLIGHT_COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE {c} = 'NA') AS BIGINT)" if t == "string" else "CAST(0 AS BIGINT)")
    + " AS na_count, CAST(count(*) AS BIGINT) AS rows FROM flight_records"
    for c, t in FLIGHT_LAYOUT
)

FLIGHT_COLUMN_DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM flight_records"
    for c in FLIGHT_COLUMNS
)

FLIGHT_DEPTIME_NULL_PROFILE_SQL = """
SELECT CAST(count(*) FILTER (WHERE DepTime IS NULL) AS BIGINT) AS null_deptime_count,
       CAST(count(*) AS BIGINT) AS rows
FROM flight_records
"""

FLIGHT_DEPTIME_DISTINCT_PROFILE_SQL = """
SELECT CAST(count(DISTINCT DepTime) AS BIGINT) AS deptime_count, CAST(count(*) AS BIGINT) AS rows
FROM flight_records
"""

DUPLICATE_FLIGHT_ROWS_SQL = f"""
SELECT {FLIGHT_COLS}, CAST(count(*) AS BIGINT) AS copies
FROM flight_records GROUP BY ALL HAVING count(*) >= 2
"""

LATE_FLIGHT_FILES_SQL = """
WITH r AS (
  SELECT landing_file, landed_at,
         CAST(landed_at AS DATE) - CAST(try_strptime(
             CAST(Year AS VARCHAR) || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR),
             '%Y-%m-%d') AS DATE) AS lag
  FROM flight_records
)
SELECT landing_file, min(landed_at) AS landed_at,
       CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows,
       CAST(count(*) AS BIGINT) AS rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY landing_file HAVING count(*) FILTER (WHERE lag > 7) > 0
"""

_ROW_JSON = "to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in FLIGHT_COLUMNS) + "))"

REPLAYED_FLIGHT_FILES_SQL = f"""
WITH r AS (SELECT landing_file, landed_at, {_ROW_JSON} AS row_text FROM flight_records),
files AS (
  SELECT landing_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
         string_agg(row_text, chr(10) ORDER BY row_text) AS content
  FROM r GROUP BY landing_file
),
ranked AS (
  SELECT *, first_value(landing_file) OVER (PARTITION BY content ORDER BY landed_at, landing_file) AS original_file
  FROM files
)
SELECT landing_file, original_file, rows FROM ranked WHERE landing_file <> original_file
"""

DEPARTURE_DELAY_QUANTILES_BY_ORIGIN_SQL = """
WITH d AS (
  SELECT Origin, CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END AS v FROM flight_records
),
r AS (
  SELECT Origin, v, row_number() OVER (PARTITION BY Origin ORDER BY v) AS rk,
         count(*) OVER (PARTITION BY Origin) AS n
  FROM d WHERE v IS NOT NULL
)
SELECT Origin, CAST(max(n) AS BIGINT) AS flights,
       min(v) FILTER (WHERE rk >= ceil(n * 0.5)) AS median_dep_delay,
       min(v) FILTER (WHERE rk >= ceil(n * 0.9)) AS p90_dep_delay
FROM r GROUP BY Origin
"""

LABEL_COUNTS = """CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE delay_type = 'WeatherDelay') AS BIGINT) AS weather,
       CAST(count(*) FILTER (WHERE delay_type = 'NASDelay') AS BIGINT) AS nas,
       CAST(count(*) FILTER (WHERE delay_type = 'SecurityDelay') AS BIGINT) AS security,
       CAST(count(*) FILTER (WHERE delay_type = 'LateAircraftDelay') AS BIGINT) AS late_aircraft,
       CAST(count(*) FILTER (WHERE delay_type = 'UncategorizedDelay') AS BIGINT) AS uncategorized,
       CAST(count(*) FILTER (WHERE delay_type IS NULL) AS BIGINT) AS unlabelled"""

FLIGHT_DATE = """CASE WHEN Year BETWEEN 1 AND 9999 THEN CAST(try_strptime(
    lpad(CAST(Year AS VARCHAR), 4, '0') || '-' || CAST(Month AS VARCHAR) || '-' || CAST(DayofMonth AS VARCHAR),
    '%Y-%m-%d') AS DATE) END"""


def whole_number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS INTEGER) END"


FLIGHT_ROUTE_DELAY_DAILY_SQL = f"""
SELECT {FLIGHT_DATE} AS flight_date, Origin, Dest, {LABEL_COUNTS},
       quantile_cont(CAST({whole_number("DepDelay")} AS DOUBLE), 0.5) AS dep_delay_p50,
       quantile_cont(CAST({whole_number("DepDelay")} AS DOUBLE), 0.9) AS dep_delay_p90
FROM ({LABELLED_SQL}) l GROUP BY 1, 2, 3
"""

_STATED_MINUTES = " UNION ALL ".join(
    f"SELECT UniqueCarrier, Year, Month, '{c}' AS cause, {whole_number(c)} AS minutes FROM flight_records"
    for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
)

DELAY_MINUTES_BY_CAUSE_SQL = f"""
WITH stated AS (SELECT * FROM ({_STATED_MINUTES}) s WHERE minutes IS NOT NULL),
causes AS (
  SELECT UniqueCarrier, Year, Month, cause, CAST(count(*) AS BIGINT) AS flights, CAST(sum(minutes) AS BIGINT) AS minutes
  FROM stated GROUP BY 1, 2, 3, 4
)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY UniqueCarrier, Year, Month), 0) AS share FROM causes
"""


_CLEAN_NUMBERS = (
    "DepTime", "ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)
_CLEAN_COLS = ", ".join(f"{whole_number(c)} AS {c}" if c in _CLEAN_NUMBERS else c for c in FLIGHT_COLUMNS)

FLIGHT_CLEAN_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_CLEAN_COLS}, {FLIGHT_DATE} AS flight_date, delay_type FROM ({LABELLED_SQL}) l) c
WHERE flight_date IS NOT NULL
"""

AIRCRAFT_DELAY_CHAINS_SQL = f"""
WITH d AS (
    SELECT TailNum, {FLIGHT_DATE} AS flight_date, CRSDepTime, Origin,
           coalesce(max(CASE WHEN regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END), 0) AS delay
    FROM flight_records WHERE TailNum <> 'NA' AND CRSDepTime IS NOT NULL AND Origin IS NOT NULL
    GROUP BY 1, 2, 3, 4
), n AS (
    SELECT *, row_number() OVER a AS place, lag(flight_date) OVER a AS day_before FROM d WHERE flight_date IS NOT NULL
    WINDOW a AS (PARTITION BY TailNum ORDER BY flight_date, CRSDepTime, Origin)
), c AS (
    -- late departures in a row have a constant difference of their two numbers
    SELECT *, place - row_number() OVER l AS run, flight_date - day_before > 1 AS gap FROM n WHERE delay > 0
    WINDOW l AS (PARTITION BY TailNum ORDER BY place)
), g AS (
    SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY TailNum, run ORDER BY place) AS part FROM c
)
SELECT TailNum, min(flight_date) AS flight_date, arg_min(CRSDepTime, place) AS CRSDepTime, arg_min(Origin, place) AS Origin,
       max(flight_date) AS last_date, count(*) AS departures, CAST(sum(delay) AS BIGINT) AS delay_minutes, max(delay) AS peak_minutes
FROM g GROUP BY TailNum, run, part
"""

_TYPED_VALUES = " UNION ALL ".join(
    f"SELECT landing_file, '{name}' AS column_name, {name} AS v FROM flight_records" for name, kind in FLIGHT_LAYOUT if kind == "string"
)
FLIGHT_TYPE_DRIFT_SQL = f"""
WITH t AS (
    SELECT landing_file, column_name, CASE
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 1
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN 3 ELSE 4 END AS k
    FROM ({_TYPED_VALUES}) WHERE v <> 'NA'
), u AS (
    SELECT column_name, k AS usual FROM t GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, k) = 1
)
SELECT landing_file, column_name, ['int', 'bigint', 'double', 'string'][usual] AS usual_type,
       ['int', 'bigint', 'double', 'string'][max(k)] AS file_type, count(*) AS rows
FROM t JOIN u USING (column_name) WHERE k > usual GROUP BY landing_file, column_name, usual
"""

FLIGHT_DAILY_CLOSE_SQL = f"""
WITH d AS (
    SELECT *, {FLIGHT_DATE} AS flight_date FROM flight_records
), l AS (
    SELECT *, CAST(landed_at AS DATE) - flight_date > 7 AS late FROM d
    WHERE flight_date < (SELECT max(CAST(landed_at AS DATE)) FROM flight_records) - 7
)
SELECT flight_date, CAST(coalesce(sum(flights), 0) AS BIGINT) AS flights, CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled,
       CAST(coalesce(sum(late_rows), 0) AS BIGINT) AS late_rows
FROM (
    SELECT flight_date, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled, 0 AS late_rows
    FROM (SELECT DISTINCT flight_date, {FLIGHT_COLS} FROM l WHERE NOT late) GROUP BY 1
    UNION ALL
    SELECT flight_date, 0, 0, count(*) FROM l WHERE late GROUP BY 1
) GROUP BY 1
"""
