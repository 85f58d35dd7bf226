"""Reference SQL (DuckDB dialect) for the survey reports.

Each constant states, as plain SQL over the source tables registered as
views under their names, what the report of the same name in
:mod:`roadcounts.plans.surveys` returns.  The tests compare the two.
"""

from __future__ import annotations

from roadcounts.schemas import CROSSING_COLUMNS, RAW_DATA_SCHEMA, VEHICLE_COLUMNS

VEHICLE_SUM = " + ".join(VEHICLE_COLUMNS)
ALL_RAW_COLUMNS = ", ".join(f.name for f in RAW_DATA_SCHEMA.fields)
assert len(VEHICLE_COLUMNS) + len(CROSSING_COLUMNS) == 48

_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?([+-][0-9]{2}(:[0-9]{2})?)?"
_OFFSET = "([+-])([0-9]{2})(:([0-9]{2}))?$"


def utc_start(t: str) -> str:
    """SQL for the UTC timestamp of ISO start text ``t`` (NULL if unreadable)."""
    oh = f"coalesce(try_cast(nullif(regexp_extract({t}, '{_OFFSET}', 2), '') AS INT), 0)"
    om = f"coalesce(try_cast(nullif(regexp_extract({t}, '{_OFFSET}', 4), '') AS INT), 0)"
    sign = f"(CASE WHEN regexp_extract({t}, '{_OFFSET}', 1) = '-' THEN -1 ELSE 1 END)"
    ss = f"(CASE WHEN substr({t}, 17, 1) = ':' THEN try_cast(substr({t}, 18, 2) AS INT) ELSE 0 END)"
    hh = f"try_cast(substr({t}, 12, 2) AS INT)"
    mi = f"try_cast(substr({t}, 15, 2) AS INT)"
    day = f"try_cast(substr({t}, 1, 10) AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO}') AND {day} IS NOT NULL AND {hh} < 24 AND {mi} < 60"
        f" AND {ss} < 60 AND {oh} < 24 AND {om} < 60"
        f" THEN CAST({day} AS TIMESTAMP) + to_hours({hh}) + to_minutes({mi}) - {sign} * (to_hours({oh}) + to_minutes({om}))"
        f" END)"
    )


def quarter_of(ts: str) -> str:
    """SQL for the start of the quarter hour holding timestamp ``ts``."""
    return (
        f"date_trunc('hour', {ts}) + to_minutes(CASE WHEN minute({ts}) < 15 THEN 0 WHEN minute({ts}) < 30 THEN 15"
        f" WHEN minute({ts}) < 45 THEN 30 ELSE 45 END)"
    )


_QUARTERS_2022 = f"""
SELECT location_id, {quarter_of('ts')} AS interval_start, CAST(sum(row_total) AS BIGINT) AS total_counts
FROM (SELECT location_id, {utc_start('time_start')} AS ts, ({VEHICLE_SUM}) AS row_total
      FROM raw_data WHERE starts_with(count_date, '2022')) r
GROUP BY 1, 2
"""

QUARTER_HOUR_TOTALS = _QUARTERS_2022 + " ORDER BY 1, 2 NULLS FIRST"

HOURLY_TOTALS_ALL_YEARS = f"""
SELECT location_id, date_trunc('hour', ts) AS interval_start, CAST(sum(row_total) AS BIGINT) AS total_counts
FROM (SELECT location_id, {utc_start('time_start')} AS ts, ({VEHICLE_SUM}) AS row_total FROM raw_data) r
GROUP BY 1, 2
"""

DAILY_VEHICLE_TOTALS = f"""
SELECT location_id, count_date, count(*) AS rows, CAST(sum({VEHICLE_SUM}) AS BIGINT) AS total_counts
FROM raw_data GROUP BY 1, 2
"""

VEHICLE_ROW_TOTALS = f"""
SELECT _id, count_id, location_id, CAST({VEHICLE_SUM} AS BIGINT) AS vehicle_total FROM raw_data
"""

QUARTER_HOUR_BUCKETS = f"""
SELECT time_start, {quarter_of(utc_start('time_start'))} AS interval_start
FROM (SELECT DISTINCT time_start FROM raw_data) s
"""

FILTER_COUNT_DATE_PREFIX = """
SELECT _id, count_id, count_date, location_id, time_start FROM raw_data
WHERE substr(count_date, 1, 7) = '2022-06'
"""

PEAK_QUARTER_HOUR_PER_LOCATION = f"""
SELECT location_id, interval_start, total_counts FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY total_counts DESC, interval_start) AS rn
  FROM ({_QUARTERS_2022}) q WHERE interval_start IS NOT NULL AND total_counts IS NOT NULL) x
WHERE rn = 1
"""

_FIRST_LOCATION = """
SELECT location_id, location, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY _id) AS rn FROM locations) l WHERE rn = 1
"""

INTERVAL_TOTALS_WITH_LOCATION = f"""
SELECT q.location_id, q.interval_start, q.total_counts, l.location, l.lat, l.lng
FROM ({_QUARTERS_2022}) q LEFT JOIN ({_FIRST_LOCATION}) l USING (location_id)
"""

TOP_LOCATIONS = f"""
SELECT t.location_id, l.location, t.n, l.lat, l.lng
FROM (SELECT location_id, count(*) AS n FROM count_metadata GROUP BY 1 ORDER BY n DESC, location_id LIMIT 100) t
LEFT JOIN ({_FIRST_LOCATION}) l USING (location_id)
ORDER BY t.n DESC, t.location_id
"""

TOP_LOCATIONS_BY_VOLUME = f"""
SELECT t.location_id, l.location, t.n, l.lat, l.lng
FROM (SELECT location_id, CAST(coalesce(sum({VEHICLE_SUM}), 0) AS BIGINT) AS n FROM raw_data
      GROUP BY 1 ORDER BY n DESC, location_id LIMIT 100) t
LEFT JOIN ({_FIRST_LOCATION}) l USING (location_id)
ORDER BY t.n DESC, t.location_id
"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}"
    for name in (
        "raw_data",
        "count_metadata",
        "metadata_updates",
        "locations",
        "camera_wide",
        "cam_counts",
        "sensor_edges",
        "model_weights",
        "training_logs",
    )
)

SURVEY_COVERAGE = """
SELECT m._id, m.count_id, m.location_id,
       (SELECT count(*) FROM raw_data r WHERE r.count_id = m.count_id) AS raw_rows
FROM count_metadata m
"""

SURVEY_ROW_QUALITY = f"""
SELECT count_id, count(*) AS rows,
       count(*) FILTER (WHERE ({VEHICLE_SUM}) IS NULL) AS null_total_rows,
       count(*) FILTER (WHERE {utc_start('time_start')} IS NULL) AS bad_time_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {ALL_RAW_COLUMNS} FROM raw_data d
                                         WHERE d.count_id IS NOT DISTINCT FROM r.count_id)) AS repeated_rows
FROM raw_data r GROUP BY count_id
"""

REPEATED_RAW_ROWS = f"""
SELECT _id, count(*) AS copies FROM raw_data GROUP BY {ALL_RAW_COLUMNS} HAVING count(*) > 1
"""

METADATA_KEY_VIOLATIONS = """
SELECT 'null_key' AS problem, CAST(NULL AS BIGINT) AS _id, count(*) AS rows
FROM metadata_updates WHERE _id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'repeated_in_batch', _id, count(*) FROM metadata_updates WHERE _id IS NOT NULL
GROUP BY _id HAVING count(*) > 1
UNION ALL
SELECT 'already_present', _id, count(*) FROM metadata_updates
WHERE _id IN (SELECT _id FROM count_metadata) GROUP BY _id
"""

SURVEY_TIME_COVERAGE = f"""
SELECT count_id, min(b) AS first_interval, max(b) AS last_interval, count(DISTINCT b) AS buckets,
       coalesce(CAST(datediff('minute', min(b), max(b)) / 15 + 1 AS BIGINT) - count(DISTINCT b), 0) AS missing_buckets
FROM (SELECT count_id, {quarter_of(utc_start('time_start'))} AS b FROM raw_data) r
GROUP BY count_id
"""

LOCATION_NAME_VARIANTS = """
WITH names AS (
  SELECT location_id, location FROM raw_data WHERE location IS NOT NULL
  UNION ALL SELECT location_id, location FROM count_metadata WHERE location IS NOT NULL
  UNION ALL SELECT location_id, location FROM locations WHERE location IS NOT NULL
)
SELECT location_id, count(DISTINCT location) AS spellings,
       count(DISTINCT upper(trim(regexp_replace(location, '\\s+', ' ', 'g')))) AS forms,
       count(*) AS rows
FROM names GROUP BY location_id HAVING count(DISTINCT location) > 1
"""

PEAK_HOUR_FACTOR = f"""
WITH q AS (
  SELECT count_id, {quarter_of(utc_start('time_start'))} AS q, CAST(sum({VEHICLE_SUM}) AS BIGINT) AS volume
  FROM (SELECT DISTINCT * FROM raw_data)
  WHERE {utc_start('time_start')} IS NOT NULL AND ({VEHICLE_SUM}) IS NOT NULL
  GROUP BY 1, 2
), spans AS (
  SELECT a.count_id, a.q, CAST(sum(b.volume) AS BIGINT) AS hour, max(b.volume) AS top
  FROM q a JOIN q b ON a.count_id = b.count_id AND b.q >= a.q AND b.q <= a.q + INTERVAL 45 MINUTE
  GROUP BY 1, 2
)
SELECT count_id, q AS peak_hour_start, hour AS peak_hour_volume, top AS peak_quarter_volume,
       CASE WHEN top > 0 THEN hour / (4.0 * top) END AS phf
FROM (SELECT *, row_number() OVER (PARTITION BY count_id ORDER BY hour DESC, q) AS rn FROM spans) s
WHERE rn = 1
"""
