"""Reference SQL (DuckDB dialect) for the loading jobs' returned tables."""

from __future__ import annotations

from roadcounts.plans.cameras_sql import FILL_CAMERA_GAPS, INGEST_CAMERA_WIDE
from roadcounts.plans.surveys_sql import INTERVAL_TOTALS_WITH_LOCATION, QUARTER_HOUR_TOTALS, utc_start
from roadcounts.schemas import CROSSING_COLUMNS, VEHICLE_COLUMNS

LOAD_INTERSECTION_TABLES = """
SELECT 'count_metadata' AS table_name, count(*) AS source_rows, count(*) AS table_rows, true AS matches FROM count_metadata
UNION ALL SELECT 'locations', count(*), count(*), true FROM locations
UNION ALL SELECT 'raw_data', count(*), count(*), true FROM raw_data
"""

LOAD_COUNTS_TABLE = "SELECT * FROM count_metadata"

APPEND_METADATA_BATCH = "SELECT * FROM count_metadata"

CSV_SCAN_BY_HEADER = "SELECT * FROM count_metadata"

STORE_RAW_DATA_BY_YEAR = """
SELECT CAST(year(try_strptime(count_date, '%Y-%m-%d')) AS INT) AS count_year, count(*) AS n
FROM raw_data GROUP BY 1
"""

INCREMENTAL_QUARTER_HOUR_TOTALS = QUARTER_HOUR_TOTALS

UPDATE_COUNTS_BY_KEY = """
SELECT cam_id, lat, lon, cam_road, count_date,
       CASE WHEN count_num IS NULL AND cam_id IS NOT NULL THEN 0 ELSE count_num END AS count_num
FROM cam_counts
"""

MERGE_METADATA_BATCH = """
WITH usable AS (SELECT * FROM (SELECT DISTINCT * FROM metadata_updates) b
                WHERE _id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY _id) = 1)
SELECT * FROM count_metadata WHERE _id NOT IN (SELECT _id FROM usable) UNION ALL SELECT * FROM usable
"""

CLEAN_SURVEY_INTERVALS = f"""
SELECT _id, count_id, location_id, CAST(count_date AS DATE), {utc_start("time_start")}, {", ".join(VEHICLE_COLUMNS + CROSSING_COLUMNS)}
FROM (SELECT DISTINCT ON (_id) * FROM raw_data)
WHERE regexp_full_match(count_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(count_date AS DATE) IS NOT NULL
  AND {utc_start("time_start")} IS NOT NULL
"""


def _first(column: str, known: str) -> str:
    return f"(SELECT {column} FROM rows r WHERE r.location_id = i.location_id AND {known} ORDER BY source, newest DESC, _id LIMIT 1)"


INTERSECTION_DIRECTORY = f"""
WITH merged AS ({MERGE_METADATA_BATCH}),
rows AS (
  SELECT 1 AS source, row_number() OVER (ORDER BY count_date, _id) AS newest, _id, location_id, location, lng, lat,
         centreline_type, centreline_id, px, count_date AS latest FROM merged
  UNION ALL
  SELECT 2, 0, _id, location_id, location, lng, lat, centreline_type, centreline_id, px, latest_count_date FROM locations)
SELECT location_id, {_first("location", "true")},
       {_first("lng", "lng + lat IS NOT NULL")}, {_first("lat", "lng + lat IS NOT NULL")},
       {_first("centreline_type", "centreline_type + centreline_id IS NOT NULL")},
       {_first("centreline_id", "centreline_type + centreline_id IS NOT NULL")},
       {_first("px", "true")}, {_first("latest", "true")},
       (SELECT count(*) FROM merged m WHERE m.location_id = i.location_id)
FROM (SELECT DISTINCT location_id FROM rows) i
"""

SURVEY_CSV_REPORT = INTERVAL_TOTALS_WITH_LOCATION.replace("'2022'", "'2019'")

REPAIR_CAMERA_CSV = f"""
WITH cam_counts AS ({INGEST_CAMERA_WIDE})
SELECT cam_id, lat, lon, cam_road, count_date, count_num FROM ({FILL_CAMERA_GAPS})
"""
