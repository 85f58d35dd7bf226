"""Reference SQL (DuckDB dialect) for the planning jobs: what each returns, over the source tables."""

from __future__ import annotations

from roadcounts.operators.movements import TURNING_ACROSS
from roadcounts.plans.cameras_sql import ANNUAL_AVERAGE_DAILY_TRAFFIC
from roadcounts.plans.surveys_sql import VEHICLE_SUM, quarter_of, utc_start
from roadcounts.schemas import DIRECTIONS, TURNS, VEHICLE_CLASSES

ONCE = "(SELECT DISTINCT ON (_id) * FROM raw_data)"


def _sum(directions=DIRECTIONS, turns=TURNS, cell="{}") -> str:
    return " + ".join(cell.format(f"{d}_{v}_{t}") for d in directions for v in VEHICLE_CLASSES for t in turns)


def _crossing(side: str) -> str:
    turning = " + ".join(_sum((d,), (t,)) for d, t in TURNING_ACROSS[side])
    return f"""
SELECT location_id, '{side}' AS crossing, count(*) AS intervals, CAST(sum({side}_peds) AS BIGINT) AS pedestrians,
       CAST(sum({turning}) AS BIGINT) AS turning_vehicles, avg({side}_peds * ({turning})) AS conflicts
FROM {ONCE} WHERE {side}_peds + {turning} IS NOT NULL GROUP BY 1
"""


CROSSING_CONFLICTS = " UNION ALL ".join(_crossing(side) for side in TURNING_ACROSS)

_PARTS = [_sum(directions=(d,)) for d in DIRECTIONS] + [_sum(turns=(t,)) for t in TURNS]

DIRECTIONAL_SPLIT = f"""
SELECT count_id, location_id, interval_start, CAST(sum(total) AS BIGINT) AS vehicles,
       {", ".join(f"sum(part[{i}]) / nullif(sum(total), 0)" for i in range(1, 8))}
FROM (SELECT count_id, location_id, {quarter_of(utc_start("time_start"))} AS interval_start, {VEHICLE_SUM} AS total,
             CASE WHEN {VEHICLE_SUM} IS NOT NULL THEN [{", ".join(_PARTS)}] END AS part FROM {ONCE})
GROUP BY 1, 2, 3
"""

SIGNAL_CANDIDATES = f"""
WITH hourly AS (
  SELECT location_id, count_id, date_trunc('hour', {utc_start("time_start")}) AS hour,
         {", ".join(f"sum({_sum((d,), cell='coalesce({}, 0)')}) AS {d}" for d in DIRECTIONS)}
  FROM {ONCE} WHERE {utc_start("time_start")} IS NOT NULL
    AND location_id NOT IN (SELECT location_id FROM raw_data WHERE px IS NOT NULL
                            UNION SELECT location_id FROM locations WHERE px IS NOT NULL)
  GROUP BY 1, 2, 3),
sided AS (SELECT *, sum(sb + nb) OVER s >= sum(eb + wb) OVER s AS ns FROM hourly WINDOW s AS (PARTITION BY location_id, count_id)),
surveys AS (
  SELECT location_id, count_id, count(*) FILTER (CASE WHEN ns THEN sb + nb >= 500 AND greatest(eb, wb) >= 150
                                                      ELSE eb + wb >= 500 AND greatest(sb, nb) >= 150 END) AS busy
  FROM sided GROUP BY 1, 2)
SELECT DISTINCT ON (location_id) location_id, count_id, busy, busy >= 8 FROM surveys ORDER BY location_id, busy DESC, count_id
"""

BUILD_SENSOR_GRAPH = """
WITH cams AS (SELECT DISTINCT ON (cam_id) cam_id, lat, lon FROM cam_counts WHERE cam_id IS NOT NULL ORDER BY cam_id, count_date DESC),
pairs AS (
  SELECT b.cam_id AS src, a.cam_id AS dst,
         2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_m
  FROM cams a JOIN cams b ON a.cam_id <> b.cam_id)
SELECT src, dst, distance_m FROM pairs QUALIFY row_number() OVER (PARTITION BY dst ORDER BY distance_m, src) <= 4
"""

SURVEY_ANNUAL_TRAFFIC = f"""
WITH volumes AS (
  SELECT count_id, location_id, count_date, substr(time_start, 12, 2) AS hour, 4 * avg({VEHICLE_SUM}) AS volume
  FROM {ONCE} WHERE {utc_start("time_start")} IS NOT NULL AND {VEHICLE_SUM} IS NOT NULL GROUP BY ALL),
whole AS (SELECT * FROM volumes QUALIFY count(*) OVER (PARTITION BY count_id, location_id, count_date) = 24),
shares AS (SELECT hour, sum(volume) / (SELECT nullif(sum(volume), 0) FROM whole) AS share FROM whole GROUP BY 1),
averages AS ({ANNUAL_AVERAGE_DAILY_TRAFFIC}),
seasons AS (
  SELECT month(c.count_date) AS month, dayofweek(c.count_date) AS weekday, avg(c.count_num / a.aadt) AS factor
  FROM cam_counts c JOIN averages a ON a.cam_id = c.cam_id AND a.year = year(c.count_date)
  WHERE c.count_num IS NOT NULL AND a.aadt > 0 GROUP BY 1, 2),
surveys AS (
  SELECT count_id, location_id, count_date, count(*) AS hours, sum(volume) / nullif(sum(share), 0) AS day_vehicles,
         try_strptime(count_date, '%Y-%m-%d') AS day
  FROM volumes LEFT JOIN shares USING (hour) GROUP BY 1, 2, 3)
SELECT count_id, location_id, count_date, hours, day_vehicles, day_vehicles / nullif(factor, 0) AS aadt
FROM surveys LEFT JOIN seasons ON month = month(day) AND weekday = dayofweek(day)
"""
