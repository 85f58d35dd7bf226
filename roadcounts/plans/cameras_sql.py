"""Reference SQL (DuckDB dialect) for the camera reports.

Each constant states, over the source tables registered as views under their
names, what the report of the same name in :mod:`roadcounts.plans.cameras`
returns.  The gap fill is written as one self-join per calendar rule, the
opposite of the single-window plan Spark runs.
"""

from __future__ import annotations

# Rule number -> SQL for the donor date of camera row ``c``.
_YEAR = "CASE WHEN NOT (month(c.count_date) = 2 AND day(c.count_date) = 29) THEN CAST(c.count_date + INTERVAL ({n}) YEAR AS DATE) END"
_DAY = "CAST(c.count_date + INTERVAL ({n}) DAY AS DATE)"
DONOR_DATES = {
    1: _YEAR.format(n=1),
    2: _YEAR.format(n=-1),
    **{
        rule: _DAY.format(n=days)
        for rule, days in zip(range(3, 15), (7, -7, 1, -1, 2, -2, 3, -3, 4, -4, 5, -5))
    },
}


def _fill(rules) -> str:
    joins = "\n".join(
        f"LEFT JOIN cam_counts d{r} ON d{r}.cam_id = c.cam_id AND d{r}.count_date = {DONOR_DATES[r]}" for r in rules
    )
    value = ", ".join(["c.count_num"] + [f"d{r}.count_num" for r in rules])
    rule = " ".join(f"WHEN d{r}.count_num IS NOT NULL THEN {r}" for r in rules)
    return f"""
SELECT c.cam_id, c.lat, c.lon, c.cam_road, c.count_date, coalesce({value}) AS count_num,
       CAST(CASE WHEN c.count_num IS NOT NULL THEN 0 WHEN c.cam_id IS NULL THEN NULL {rule} END AS INT) AS fill_rule
FROM cam_counts c
{joins}
"""


FILL_CAMERA_GAPS = _fill(range(1, 15))
FILL_GAPS_PAST_ONLY = _fill((2, 4, 6, 8, 10, 12, 14))

GAP_SUMMARY = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE fill_rule IS DISTINCT FROM 0) AS missing,
       count(*) FILTER (WHERE fill_rule BETWEEN 1 AND 14) AS filled,
       count(*) FILTER (WHERE fill_rule IS NULL) AS unresolved
FROM ({FILL_CAMERA_GAPS}) f
"""

GAP_SUMMARY_BY_CAMERA = f"""
SELECT cam_id, count(*) AS rows,
       count(*) FILTER (WHERE fill_rule IS DISTINCT FROM 0) AS missing,
       count(*) FILTER (WHERE fill_rule BETWEEN 1 AND 14) AS filled,
       count(*) FILTER (WHERE fill_rule IS NULL) AS unresolved
FROM ({FILL_CAMERA_GAPS}) f WHERE cam_id IS NOT NULL GROUP BY cam_id
"""

FILL_RULE_COUNTS = f"SELECT fill_rule, count(*) AS n FROM ({FILL_CAMERA_GAPS}) f GROUP BY fill_rule"

YEAR_OFFSET_DONOR = f"""
SELECT c.cam_id, c.count_date, d1.count_num AS next_year, d2.count_num AS last_year
FROM cam_counts c
LEFT JOIN cam_counts d1 ON d1.cam_id = c.cam_id AND d1.count_date = {DONOR_DATES[1]}
LEFT JOIN cam_counts d2 ON d2.cam_id = c.cam_id AND d2.count_date = {DONOR_DATES[2]}
WHERE c.cam_id IS NOT NULL
"""

WEEK_OFFSET_DONOR = f"""
SELECT c.cam_id, c.count_date, d3.count_num AS next_week, d4.count_num AS last_week
FROM cam_counts c
LEFT JOIN cam_counts d3 ON d3.cam_id = c.cam_id AND d3.count_date = {DONOR_DATES[3]}
LEFT JOIN cam_counts d4 ON d4.cam_id = c.cam_id AND d4.count_date = {DONOR_DATES[4]}
WHERE c.cam_id IS NOT NULL
"""

NEAR_DAY_DONOR = """
SELECT c.cam_id, c.count_date,
       (SELECT CAST(o.k AS INT) FROM (VALUES (1, 1), (2, -1), (3, 2), (4, -2), (5, 3), (6, -3), (7, 4), (8, -4), (9, 5), (10, -5)) o(p, k)
        JOIN cam_counts d ON d.cam_id = c.cam_id AND d.count_date = CAST(c.count_date + INTERVAL (o.k) DAY AS DATE)
        WHERE d.count_num IS NOT NULL ORDER BY o.p LIMIT 1) AS near_offset,
       (SELECT d.count_num FROM (VALUES (1, 1), (2, -1), (3, 2), (4, -2), (5, 3), (6, -3), (7, 4), (8, -4), (9, 5), (10, -5)) o(p, k)
        JOIN cam_counts d ON d.cam_id = c.cam_id AND d.count_date = CAST(c.count_date + INTERVAL (o.k) DAY AS DATE)
        WHERE d.count_num IS NOT NULL ORDER BY o.p LIMIT 1) AS near_count
FROM cam_counts c WHERE c.cam_id IS NOT NULL
"""

SHIFT_YEAR_DATES = """
SELECT count_date,
       CASE WHEN strftime(count_date, '%m-%d') <> '02-29' THEN make_date(year(count_date) + 1, month(count_date), day(count_date)) END AS next_year,
       CASE WHEN strftime(count_date, '%m-%d') <> '02-29' THEN make_date(year(count_date) - 1, month(count_date), day(count_date)) END AS last_year
FROM (SELECT DISTINCT count_date FROM cam_counts) d
"""

MISSING_COUNT_ROWS = "SELECT * FROM cam_counts WHERE count_num IS NULL"

CAMERA_POINT_LOOKUP = """
SELECT cam_id, count_date, count_num FROM cam_counts WHERE cam_id = 'tc-0050001' AND count_date = DATE '2020-02-29'
"""

DISTINCT_CAMERA_ATTRIBUTES = "SELECT DISTINCT cam_id, lat, lon, cam_road FROM cam_counts WHERE cam_id IS NOT NULL"

CAMERA_OUTAGE_RUNS = """
WITH span AS (
  SELECT cam_id, min(count_date) AS lo, max(count_date) AS hi FROM cam_counts WHERE cam_id IS NOT NULL GROUP BY cam_id
), days AS (
  SELECT s.cam_id, CAST(g.d AS DATE) AS d FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
), marked AS (
  SELECT x.cam_id, x.d,
         EXISTS (SELECT 1 FROM cam_counts c WHERE c.cam_id = x.cam_id AND c.count_date = x.d AND c.count_num IS NOT NULL) AS counted,
         EXISTS (SELECT 1 FROM cam_counts c WHERE c.cam_id = x.cam_id AND c.count_date = x.d AND c.count_num IS NULL) AS null_row
  FROM days x
), grouped AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY cam_id ORDER BY d) AS INT) AS island
  FROM marked WHERE NOT counted
)
SELECT cam_id, min(d) AS run_start, max(d) AS run_end, CAST(count(*) AS INT) AS days,
       CAST(count(*) FILTER (WHERE null_row) AS INT) AS null_rows,
       CAST(count(*) FILTER (WHERE NOT null_row) AS INT) AS absent_days
FROM grouped GROUP BY cam_id, island
"""

WKT_POINT_COORDINATES = """
SELECT traffic_camera,
       CAST(regexp_extract(WKT, '\\(\\s*([^\\s)]+)\\s+([^\\s)]+)', 2) AS DOUBLE) AS lat,
       CAST(regexp_extract(WKT, '\\(\\s*([^\\s)]+)\\s+([^\\s)]+)', 1) AS DOUBLE) AS lon
FROM camera_wide
"""

INGEST_CAMERA_WIDE = """
SELECT traffic_camera AS cam_id,
       CAST(regexp_extract(WKT, '\\(\\s*([^\\s)]+)\\s+([^\\s)]+)', 2) AS DOUBLE) AS lat,
       CAST(regexp_extract(WKT, '\\(\\s*([^\\s)]+)\\s+([^\\s)]+)', 1) AS DOUBLE) AS lon,
       camera_road AS cam_road,
       CAST(strptime(label, 'x%Y_%m_%d') AS DATE) AS count_date,
       CAST(CASE WHEN isnan(v) THEN NULL ELSE v END AS BIGINT) AS count_num
FROM (SELECT * EXCLUDE (traffic_source) FROM camera_wide) w
UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS(* EXCLUDE (WKT, traffic_camera, camera_road)))) u
"""

PARSE_DATE_LABELS = """
SELECT column_name AS label, CAST(strptime(column_name, 'x%Y_%m_%d') AS DATE) AS count_date
FROM (DESCRIBE camera_wide) d
WHERE column_name NOT IN ('WKT', 'traffic_source', 'traffic_camera', 'camera_road')
"""

CAMERA_WEEKDAY_PROFILE = """
SELECT cam_id, CAST(isodow(count_date) AS INT) AS weekday, count(*) AS days, avg(count_num) AS mean_count
FROM cam_counts WHERE cam_id IS NOT NULL AND count_num IS NOT NULL
GROUP BY cam_id, isodow(count_date)
"""

CAMERA_ANOMALY_DAYS = """
WITH o AS (
  SELECT cam_id, count_date, count_num, isodow(count_date) AS wd
  FROM cam_counts WHERE cam_id IS NOT NULL AND count_num IS NOT NULL
), s AS (
  SELECT cam_id, wd, avg(count_num) AS m, stddev_pop(count_num) AS sd FROM o GROUP BY 1, 2
)
SELECT o.cam_id, o.count_date, o.count_num, s.m AS weekday_mean, s.sd AS weekday_std,
       (o.count_num - s.m) / s.sd AS z
FROM o JOIN s USING (cam_id, wd)
WHERE s.sd > 0 AND abs((o.count_num - s.m) / s.sd) > 3.0
"""

ANNUAL_AVERAGE_DAILY_TRAFFIC = """
SELECT cam_id, year, CAST(sum(n) AS INT) AS days, avg(mean) AS aadt
FROM (SELECT cam_id, year, weekday, sum(n) AS n, avg(mean) AS mean, list(month) AS months
      FROM (SELECT cam_id, year(count_date) AS year, month(count_date) AS month, dayofweek(count_date) AS weekday,
                   count(*) AS n, avg(count_num) AS mean
            FROM cam_counts WHERE cam_id IS NOT NULL AND count_num IS NOT NULL GROUP BY ALL) c
      GROUP BY 1, 2, 3) w
GROUP BY 1, 2 HAVING count(*) = 7 AND len(list_distinct(flatten(list(months)))) = 12
"""

MONTHLY_CAMERA_COVERAGE = f"""
WITH filled AS ({FILL_CAMERA_GAPS}),
months AS (
  SELECT cam_id, CAST(unnest(generate_series(date_trunc('month', min(count_date)), date_trunc('month', max(count_date)),
                                             INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cam_counts WHERE cam_id IS NOT NULL GROUP BY 1),
counted AS (
  SELECT m.cam_id, m.month, day(last_day(m.month)) AS days, count(*) FILTER (fill_rule = 0) AS observed, count(count_num) AS after_fill
  FROM months m LEFT JOIN filled f ON f.cam_id = m.cam_id AND date_trunc('month', f.count_date) = m.month GROUP BY 1, 2)
SELECT *, observed / days, after_fill / days FROM counted
"""

TRAFFIC_CHANGE_BY_ROAD = """
SELECT upper(trim(regexp_replace(c.cam_road, ' +', ' ', 'g'))) AS road, CAST(date_trunc('month', c.count_date) AS DATE) AS month,
       count(DISTINCT c.cam_id), count(*), CAST(sum(c.count_num) AS BIGINT), CAST(sum(b.count_num) AS BIGINT),
       sum(c.count_num) / nullif(sum(b.count_num), 0)
FROM cam_counts c JOIN cam_counts b ON b.cam_id = c.cam_id AND b.count_date = c.count_date - 364
WHERE c.count_num IS NOT NULL AND b.count_num IS NOT NULL GROUP BY 1, 2
"""


def _accuracy(rule: int) -> str:
    earlier = "".join(f" AND d{r}.count_num IS NULL" for r in range(1, rule))
    joins = " ".join(
        f"LEFT JOIN cam_counts d{r} ON d{r}.cam_id = c.cam_id AND d{r}.count_date = {DONOR_DATES[r]}" for r in range(1, rule + 1)
    )
    used = f"d{rule}.count_num IS NOT NULL{earlier}"
    error = f"d{rule}.count_num - c.count_num"
    return f"""
SELECT {rule} AS fill_rule, count({error}) AS n, avg({error}), avg(abs({error})),
       count(*) FILTER ({used}), avg(abs({error})) FILTER ({used})
FROM cam_counts c {joins} WHERE c.cam_id IS NOT NULL AND c.count_num IS NOT NULL
"""


GAP_FILL_ACCURACY = " UNION ALL ".join(_accuracy(rule) for rule in range(1, 15))
