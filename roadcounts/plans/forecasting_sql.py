"""Reference SQL (DuckDB dialect) for the sample and graph reports.

The model stages have no SQL here; they are checked against a dense NumPy
calculation in the tests.
"""

from __future__ import annotations

from roadcounts.plans.cameras_sql import FILL_CAMERA_GAPS


def _windows(source: str, missing: str) -> str:
    """Aligned windows (8 in, 2 out) over the known cameras of ``source``."""
    return f"""
WITH c AS (SELECT * FROM ({source}) s WHERE cam_id IS NOT NULL),
b AS (SELECT min(count_date) AS lo, max(count_date) AS hi FROM c),
grid AS (
  SELECT n.cam_id, CAST(g.d AS DATE) AS d, CAST(datediff('day', b.lo, CAST(g.d AS DATE)) AS BIGINT) AS i
  FROM (SELECT DISTINCT cam_id FROM c) n, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
),
v AS (
  SELECT grid.cam_id, grid.i, coalesce(CAST(c.count_num AS DOUBLE), {missing}) AS val
  FROM grid LEFT JOIN c ON c.cam_id = grid.cam_id AND c.count_date = grid.d
)
SELECT s.i AS sample_idx, s.cam_id AS node_id,
  (SELECT list(v2.val ORDER BY v2.i) FROM v v2 WHERE v2.cam_id = s.cam_id AND v2.i BETWEEN s.i AND s.i + 7) AS x,
  (SELECT list(v2.val ORDER BY v2.i) FROM v v2 WHERE v2.cam_id = s.cam_id AND v2.i BETWEEN s.i + 8 AND s.i + 9) AS y
FROM v s, b WHERE s.i <= datediff('day', b.lo, b.hi) + 1 - 10
"""


SLIDING_SAMPLES = _windows("SELECT * FROM cam_counts", "NULL")
MODEL_SAMPLES = _windows(FILL_CAMERA_GAPS, "0.0")

SAMPLE_COUNT = """
SELECT CAST(datediff('day', min(count_date), max(count_date)) + 1 AS BIGINT) AS days,
       count(DISTINCT cam_id) AS nodes,
       CAST(greatest(days - 9, 0) AS BIGINT) AS samples,
       CAST(greatest(days - 9, 0) * count(DISTINCT cam_id) AS BIGINT) AS rows
FROM cam_counts WHERE cam_id IS NOT NULL
"""

SENSOR_GRAPH_DEGREES = """
WITH n AS (SELECT DISTINCT cam_id AS node_id FROM cam_counts WHERE cam_id IS NOT NULL)
SELECT node_id,
  (SELECT count(*) FROM sensor_edges e WHERE e.dst = n.node_id AND e.src <> e.dst AND e.src IN (SELECT node_id FROM n)) AS in_edges,
  (SELECT count(*) FROM sensor_edges e WHERE e.src = n.node_id AND e.src <> e.dst AND e.dst IN (SELECT node_id FROM n)) AS out_edges,
  (SELECT count(*) FROM sensor_edges e WHERE e.src = n.node_id AND e.dst NOT IN (SELECT node_id FROM n)) AS unknown_targets,
  (SELECT count(*) FROM sensor_edges e WHERE e.src = n.node_id AND e.dst = n.node_id) AS self_loops
FROM n
"""
