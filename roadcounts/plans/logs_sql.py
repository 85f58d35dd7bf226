"""Reference SQL (DuckDB dialect) for the training-log reports.

RE2 has no Unicode ``\\w``, so names are matched with Unicode classes.
"""

from __future__ import annotations

_PARAM = "([\\p{L}\\p{N}_]+)\\s*=\\s*(\\S+)"
_EPOCH = "Epoch \\[([0-9]+)/([0-9]+)\\] Training Loss: ([0-9]+\\.[0-9]+) Validation Loss: ([0-9]+\\.[0-9]+)"

LOG_PARAMETERS = f"""
SELECT run, CAST(unnest(range(1, len(n) + 1)) AS INT) AS pos, unnest(n) AS name, unnest(v) AS value
FROM (SELECT run, regexp_extract_all(text, '{_PARAM}', 1) AS n, regexp_extract_all(text, '{_PARAM}', 2) AS v
      FROM (SELECT DISTINCT run, text FROM training_logs) d) m
"""

LOG_EPOCHS = f"""
SELECT run, CAST(unnest(range(1, len(e) + 1)) AS INT) AS pos, CAST(unnest(e) AS INT) AS epoch,
       CAST(unnest(a) AS DOUBLE) AS train_loss, CAST(unnest(b) AS DOUBLE) AS val_loss
FROM (SELECT run, regexp_extract_all(text, '{_EPOCH}', 1) AS e, regexp_extract_all(text, '{_EPOCH}', 3) AS a,
             regexp_extract_all(text, '{_EPOCH}', 4) AS b
      FROM (SELECT DISTINCT run, text FROM training_logs) d) m
"""

PARAMETER_SUMMARY = f"""
SELECT run, coalesce((SELECT string_agg(p.name || ': ' || p.value, chr(10) ORDER BY p.pos)
                      FROM ({LOG_PARAMETERS}) p WHERE p.run = d.run), '') AS summary
FROM (SELECT DISTINCT run FROM training_logs) d
"""

BEST_EPOCH_PER_RUN = f"""
SELECT run, pos, epoch, train_loss, val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY val_loss, pos) AS rn FROM ({LOG_EPOCHS}) e) x
WHERE rn = 1
"""

LEARNING_RATE_COMPARISON = f"""
SELECT l.lr, count(*) AS runs, avg(b.val_loss) AS mean_best_val_loss
FROM (SELECT run, arg_min(value, pos) AS lr FROM ({LOG_PARAMETERS}) p WHERE name = 'lr' GROUP BY run) l
JOIN ({BEST_EPOCH_PER_RUN}) b USING (run)
GROUP BY l.lr
"""

TRAINING_LOG_TABLES = LOG_EPOCHS
