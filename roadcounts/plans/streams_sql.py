"""Reference SQL (DuckDB dialect) for what the streaming jobs leave behind."""

from __future__ import annotations

from roadcounts.plans.cameras_sql import INGEST_CAMERA_WIDE
from roadcounts.plans.logs_sql import LOG_EPOCHS
from roadcounts.plans.surveys_sql import QUARTER_HOUR_TOTALS

STREAM_RAW_DATA_INGEST = "SELECT * FROM raw_data"
STREAM_QUARTER_HOUR_TOTALS = QUARTER_HOUR_TOTALS
STREAM_CAMERA_INGEST = INGEST_CAMERA_WIDE
STREAM_TRAINING_LOG_EPOCHS = LOG_EPOCHS
