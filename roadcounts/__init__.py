"""roadcounts: road-traffic count analytics on Spark DataFrames.

The package turns intersection turning-movement surveys and daily camera
counts into reports, repairs and forecasts.  Everything is expressed as
DataFrame-to-DataFrame or Column-to-Column functions, so the work is planned
by Catalyst and runs distributed; only small validation results and the
forecaster's shared weights are ever brought to the driver.

Subpackages:

* ``functions`` -- column expressions (time buckets, vehicle totals, dates,
  WKT points, fail-fast checks).
* ``operators`` -- DataFrame transformations (interval totals, gap filling,
  reshaping, samples, forecasting, training-log parsing, survey checks).
* ``sources``  -- readers and writers: project tables, CSV by header, whole
  text files and a folder of stored tables that a failed write leaves as they were.
* ``plans``    -- jobs of ``(spark, tables_dir)`` that read the project's
  tables and run one report or load end to end.
* ``streaming`` -- Structured Streaming jobs for files that arrive over time.

``python -m roadcounts --list`` lists the jobs; ``python -m roadcounts JOB
TABLES_DIR --out PATH`` runs one and writes its result as Parquet.
"""

__version__ = "0.1.0"
