"""Named Parquet tables in one folder, partitioned by the load that wrote their rows.

A table is a plain partitioned Parquet folder::

    <root>/<name>/load_version=3/load_batch=may/load_run=5f0c.../part-....parquet

Replacing a table writes the next version, appending adds a batch to the newest
one, and readers take the newest version.  Spark leaves its ``_SUCCESS`` file
only when a write is complete, and loads without one are not read, so a failed
or interrupted write leaves the table as it was.  Nothing is ever deleted or
written over; whoever runs the jobs removes old versions when they like.  One
writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

_LOAD = re.compile(r".*/load_version=([0-9]+)/load_batch=([^/]*)/load_run=[^/]*")
_LOAD_COLUMNS = ("load_version", "load_batch", "load_run")


class TableStore:
    """The tables under one shared folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self, name: str) -> tuple[int, dict[str, list[str]]]:
        """The newest version of a table, 0 if there is none, and the folders of its batches' complete loads."""
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/load_version=*/load_batch=*/load_run=*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        loads = sorted(_LOAD.match(file.getPath().getParent().toString()).group(0, 1, 2) for file in found)
        newest, batches = max((int(version) for _, version, _ in loads), default=0), {}
        for folder, version, batch in loads:
            if int(version) == newest:
                batches.setdefault(unquote(batch), []).append(folder)
        return newest, batches

    def exists(self, name: str) -> bool:
        return self._newest(name)[0] > 0

    def batches(self, name: str) -> list[str]:
        """The ids of the batches in the newest version of ``name``."""
        return sorted(self._newest(name)[1])

    def read(self, name: str) -> DataFrame:
        """The rows of the newest version of ``name``."""
        version, batches = self._newest(name)
        if not version:
            raise LookupError(f"no stored table {name!r} under {self.root}")
        folders = [folder for batch in batches.values() for folder in batch]
        table = folders[0].partition("/load_version=")[0]
        return self.spark.read.option("basePath", table).parquet(*folders).drop(*_LOAD_COLUMNS)

    def _load(self, name: str, df: DataFrame, version: int, batch: str, partition_by: list[str]) -> None:
        run = uuid.uuid4().hex[:12]
        path = f"{self.root}/{name}/load_version={version}/load_batch={quote(batch, safe='')}/load_run={run}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace ``name`` with the rows and schema of ``df``, which may read the table itself."""
        self._load(name, df, self._newest(name)[0] + 1, "all", partition_by or [])

    def append(self, name: str, df: DataFrame, batch: str | None = None, partition_by: list[str] | None = None) -> None:
        """Add the rows of ``df`` to ``name`` with no key check; the table is created if it is absent.

        Without ``batch`` a rerun adds the rows again.  A ``batch`` id that the
        table holds already is skipped, so a replay after a restart adds
        nothing.  ``partition_by`` must be that of the table.
        """
        version, batches = self._newest(name)
        if batch is None or batch not in batches:
            self._load(name, df, max(1, version), batch or "more", partition_by or [])

    def create_if_absent(self, name: str, schema) -> None:
        """Create ``name`` empty with ``schema`` unless it already exists."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], schema))
