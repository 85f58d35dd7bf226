"""Readers and writers for the traffic tables and their file formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that a CSV source uses for a missing value.
CSV_MISSING_MARKERS = ("", "NA", "NaN", "NULL")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of the Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """The declared columns of ``schema``, taken from ``df`` by name and cast to
    the declared types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks declared columns: {', '.join(missing)}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _typed_from_text(text: str, data_type: T.DataType) -> str:
    """SQL for a CSV text field as ``data_type``.  Integral columns go through
    a decimal so that whole numbers written as ``12.0`` read as 12."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        text = f"CAST({text} AS DECIMAL(38, 10))"
    return f"CAST({text} AS {data_type.simpleString()})"


def csv_scan(
    spark: SparkSession,
    path: str | Iterable[str],
    schema: T.StructType | None = None,
    missing_markers: Iterable[str] = CSV_MISSING_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, binding each file's columns by its own header.

    The missing-value markers become NULL, and each declared column is cast to
    its declared type.  Without a ``schema`` every column gets the type that
    all its values allow, see :func:`column_types`.  The column order of a file
    does not matter; a header without a declared column fails.  Text is kept
    byte for byte (no trimming).  ``multi_line`` allows quoted line breaks at
    the cost of reading each file in one task.
    """
    if schema is None:
        text = csv_text(spark, path, missing_markers, multi_line)
        return with_types(text, column_types(text))
    markers = list(missing_markers)
    parts = [_csv_files(spark, files, schema, markers, multi_line) for files in _files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts)


def csv_text(
    spark: SparkSession,
    path: str | Iterable[str],
    missing_markers: Iterable[str] = CSV_MISSING_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """As :func:`csv_scan`, with every column of the files as text."""
    markers = list(missing_markers)
    parts = [_csv_files(spark, files, None, markers, multi_line) for files in _files_by_header(spark, path)]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


_WHOLE = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_types(text: DataFrame) -> dict[str, tuple[str, int, int]]:
    """The type, the number of missing values and the number of rows of each text column, in order.

    A column is ``bigint`` if all its values are whole numbers that fit 64
    bits, else ``double`` if all are numbers, else ``string``; one without
    values is ``double``.  Every row decides.  Cells are combined by column
    before the shuffle, so a file with thousands of columns is one small
    aggregation.
    """
    cells = text.select(F.posexplode(F.array([_quoted(c) for c in text.columns])).alias("at", "value"))
    value = F.col("value")
    whole = F.when(value.isNotNull(), value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull())
    found = cells.groupBy("at").agg(
        F.count_if(value.isNull()).alias("missing"),
        F.count("*").alias("rows"),
        F.min(whole).alias("whole"),
        F.min(value.rlike(_NUMBER)).alias("number"),
    )
    by_place = {row["at"]: row for row in found.collect()}
    types = {}
    for at, column in enumerate(text.columns):
        row = by_place.get(at)
        kind = "double" if row is None or row["whole"] is None else "bigint" if row["whole"] else "double" if row["number"] else "string"
        types[column] = (kind, row["missing"] if row else 0, row["rows"] if row else 0)
    return types


def with_types(text: DataFrame, types: Mapping[str, tuple[str, int, int]]) -> DataFrame:
    """The text columns cast to the types that :func:`column_types` found."""
    return text.selectExpr(*[f"CAST({_quoted(c)} AS {kind}) AS {_quoted(c)}" for c, (kind, *_) in types.items()])


def _files_by_header(spark: SparkSession, path: str | Iterable[str]) -> list[str | list[str]]:
    """The CSV files under ``path``, grouped by their first line."""
    path = path if isinstance(path, str) else list(path)
    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return [path]
    starts = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line")
    )
    headers = starts.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [row["files"] for row in groups] if len(groups) > 1 else [path]


def _csv_files(spark: SparkSession, path, schema: T.StructType | None, markers: list[str], multi_line: bool) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    schema = schema or raw.schema
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {', '.join(missing)}")
    # Written as SQL text, which costs far less than column objects for files with thousands of columns.
    absent = ", ".join("'" + m.replace("\\", "\\\\").replace("'", "\\'") + "'" for m in markers)
    cols = []
    for field in schema.fields:
        name = _quoted(field.name)
        cleaned = f"CASE WHEN {name} NOT IN ({absent}) THEN {name} END" if markers else name
        cols.append(f"{_typed_from_text(cleaned, field.dataType)} AS {name}")
    return raw.selectExpr(*cols)


def csv_export(df: DataFrame, path: str, key: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header, ``key`` first; NULL is an empty field."""
    cols = df.columns if key is None else [key] + [c for c in df.columns if c != key]
    (
        df.select([_quoted(c) for c in cols])
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``(run, text)``: every file under ``folder`` read whole, one row per file.

    ``run`` is the file's path relative to ``folder``; line endings are kept.
    """
    files = (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    )
    return files.select(relative_path(F.col("file_path"), folder).alias("run"), "text")


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_path(file_path, folder: str):
    """The part of a file URI below ``folder`` (scheme and authority ignored).

    File URIs escape characters such as spaces and ``%``; they are decoded,
    keeping a literal ``+`` as it is, so the result is the path as written.
    """
    root = re.sub(_SCHEME, "", folder).rstrip("/") + "/"
    escaped = F.regexp_replace(F.regexp_replace(file_path, _SCHEME, ""), r"\+", "%2B")
    path = F.url_decode(escaped)
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def row_count_frame(tables: Mapping[str, DataFrame | int], label: str = "table_name", count: str = "n") -> DataFrame:
    """One ``(table_name, n)`` row per table; each count is an aggregate
    over that table, so Parquet tables are counted from their footers.  A
    number stands for a table whose rows are counted already."""
    counted = {
        name: SparkSession.active().range(1).select(F.lit(rows).cast("long").alias(count))
        if isinstance(rows, int)
        else rows.agg(F.count(F.lit(1)).alias(count))
        for name, rows in tables.items()
    }
    parts = [df.select(F.lit(name).alias(label), count) for name, df in counted.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
