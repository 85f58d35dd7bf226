"""Survey-level reports: rankings, coverage, row quality and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcounts.functions.counts import vehicle_total
from roadcounts.functions.time import start_epoch_seconds
from roadcounts.schemas import TRAFFIC_TABLES
from roadcounts.sources.tables import read_table, row_count_frame


def rows_once(raw: DataFrame, *columns) -> DataFrame:
    """``_id`` and ``columns`` of the survey rows, copies (rows with the same ``_id``) once.

    Only these columns are shuffled, so pass totals rather than the columns they are made of.
    """
    return raw.select("_id", *columns).dropDuplicates(["_id"])


def location_attributes(locations: DataFrame) -> DataFrame:
    """One ``(location_id, location, lat, lng)`` row per intersection; where
    an id appears on several rows, the row with the smallest ``_id`` wins."""
    best = locations.groupBy("location_id").agg(
        F.min(F.struct("_id", "location", "lat", "lng")).alias("a")
    )
    return best.select("location_id", "a.location", "a.lat", "a.lng")


def attach_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """``df`` with ``location``, ``lat`` and ``lng`` of its ``location_id``.

    A left join against one row per id, so no row is added or lost.  The
    attribute side has one row per intersection; adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    return df.join(location_attributes(locations), "location_id", "left")


def rank_locations(measure: DataFrame, locations: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``(location_id, n)`` with the largest ``n`` (ties to
    the smaller id), with name and position, ordered by ``n`` descending."""
    top = measure.orderBy(F.col("n").desc(), F.col("location_id").asc()).limit(k)
    ranked = top.join(location_attributes(locations), "location_id", "left")
    return ranked.select("location_id", "location", "n", "lat", "lng").orderBy(
        F.col("n").desc(), F.col("location_id").asc()
    )


def top_locations(metadata: DataFrame, locations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most often surveyed intersections (surveys = metadata rows)."""
    counts = metadata.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    return rank_locations(counts, locations, k)


def top_locations_by_volume(raw: DataFrame, locations: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` intersections with the most vehicles over all survey rows;
    rows with a NULL vehicle column add nothing."""
    volume = raw.groupBy("location_id").agg(F.coalesce(F.sum(vehicle_total()), F.lit(0)).alias("n"))
    return rank_locations(volume, locations, k)


def row_counts(spark: SparkSession, tables_dir: str, names=TRAFFIC_TABLES) -> DataFrame:
    """``(table_name, n)`` for each named table."""
    return row_count_frame({name: read_table(spark, tables_dir, name) for name in names})


def reconcile_counts(sources: dict[str, DataFrame | int], tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, source_rows, table_rows, matches)`` for tables that were
    loaded from sources, given as rows or as their number."""
    src = row_count_frame(sources, count="source_rows")
    dst = row_count_frame(tables, count="table_rows")
    return src.join(dst, "table_name", "full").select(
        "table_name",
        "source_rows",
        "table_rows",
        F.coalesce(F.col("source_rows") == F.col("table_rows"), F.lit(False)).alias("matches"),
    )


def survey_coverage(metadata: DataFrame, raw: DataFrame) -> DataFrame:
    """Per metadata row, the number of interval rows of its survey (0 if none)."""
    per_survey = raw.groupBy("count_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    return metadata.select("_id", "count_id", "location_id").join(per_survey, "count_id", "left").select(
        "_id", "count_id", "location_id", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows")
    )


def null_masks(columns) -> list[F.Column]:
    """Numbers with a bit per column, set where the column is NULL; one number for every 63 columns."""
    masks = []
    for first in range(0, len(columns), 63):
        total = F.lit(0).cast("long")
        for i, c in enumerate(columns[first : first + 63]):
            total = total + F.when(F.col(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        masks.append(total)
    return masks


def _copy_groups(raw: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per group of identical rows: its ``_id``, ``count_id`` and the
    number of copies ``n``, plus ``extra`` per-row flags.

    Copies are found by grouping on ``(count_id, _id, fingerprint)`` instead
    of on all columns, so the shuffle carries a few keys per row rather than
    the whole row.  The fingerprint is a 64-bit hash of every column and of
    the row's NULL positions; two different rows with the same ``_id`` would
    have to collide in it to be taken for copies, and a second, independent
    hash is compared within every group to rule that out.
    """
    names = raw.columns
    cols = [F.col(f"`{c}`") for c in names]
    extra = extra or {}
    masked = raw.select(*cols, F.array(*null_masks(names)).alias("_nulls"), *[expr.alias(n) for n, expr in extra.items()])
    keyed = masked.select(
        "_id",
        "count_id",
        F.xxhash64(*cols, F.col("_nulls")).alias("fp"),
        F.hash(*cols, F.col("_nulls")).alias("check"),
        *extra,
    )
    groups = keyed.groupBy("count_id", "_id", "fp").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("check").alias("check_lo"),
        F.max("check").alias("check_hi"),
        *[F.max(name).alias(name) for name in extra],
    )
    verified = F.when(
        F.col("check_lo") != F.col("check_hi"), F.raise_error(F.lit("row fingerprint collision"))
    ).otherwise(F.col("n"))
    return groups.select("count_id", "_id", verified.alias("n"), *extra)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """``(_id, copies)`` for every group of rows equal in all columns that has
    more than one member."""
    return _copy_groups(raw).where(F.col("n") > 1).select("_id", F.col("n").alias("copies"))


def survey_row_quality(raw: DataFrame) -> DataFrame:
    """Per survey: rows, rows lacking a vehicle count, rows whose start time
    is unreadable, and repeated rows (rows minus distinct rows)."""
    groups = _copy_groups(
        raw,
        {
            "null_total": vehicle_total().isNull().cast("int"),
            "bad_time": start_epoch_seconds(F.col("time_start")).isNull().cast("int"),
        },
    )
    return groups.groupBy("count_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") * F.col("null_total")).alias("null_total_rows"),
        F.sum(F.col("n") * F.col("bad_time")).alias("bad_time_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def key_violations(batch: DataFrame, target: DataFrame, key: str = "_id") -> DataFrame:
    """``(problem, key, rows)``: why ``batch`` cannot be appended to a table
    keyed on ``key`` that holds ``target``.

    ``null_key`` (one row, key NULL), ``repeated_in_batch`` (a key more than
    once in the batch) and ``already_present`` (a key the target holds).
    """
    keyed = batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    null_key = keyed.where(F.col(key).isNull()).select(F.lit("null_key").alias("problem"), key, "rows")
    present = keyed.where(F.col(key).isNotNull())
    repeated = present.where(F.col("rows") > 1).select(F.lit("repeated_in_batch").alias("problem"), key, "rows")
    target_keys = target.select(key).where(F.col(key).isNotNull())
    already = present.join(target_keys, key, "left_semi").select(F.lit("already_present").alias("problem"), key, "rows")
    return null_key.unionByName(repeated).unionByName(already)


def normalised_name(name) -> F.Column:
    """An intersection name with case, padding and runs of spaces ignored."""
    return F.upper(F.trim(F.regexp_replace(name, r"\s+", " ")))


def location_name_variants(raw: DataFrame, metadata: DataFrame, locations: DataFrame) -> DataFrame:
    """Intersections whose name is written in more than one way.

    ``(location_id, spellings, forms, rows)``: the number of distinct exact
    spellings of the name across the interval rows, the survey metadata and
    the location table; the number of distinct forms once case, padding and
    spacing are ignored (more than one means a genuinely different name,
    such as a renamed intersection); and the rows carrying a name.  Each
    table is first reduced to its distinct ``(location_id, location)``
    pairs with their row counts, so the union that is grouped is small.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("location").isNotNull())
            .groupBy("location_id", "location")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    names = pairs(raw).unionByName(pairs(metadata)).unionByName(pairs(locations))
    per_id = names.groupBy("location_id").agg(
        F.countDistinct("location").alias("spellings"),
        F.countDistinct(normalised_name(F.col("location"))).alias("forms"),
        F.sum("n").alias("rows"),
    )
    return per_id.where(F.col("spellings") > 1)


def intersection_directory(locations: DataFrame, metadata: DataFrame) -> DataFrame:
    """One record per intersection, from its surveys and then its rows in ``locations``.

    Surveys count from the newest on: by ``count_date`` text, then by ``_id``.
    The newest gives the name and the signal number, and the date it was
    surveyed.  A position, or a centreline, comes as a pair from the newest
    survey that has both values.  What no survey tells comes from
    ``locations``, the smallest ``_id`` first.  ``surveys`` counts surveys.

    Both tables are reduced to one row per intersection before they meet.
    """
    def pairs(first, order) -> list:
        """The first position and the first centreline that have both values."""
        named = {"position": ("lng", "lat"), "centreline": ("centreline_type", "centreline_id")}
        whole = {name: F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), order) for name, (a, b) in named.items()}
        return [first(F.struct(*columns), whole[name]).alias(name) for name, columns in named.items()]

    newest = F.struct("count_date", "_id")
    found = metadata.groupBy("location_id").agg(
        F.max_by(F.struct("location", "px", F.col("count_date").alias("latest_count_date")), newest).alias("own"),
        *pairs(F.max_by, newest),
        F.count("*").alias("surveys"),
    )
    listed = locations.groupBy("location_id").agg(
        F.min_by(F.struct("location", "px", "latest_count_date"), "_id").alias("own"), *pairs(F.min_by, F.col("_id"))
    )
    both = found.alias("s").join(listed.alias("l"), "location_id", "full")
    own, position, centreline = (F.coalesce(f"s.{c}", f"l.{c}") for c in ("own", "position", "centreline"))
    return both.select(
        "location_id",
        own["location"].alias("location"),
        position["lng"].alias("lng"),
        position["lat"].alias("lat"),
        centreline["centreline_type"].alias("centreline_type"),
        centreline["centreline_id"].alias("centreline_id"),
        own["px"].alias("px"),
        own["latest_count_date"].alias("latest_count_date"),
        F.coalesce("surveys", F.lit(0)).alias("surveys"),
    )
