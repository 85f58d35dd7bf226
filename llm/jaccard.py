"""N-gram Jaccard join: groups of texts whose word shingles largely agree.

Every text becomes its set of shingle hashes.  Shingles are ordered from rare
to frequent by a table of counts of fixed size.  Two sets that agree enough
must share a rare shingle among their first ones, or else two frequent
shingles that are neighbours in both sets; so each set is indexed by the rare
shingles of its prefix alone, and by pairs of neighbouring frequent shingles
of a longer prefix.  Sets that share an index entry are compared exactly.

Sets under one entry are gathered around the smallest of them, which near
copies share for most entries.  Each such group is compared block by block,
and a block pair returns only links enough to connect what agrees, so the
number of rows never grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.components import connected_components
from llm.words import mix, shingle_sets, window_hashes

TABLE_BITS = 20
#: Sets that one block of a large group holds; two blocks are compared at a time.
BLOCK_SETS = 256
MATRIX_COLUMNS = 4096
SMALL_CLASSES, LARGE_CLASSES = 256, 4096
#: The shingles from which a set has the larger number of classes.
LARGE_SET = 1000


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _bucket_counts(column: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """How many hashes fall into each of ``2 ** TABLE_BITS`` buckets, added up task by task, then in a tree."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << TABLE_BITS, dtype=np.uint32)
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                np.add.at(totals, _bucket(hashes), 1)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()])], ["totals"])

    tables = column.mapInArrow(counted, "totals binary").rdd.map(lambda row: np.frombuffer(row[0], dtype=np.uint32))
    return tables.treeAggregate(np.zeros(1 << TABLE_BITS, dtype=np.uint32), np.add, np.add)


def frequent_from(counts: np.ndarray) -> float:
    """The count from which a bucket holds more than chance explains, so that its shingles are frequent."""
    return counts.mean() + 6 * np.sqrt(counts.mean()) + 6


def index_entries(shingles: np.ndarray, counts: np.ndarray, frequent_count: float, percent: int) -> np.ndarray:
    """The entries of one set; sets that agree by ``percent`` and differ share at least one.

    With ``n`` shingles, a partner lacks at most ``n * (100 - percent) / 100``
    of them, and both together differ in at most ``n * (100 - percent) /
    percent``.  If a rare shingle is common, the first common one is rare and
    within the first of these plus one.  If none is, only frequent ones are
    common, and among the first ``differences + 2`` of these two follow each
    other directly in both sets.
    """
    n = len(shingles)
    missing, differing = n * (100 - percent) // 100, n * (100 - percent) // percent
    count = counts[_bucket(shingles)]
    order = np.argsort(count, kind="stable")
    n_rare = int(np.count_nonzero(count < frequent_count))
    rare = shingles[order[: min(n_rare, missing + 1)]]
    frequent = shingles[order[n_rare : n_rare + max(0, missing + differing + 2 - n_rare)]]
    return np.concatenate([rare, window_hashes(frequent, 2)])


def class_marks(shingles: np.ndarray) -> bytes:
    """One byte for each class of shingles, which changes with the shingles that a set has of it.

    Large sets have more classes; those with the same lowest 8 bits make up one class of a small set.
    """
    classes = LARGE_CLASSES if len(shingles) >= LARGE_SET else SMALL_CLASSES
    place = (shingles & np.uint64(classes - 1)).astype(np.int64)
    sums = np.bincount(place, weights=((shingles >> np.uint64(32)) & np.uint64(255)).astype(float), minlength=classes)
    return (sums.astype(np.int64) & 255).astype(np.uint8).tobytes()


def may_agree(marks: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may agree with another one of these.

    Every class whose bytes differ holds a shingle that only one of two sets
    has, and agreeing sets have few of those.
    """
    arrays = [np.frombuffer(m, dtype=np.uint8) for m in marks]
    small = np.stack([a.reshape(-1, SMALL_CLASSES).sum(axis=0, dtype=np.uint8) for a in arrays])
    is_large = np.array([len(a) == LARGE_CLASSES for a in arrays])
    large = np.stack([a for a in arrays if len(a) == LARGE_CLASSES]) if is_large.any() else None
    out = np.zeros(len(sizes), dtype=bool)
    for i in range(len(sizes)):
        differing = np.maximum((small[i] != small).sum(axis=1), np.abs(sizes[i] - sizes))
        if is_large[i]:
            finer = (arrays[i] != large).sum(axis=1)
            differing[is_large] = np.maximum(differing[is_large], finer)
        near = (100 + percent) * differing <= (100 - percent) * (sizes[i] + sizes)
        out[i] = near.sum() > 1
    return out


def _sets(counts: np.ndarray, text: Column, width: int, percent: int) -> Column:
    """Each text's set: its hash and size, and its entries once for each batch and set."""

    frequent_count = frequent_from(counts)

    @F.arrow_udf("struct<set:long,n:long,marks:binary,entries:array<long>>")
    def found(column: pa.Array) -> pa.Array:
        keys, sizes, marks, entries, seen = [], [], [], [], set()
        for shingles in shingle_sets(column, width):
            n = len(shingles)
            key = int(mix(np.sum(mix(shingles + np.uint64(n)), keepdims=True)).view(np.int64)[0]) if n else None
            keys.append(key)
            sizes.append(n)
            known = key is None or key in seen
            entries.append(None if known else index_entries(shingles, counts, frequent_count, percent))
            marks.append(None if known else class_marks(shingles))
            seen.add(key)
        flat = np.concatenate([np.zeros(0, np.uint64), *[e for e in entries if e is not None]]).view(np.int64)
        ends = np.cumsum([0, *[0 if e is None else len(e) for e in entries]])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), lists],
            ["set", "n", "marks", "entries"],
        )

    return found(text)


def _shingles_of(df: DataFrame, text: str, width: int, wanted: np.ndarray) -> DataFrame:
    """``set`` and ``shingles`` of the texts whose set may be wanted, judged by its bucket."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, arrays, seen = [], [], set()
            for shingles in shingle_sets(batch.column(0), width):
                if not len(shingles):
                    continue
                key = mix(np.sum(mix(shingles + np.uint64(len(shingles))), keepdims=True))
                if wanted[_bucket(key)][0] and int(key[0]) not in seen:
                    seen.add(int(key[0]))
                    keys.append(key.view(np.int64)[0])
                    arrays.append(shingles.view(np.int64))
            lists = pa.array(arrays, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists], ["set", "shingles"])

    return df.select(text).mapInArrow(found, "set long, shingles array<long>")


def agreeing(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets the first one that it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[place]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared[place]], column[shared[place]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        has = np.zeros((len(sets), MATRIX_COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        least = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (least == root).all():
            return root
        root = least


def _links(df: DataFrame, text: str, width: int, percent: int, groups: DataFrame, marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the agreeing sets of each group (``first``, ``set``).

    A large group is dealt into blocks, and every two blocks meet in a task.
    Sets whose marks rule out every other one leave before shingles are sent.
    """
    sizes = groups.groupBy("first").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks"))
    cells = groups.join(sizes, "first").withColumn("block", block)
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.select(
        "set", "first", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def plausible(cell: pa.Table) -> pa.Table:
        near = may_agree(cell["marks"].to_pylist(), cell["n"].to_numpy(), percent)
        return cell.drop_columns(["marks", "n"]).filter(pa.array(near))

    cells = cells.join(marks, "set").groupBy("first", "one", "two")
    cells = cells.applyInArrow(plausible, "set long, first long, one long, two long").checkpoint()

    keys = cells.select("set").distinct()
    wanted = _bucket_counts(keys, lambda column: [column.to_numpy(zero_copy_only=False).view(np.uint64)]) > 0
    sets = _shingles_of(df, text, width, wanted).dropDuplicates(["set"])

    def linked(cell: pa.Table) -> pa.Table:
        names = cell["set"].to_numpy()
        lists = cell["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        root = agreeing([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        tied = root != np.arange(len(root))
        return pa.table({"a": names[tied], "b": names[root[tied]]})

    return cells.join(sets, "set").groupBy("first", "one", "two").applyInArrow(linked, "a long, b long")


def with_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``.

    Two texts are linked when the shingles they share are at least ``percent``
    of the shingles of either; a component is what links reach, named by its
    smallest key.  Case of A to Z is ignored.  Texts with fewer than ``width``
    words have one shingle.  Null texts and those without words have none and
    are linked with nothing.  Repeated rows each get a row.
    """
    counts = _bucket_counts(df.select(text), lambda column: shingle_sets(column, width))
    rows = df.select(F.col(key), _sets(counts, F.col(text), width, percent).alias("s"))
    rows = rows.select(key, "s.*").checkpoint()

    entry = Window.partitionBy("entry")
    index = rows.select("set", "n", F.explode("entries").alias("entry"))
    index = index.withColumns({"first": F.min("set").over(entry), "last": F.max("set").over(entry)})
    index = index.where("first <> last").select("first", "set", "n").distinct()
    marks = rows.where("marks is not null").groupBy("set").agg(F.first("marks").alias("marks"), F.first("n").alias("n"))
    # Only sets of nearly the same size can agree, so one without such a neighbour has no link here.
    by_size = Window.partitionBy("first").orderBy("n")
    near = F.expr(f"100 * smaller >= {percent} * n or 100 * n >= {percent} * larger")
    index = index.withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)})
    index = index.where(near).select("first", "set").checkpoint()

    roots = connected_components(_links(df, text, width, percent, index, marks))
    rows = rows.select(key, "n", "set").join(roots, rows["set"] == roots["node"], "left")
    rows = rows.withColumn("group", F.coalesce("root", "set")).select(key, "n", "group")
    names = rows.where("group is not null").groupBy("group").agg(F.min(key).alias("component_id"))
    return rows.join(names, "group", "left").select(
        key, F.col("n").alias("n_shingles"), F.coalesce("component_id", F.col(key)).alias("component_id")
    )
