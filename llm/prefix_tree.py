"""The tree of shared conversation openings, with totals over every subtree.

A node is a distinct sequence of first turns.  Totals are rolled up in bands of
fixed height: each node adds its values to its ancestors within its band only,
at most ``HEIGHT`` of them.  The top nodes of all bands, with their bands'
totals, form a tree that is ``HEIGHT`` times lower, which is rolled up in the
same way; its completed totals then go to the ancestors in the band above.  The
rounds grow with the logarithm of the longest conversation, and no node is ever
sent to more than ``HEIGHT`` others in a round.

An ancestor is looked up by a conversation that runs through the node and the
ancestor's depth.  Such pairs are rare repeats, so the lookup has no hot keys
even where most conversations open alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.session import shared_dir

HEIGHT = 8
#: A node is known by its depth and a 128-bit hash of its turns.
NODE = ["depth", "one", "two"]


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns, 0 included, with the node it reaches.

    The hash of a sequence is the exclusive or of its turns' hashes, which
    include their places, so it grows with one pass over the turns and a
    turn's own hash leads back to the parent.  Texts stay behind.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), F.asc("digest"))
    placed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*text).alias("digest"), F.xxhash64(F.lit(1), *text).alias("other"), F.length(text[1]).alias("size")
    )
    placed = placed.withColumn("depth", F.row_number().over(order).cast("long"))
    own = placed.select(
        "conv_id", "depth", "size", F.xxhash64("depth", "digest").alias("a"), F.xxhash64("depth", "other").alias("b")
    )
    path = Window.partitionBy("conv_id").orderBy("depth")
    found = own.withColumns(
        {
            "one": F.bit_xor("a").over(path),
            "two": F.bit_xor("b").over(path),
            "last": F.lead("depth").over(path).isNull(),
        }
    )
    found = found.select(
        "conv_id", *NODE, F.col("one").bitwiseXOR(F.col("a")).alias("up_one"), F.col("two").bitwiseXOR(F.col("b")).alias("up_two"), "size", "last"
    )
    everyone = conversations.select("conv_id").where("conv_id is not null").distinct()
    spoken = found.where("depth = 1").select("conv_id", F.lit(False).alias("silent"))
    zero = F.lit(0).cast("long")
    root = everyone.join(spoken, "conv_id", "left").select(
        "conv_id", *[zero.alias(c) for c in (*NODE, "up_one", "up_two")], F.lit(0).alias("size"), F.coalesce("silent", F.lit(True)).alias("last")
    )
    return found.unionByName(root)


def _added_up(nodes: DataFrame, paths: DataFrame, values: list[str], levels: Column) -> DataFrame:
    """The values of ``nodes`` summed at the nodes that their conversation passes at the depths ``levels``."""
    sent = nodes.select("conv_id", F.explode(levels).alias("depth"), *values)
    found = sent.join(paths.select("conv_id", *NODE), ["conv_id", "depth"])
    return found.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(v).alias(v) for v in values])


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], deepest: int, step: int = 1) -> DataFrame:
    """Each node's ``values`` summed over its subtree.

    ``nodes`` has a node's ``conv_id`` (any that runs through it), ``depth``
    and hashes, all depths being multiples of ``step``; ``paths`` comes from
    ``prefixes``.
    """
    band = step * HEIGHT
    top = F.col("depth") - F.col("depth") % band
    own = _added_up(nodes, paths, values, F.sequence(top, F.col("depth"), F.lit(step).cast("long")))
    if deepest < band:
        return own
    own = own.checkpoint()
    tops = subtree_totals(own.where(F.col("depth") % band == 0), paths, values, deepest, band).where("depth > 0")
    above = F.sequence(F.col("depth") - band, F.col("depth") - step, F.lit(step).cast("long"))
    both = own.unionByName(_added_up(tops, paths, values, above))
    return both.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(v).alias(v) for v in values])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at ``depth`` 0.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, nulls first.  ``conversations`` names all ``conv_id``,
    where some may have no turns.  A node carries the smallest ``conv_id`` that
    starts with it and that of its parent, null for the root; ``n_convs``, how
    many start with it; ``n_children``; ``n_leaves`` of its subtree;
    ``saved_tokens``, the characters that storing each node of the subtree
    once saves; and ``ends``, the sorted ids of the conversations that end
    there.  Null roles and texts count as empty, and rows without a
    ``conv_id`` are left out.  Without conversations there is no node.
    """
    shared_dir(turns.sparkSession)
    paths = prefixes(turns, turns if conversations is None else conversations).checkpoint()
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("up_one", "up_two", "size")],
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    ).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], deepest)
    ends = paths.where("last").groupBy(*NODE).agg(F.sort_array(F.collect_list("conv_id")).alias("ends"))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("parent_conv_id")
    )
    whole = nodes.drop("n_leaves", "saved_tokens").join(totals.drop("conv_id"), NODE).join(ends, NODE, "left")
    return whole.join(parents, ["depth", "up_one", "up_two"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.array().cast("array<long>")).alias("ends"),
    )
