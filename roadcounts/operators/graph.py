"""The sensor graph: how many usable edges each camera has, and which cameras a neighbour can stand in for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcounts.operators.impute import with_donors
from roadcounts.session import shared_dir


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, in_edges, out_edges, unknown_targets, self_loops)``.

    ``in_edges`` counts rows ``src -> node`` from another known node,
    ``out_edges`` rows ``node -> dst`` to another known node,
    ``unknown_targets`` rows from the node to a name that is not a node, and
    ``self_loops`` rows ``node -> node``; repeated rows count each time.
    Edge counts are combinable aggregates, so a hub camera is counted with
    map-side partial aggregation rather than in one task.
    """
    known_src = nodes.select(F.col("node_id").alias("src"), F.lit(True).alias("src_known"))
    known_dst = nodes.select(F.col("node_id").alias("dst"), F.lit(True).alias("dst_known"))
    e = (
        edges.select("src", "dst")
        .join(known_src, "src", "left")
        .join(known_dst, "dst", "left")
        .select(
            "src",
            "dst",
            F.coalesce("src_known", F.lit(False)).alias("src_known"),
            F.coalesce("dst_known", F.lit(False)).alias("dst_known"),
        )
    )
    between = F.col("src_known") & F.col("dst_known") & (F.col("src") != F.col("dst"))
    out_side = (
        e.where(F.col("src_known"))
        .groupBy(F.col("src").alias("node_id"))
        .agg(
            F.count_if(between).alias("out_edges"),
            F.count_if(~F.col("dst_known")).alias("unknown_targets"),
            F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
        )
    )
    in_side = e.where(between).groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("in_edges"))
    out = nodes.join(in_side, "node_id", "left").join(out_side, "node_id", "left")
    return out.select(
        "node_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("in_edges", "out_edges", "unknown_targets", "self_loops")],
    )


def change_correlation(edges: DataFrame, counts: DataFrame, least_days: int = 30) -> DataFrame:
    """``(dst, src, days, correlation)`` of the neighbours whose weekly changes rise and fall together.

    A camera's change on a day is its count less that of a week earlier, both
    observed.  Pairs with fewer than ``least_days`` common days, or without a
    positive correlation, are left out.
    """
    shared_dir(counts.sparkSession)
    known = with_donors(counts, {"before": ("days", -7)}).where("count_num is not null and before is not null")
    changes = known.select("cam_id", "count_date", (F.col("count_num") - F.col("before")).cast("double").alias("change")).checkpoint()
    own = changes.select(F.col("cam_id").alias("dst"), "count_date", F.col("change").alias("dst_change"))
    other = changes.select(F.col("cam_id").alias("src"), "count_date", F.col("change").alias("src_change"))
    both = edges.select("dst", "src").join(own, "dst").join(other, ["src", "count_date"])
    found = both.groupBy("dst", "src").agg(
        F.count("*").alias("days"), F.round(F.corr("dst_change", "src_change"), 6).alias("correlation")
    )
    return found.where((F.col("days") >= least_days) & (F.col("correlation") > 0) & ~F.isnan("correlation"))


def stand_ins(pairs: DataFrame) -> DataFrame:
    """Cameras that can be moved since a neighbour stands in: ``(rank, cam_id, stand_in, days, correlation)``.

    Pairs ``(dst, src, days, correlation)`` are taken by falling correlation,
    ties by ``dst`` and ``src``; each makes ``dst`` movable unless one of the
    two is movable already or ``dst`` stands in for another.  A pair that comes
    first at both its cameras can't be ruled out by any other, so each round
    takes all such pairs at once and drops those that they rule out.
    """
    shared_dir(pairs.sparkSession)
    order = F.struct((-F.col("correlation")).alias("less"), F.col("dst"), F.col("src"))
    left, taken = pairs.withColumn("order", order).checkpoint(), None
    while True:
        ends = left.select("order", F.explode(F.array("dst", "src")).alias("cam_id"))
        first = ends.groupBy("cam_id").agg(F.min("order").alias("order"))
        sure = first.groupBy("order").count().where("count = 2").select("order")
        sure = left.join(sure, "order", "left_semi").checkpoint()
        taken = sure if taken is None else taken.unionByName(sure)
        movable, standing = sure.select("dst"), sure.select(F.col("src").alias("dst")).distinct()
        left = left.join(movable.unionByName(standing), "dst", "left_anti").join(movable.withColumnRenamed("dst", "src"), "src", "left_anti")
        left = left.select(taken.columns).checkpoint()
        if left.isEmpty():
            break
    rank = F.row_number().over(Window.orderBy("order"))
    return taken.select(rank.alias("rank"), F.col("dst").alias("cam_id"), F.col("src").alias("stand_in"), F.col("days").cast("int").alias("days"), "correlation")
