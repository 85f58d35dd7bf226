"""Planning jobs: where sensors and signals are worth most, and how cameras are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcounts.functions.counts import vehicle_total
from roadcounts.operators import annual, camera_stats, graph, movements, places, surveys
from roadcounts.session import shared_dir
from roadcounts.sources.tables import read_table

SENSORS = 100
SENSOR_REACH_M = 1000.0
NEIGHBOURS = 4


def site_demand(raw: DataFrame) -> DataFrame:
    """``(location_id, demand)``: mean vehicles per survey row, rounded down; 0 where no row has a total."""
    rows = surveys.rows_once(raw, "location_id", vehicle_total().alias("total"))
    mean = F.expr("coalesce(sum(total) div count(total), 0)")
    return rows.groupBy("location_id").agg(mean.alias("demand"))


def sensor_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 intersections where sensors cover the most traffic, in the order in which to install them."""
    shared_dir(spark)
    sites = surveys.location_attributes(read_table(spark, tables_dir, "locations")).where("lat is not null and lng is not null")
    sites = sites.select(F.col("location_id").alias("id"), "lat", "lng").checkpoint()
    demand = site_demand(read_table(spark, tables_dir, "raw_data")).withColumnRenamed("location_id", "place")
    near = places.pairs_within(sites, sites, SENSOR_REACH_M).select(F.col("id").alias("site"), F.col("near_id").alias("place"))
    chosen = places.best_cover(near.join(demand, "place"), SENSORS)
    where = sites.withColumnRenamed("id", "site")
    return chosen.join(where, "site").select("pick", F.col("site").alias("location_id"), "lat", "lng", "added", "covered").orderBy("pick")


def build_sensor_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An edge to every camera from each of the four cameras nearest to it."""
    cameras = camera_stats.last_positions(read_table(spark, tables_dir, "cam_counts"))
    near = places.nearest(cameras.select(F.col("cam_id").alias("id"), "lat", F.col("lon").alias("lng")), NEIGHBOURS)
    return near.select(F.col("near_id").alias("src"), F.col("id").alias("dst"), "distance_m")


def movable_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras whose traffic a neighbour already tells, in the order in which they can be moved."""
    edges = build_sensor_graph(spark, tables_dir)
    return graph.stand_ins(graph.change_correlation(edges, read_table(spark, tables_dir, "cam_counts")))


def survey_annual_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily traffic over the year at every surveyed intersection, from surveys of a few hours."""
    return annual.from_surveys(read_table(spark, tables_dir, "raw_data"), read_table(spark, tables_dir, "cam_counts"))


def signal_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersections without a signal, and whether eight hours of a survey are busy enough for one."""
    return movements.signal_candidates(read_table(spark, tables_dir, "raw_data"), read_table(spark, tables_dir, "locations"))


def crossing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings by how many pedestrians meet turning vehicles."""
    return movements.crossing_conflicts(read_table(spark, tables_dir, "raw_data"))


def directional_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey and quarter hour, the share of vehicles by approach and by turn."""
    return movements.directional_split(read_table(spark, tables_dir, "raw_data"))
