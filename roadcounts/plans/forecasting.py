"""Forecasting jobs: samples, model stages, forecasts, backtests and fitting.

The series behind every model job is the gap-filled camera table on one
shared calendar, with a NULL or absent day counted as 0.  Intermediate
results that later stages read more than once (temporal features, and the
windows when the head is fitted) are cut from their lineage with reliable
checkpoints in the shared checkpoint folder, so the expensive window and Python stages run once and a
lost executor does not send the job back to the beginning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcounts.operators import forecast, graph, impute, samples
from roadcounts.session import shared_dir
from roadcounts.sources.tables import read_table

N_HEADS = 2
BATCH_SIZE = 4


@dataclass
class ModelInputs:
    start: date | None
    days: int
    series: DataFrame | None
    weights: DataFrame
    edges: DataFrame
    shared: dict
    nodes: DataFrame


def model_inputs(spark: SparkSession, tables_dir: str, rules=impute.ALL_RULES) -> ModelInputs:
    """The series filled by ``rules`` on its calendar, with the weights and the graph."""
    cams = read_table(spark, tables_dir, "cam_counts")
    start, end = samples.calendar_bounds(cams)
    days = 0 if start is None else (end - start).days + 1
    series = None
    if days:
        filled = impute.fill_gaps(cams, rules)
        series = samples.dense_series(filled, F.col("count_num"), start, days, missing_as=0.0)
    weights = read_table(spark, tables_dir, "model_weights")
    # Every known camera has a row on each calendar day of the dense series.
    nodes = cams.where(F.col("cam_id").isNotNull()).select(F.col("cam_id").alias("node_id")).distinct()
    edges = read_table(spark, tables_dir, "sensor_edges")
    return ModelInputs(start, days, series, weights, edges, forecast.shared_weights(weights), nodes)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def model_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight filled days in, two filled days out, per camera and start day."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, "sample_idx BIGINT, node_id STRING, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>")
    return samples.sliding_windows(m.series, m.days)


def sliding_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned windows of the observed counts, NULL for missing days."""
    return samples.sliding_samples(read_table(spark, tables_dir, "cam_counts"))


def sample_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days, cameras and complete windows of the camera series."""
    return samples.sample_count(read_table(spark, tables_dir, "cam_counts"))


def _features(m: ModelInputs, windows: DataFrame, batch_size: int = 1) -> DataFrame:
    return _checkpoint(forecast.temporal_features(windows, m.weights, m.shared, N_HEADS, batch_size))


def _windows(m: ModelInputs, reused: bool = False) -> DataFrame:
    """The model windows; checkpointed only when a job reads them twice."""
    windows = samples.sliding_windows(m.series, m.days)
    return _checkpoint(windows) if reused else windows


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera window encoded by the camera's own encoder."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, forecast.FEATURES_SCHEMA)
    return forecast.temporal_features(_windows(m), m.weights, m.shared, N_HEADS, 1)


def _mixed(m: ModelInputs, windows: DataFrame, batch_size: int = 1) -> DataFrame:
    return forecast.graph_attention(_features(m, windows, batch_size), m.edges, m.shared, m.nodes)


def graph_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded windows mixed over the sensor graph, per sample."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, "sample_idx BIGINT, node_id STRING, g ARRAY<DOUBLE>")
    return _mixed(m, _windows(m))


def linear_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-day forecasts of every mixed window."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, "sample_idx BIGINT, node_id STRING, step INT, prediction DOUBLE")
    return forecast.linear_head(_mixed(m, _windows(m)), m.shared)


def _dated(predictions: DataFrame, start: date) -> DataFrame:
    offset = F.col("sample_idx") + samples.WINDOW_DAYS + F.col("step") - 1
    return predictions.select(
        "sample_idx", "node_id", "step", F.date_add(F.lit(start), offset.cast("int")).alias("target_date"), "prediction"
    )


def _forecast(spark: SparkSession, tables_dir: str, batch_size: int) -> DataFrame:
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, "sample_idx BIGINT, node_id STRING, step INT, target_date DATE, prediction DOUBLE")
    return _dated(forecast.linear_head(_mixed(m, _windows(m), batch_size), m.shared), m.start)


def forecast_next_two_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-day-ahead predictions, with their dates, for every window."""
    return _forecast(spark, tables_dir, 1)


def forecast_batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the two-day forecast, with windows encoded in batches of four that
    attend to each other inside each camera's encoder."""
    return _forecast(spark, tables_dir, BATCH_SIZE)


def forecast_after_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's forecast for the two days after the table's last day."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS:
        return _empty(spark, "node_id STRING, step INT, target_date DATE, prediction DOUBLE")
    last = samples.last_windows(m.series, m.days)
    predicted = forecast.linear_head(_mixed(m, last), m.shared)
    end = F.date_add(F.lit(m.start), m.days - 1)
    return predicted.select("node_id", "step", F.date_add(end, F.col("step")).alias("target_date"), "prediction")


def forecast_backtest_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per camera and step against observed counts only."""
    predicted = forecast_next_two_days(spark, tables_dir)
    observed = read_table(spark, tables_dir, "cam_counts").where(
        F.col("cam_id").isNotNull() & F.col("count_num").isNotNull()
    )
    joined = predicted.join(
        observed.select(F.col("cam_id").alias("node_id"), F.col("count_date").alias("target_date"), "count_num"),
        ["node_id", "target_date"],
    )
    return joined.groupBy("node_id", "step").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("prediction") - F.col("count_num"))).alias("mae")
    )


def forecast_vs_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per camera and step of the forecaster, and of repeating last week.

    Gaps are filled from earlier days only, so neither forecast sees the
    future.  Both are compared with the observed counts of the same days.
    """
    m = model_inputs(spark, tables_dir, impute.PAST_RULES)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return _empty(spark, "node_id STRING, step INT, n BIGINT, model_mae DOUBLE, last_week_mae DOUBLE")
    windows = _windows(m, reused=True)
    predicted = _dated(forecast.linear_head(_mixed(m, windows), m.shared), m.start)
    week_before = F.slice("x", samples.WINDOW_DAYS - 6, samples.HORIZON_DAYS)
    repeated = windows.select("sample_idx", "node_id", F.posexplode(week_before).alias("step", "last_week"))
    repeated = repeated.withColumn("step", F.col("step") + 1)
    observed = read_table(spark, tables_dir, "cam_counts").where("count_num is not null").select(
        F.col("cam_id").alias("node_id"), F.col("count_date").alias("target_date"), "count_num"
    )
    joined = predicted.join(repeated, ["sample_idx", "node_id", "step"]).join(observed, ["node_id", "target_date"])
    return joined.groupBy("node_id", "step").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("count_num"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_week") - F.col("count_num"))).alias("last_week_mae"),
    )


def sensor_graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable in- and out-edges, unknown targets and self-loops per camera."""
    cams = read_table(spark, tables_dir, "cam_counts")
    nodes = cams.where(F.col("cam_id").isNotNull()).select(F.col("cam_id").alias("node_id")).distinct()
    return graph.degrees(nodes, read_table(spark, tables_dir, "sensor_edges"))


def train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new weight table with the linear head refitted by least squares on
    the mixed features of every window; the other tensors are kept."""
    m = model_inputs(spark, tables_dir)
    if m.days < samples.WINDOW_DAYS + samples.HORIZON_DAYS:
        return m.weights
    windows = _windows(m, reused=True)
    k = m.shared["head_w"].shape[1]
    steps = m.shared["head_w"].shape[0]
    head_w, head_b = forecast.fit_head(_mixed(m, windows), windows, k, steps)
    fitted = spark.createDataFrame(
        [
            (None, "head_w", [int(d) for d in head_w.shape], [float(v) for v in np.ravel(head_w)]),
            (None, "head_b", [int(d) for d in head_b.shape], [float(v) for v in np.ravel(head_b)]),
        ],
        m.weights.schema,
    )
    kept = m.weights.where(~(F.col("node_id").isNull() & F.col("name").isin("head_w", "head_b")))
    return kept.unionByName(fitted)


def forecast_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road, target day and horizon step: how many cameras were
    forecast, their mean prediction, the mean observed count of those that
    have one, and the mean prediction for these same cameras.  A camera's road is that of its row on the target day;
    days without a row are left out."""
    predicted = forecast_next_two_days(spark, tables_dir)
    rows = read_table(spark, tables_dir, "cam_counts").where(F.col("cam_id").isNotNull())
    joined = predicted.join(
        rows.select(
            F.col("cam_id").alias("node_id"), F.col("count_date").alias("target_date"), "cam_road", "count_num"
        ),
        ["node_id", "target_date"],
    )
    return joined.groupBy("cam_road", "target_date", "step").agg(
        F.count(F.lit(1)).alias("cameras"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("count_num").alias("mean_observed"),
        F.avg(F.when(F.col("count_num").isNotNull(), F.col("prediction"))).alias("mean_prediction_of_observed"),
    )
