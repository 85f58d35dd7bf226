"""Samples and the forecaster, checked against a dense NumPy calculation."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcounts.operators import forecast, graph, impute, samples
from roadcounts.plans import forecasting, forecasting_sql
from roadcounts.schemas import CAM_COUNTS_SCHEMA
from tests.conftest import assert_same_rows

W, H, HEADS = 8, 2, 2
NODES = ["n0", "n1", "n2"]
DAYS = 14
START = date(2021, 3, 1)

NODE_SHAPES = {
    "attn_in_w": [3 * W, W],
    "attn_in_b": [3 * W],
    "attn_out_w": [W, W],
    "attn_out_b": [W],
    "ff1_w": [W, W],
    "ff1_b": [W],
    "ff2_w": [W, W],
    "ff2_b": [W],
    "norm1_w": [W],
    "norm1_b": [W],
    "norm2_w": [W],
    "norm2_b": [W],
}
SHARED_SHAPES = {
    "fc_w": [4, W],
    "fc_b": [4],
    "gat_w": [3, 4],
    "gat_att_src": [3],
    "gat_att_dst": [3],
    "gat_b": [3],
    "head_w": [2, 3],
    "head_b": [2],
}


def tensor(shape, t, k):
    """Deterministic weight values: element i of tensor t for camera k."""
    n = int(np.prod(shape))
    return [((7 * i + 13 * t + 3 * k) % 17 - 8) / 16 for i in range(n)]


def weight_rows():
    rows = []
    for k, node in enumerate(NODES, start=1):
        for t, (name, shape) in enumerate(NODE_SHAPES.items()):
            for layer in ("l0", "l1"):
                rows.append((node, f"{layer}.{name}", shape, tensor(shape, t + (layer == "l1") * 20, k)))
    for t, (name, shape) in enumerate(SHARED_SHAPES.items()):
        rows.append((None, name, shape, tensor(shape, t, 0)))
    return rows


def series():
    """Made-up daily counts; n2 has no row on day 3 and a NULL count on day 5."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 50, size=(len(NODES), DAYS)).astype(float)
    rows = []
    for k, node in enumerate(NODES):
        for d in range(DAYS):
            if node == "n2" and d == 3:
                continue
            n = None if (node == "n2" and d == 5) else int(values[k, d])
            rows.append((node, 1.0, 2.0, "R", START + timedelta(days=d), n))
    dense = values.copy()
    dense[2, 3] = 0.0
    dense[2, 5] = 0.0
    return rows, dense


EDGES = [("n0", "n1"), ("n0", "n1"), ("n1", "n2"), ("n2", "n2"), ("n2", "gone"), ("n2", "n0")]


def dense_forecast(x_all, batch_size=1):
    """The three model stages, written directly over dense arrays; with
    ``batch_size`` > 1 the windows of one batch attend to each other."""
    weights = {(n, name): np.array(v).reshape(s) for n, name, s, v in weight_rows()}
    shared = {name: weights[(None, name)] for name in SHARED_SHAPES}

    def ln(z, w, b):
        mu = sum(z) / len(z)
        var = sum((zi - mu) ** 2 for zi in z) / len(z)
        return np.array([(zi - mu) / np.sqrt(var + 1e-5) for zi in z]) * w + b

    def encode(node, tokens):
        """Encode a list of windows that form one sequence."""
        vs = list(tokens)
        hd = W // HEADS
        for layer in ("l0", "l1"):
            g = lambda name: weights[(node, f"{layer}.{name}")]
            wi, bi = g("attn_in_w"), g("attn_in_b")
            qs = [wi[:W] @ v + bi[:W] for v in vs]
            ks = [wi[W : 2 * W] @ v + bi[W : 2 * W] for v in vs]
            values = [wi[2 * W :] @ v + bi[2 * W :] for v in vs]
            new = []
            for a in range(len(vs)):
                att = np.zeros(W)
                for h in range(HEADS):
                    cols = slice(h * hd, (h + 1) * hd)
                    scores = np.array([qs[a][cols] @ ks[b][cols] / np.sqrt(hd) for b in range(len(vs))])
                    p = np.exp(scores - scores.max())
                    p /= p.sum()
                    att[cols] = sum(p[b] * values[b][cols] for b in range(len(vs)))
                u = ln(vs[a] + g("attn_out_w") @ att + g("attn_out_b"), g("norm1_w"), g("norm1_b"))
                f = g("ff2_w") @ np.maximum(g("ff1_w") @ u + g("ff1_b"), 0) + g("ff2_b")
                new.append(ln(u + f, g("norm2_w"), g("norm2_b")))
            vs = new
        return [shared["fc_w"] @ v + shared["fc_b"] for v in vs]

    links = [(s, t) for s, t in EDGES if s != t and s in NODES and t in NODES]
    samples = x_all.shape[1] - W - H + 1
    features = {}
    for k, n in enumerate(NODES):
        for start in range(0, samples, batch_size):
            idx = list(range(start, min(start + batch_size, samples)))
            for i, h in zip(idx, encode(n, [x_all[k, i : i + W] for i in idx])):
                features[(i, n)] = h
    out = {}
    for i in range(samples):
        z = {n: shared["gat_w"] @ features[(i, n)] for n in NODES}
        for dst in NODES:
            sources = [s for s, t in links if t == dst] + [dst]
            e = np.array([shared["gat_att_src"] @ z[s] + shared["gat_att_dst"] @ z[dst] for s in sources])
            e = np.where(e < 0, 0.2 * e, e)
            a = np.exp(e - e.max())
            a /= a.sum()
            g = sum(ai * z[s] for ai, s in zip(a, sources)) + shared["gat_b"]
            for step in (1, 2):
                out[(i, dst, step)] = shared["head_w"][step - 1] @ g + shared["head_b"][step - 1]
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows, dense = series()
    cams = spark.createDataFrame(rows, CAM_COUNTS_SCHEMA)
    weights = spark.createDataFrame(weight_rows(), "node_id STRING, name STRING, shape ARRAY<INT>, values ARRAY<DOUBLE>")
    edges = spark.createDataFrame(EDGES, "src STRING, dst STRING")
    return cams, weights, edges, dense


def test_forecast_matches_dense_calculation(spark, model):
    cams, weights, edges, dense = model
    shared = forecast.shared_weights(weights)
    windows = samples.sliding_samples(cams, missing_as=0.0)
    features = forecast.temporal_features(windows, weights, shared, HEADS, 1).checkpoint()
    predicted = forecast.linear_head(forecast.graph_attention(features, edges, shared), shared).collect()
    expected = dense_forecast(dense)
    assert len(predicted) == len(expected) == (DAYS - W - H + 1) * len(NODES) * 2
    for r in predicted:
        assert r["prediction"] == pytest.approx(expected[(r["sample_idx"], r["node_id"], r["step"])], abs=1e-9)


def test_batched_forecast_matches_dense_calculation(spark, model):
    cams, weights, edges, dense = model
    shared = forecast.shared_weights(weights)
    windows = samples.sliding_samples(cams, missing_as=0.0)
    features = forecast.temporal_features(windows, weights, shared, HEADS, 4).checkpoint()
    predicted = forecast.linear_head(forecast.graph_attention(features, edges, shared), shared).collect()
    expected = dense_forecast(dense, batch_size=4)
    for r in predicted:
        assert r["prediction"] == pytest.approx(expected[(r["sample_idx"], r["node_id"], r["step"])], abs=1e-9)


def test_windows_do_not_affect_each_other_at_batch_size_one(spark, model):
    cams, weights, _, _ = model
    shared = forecast.shared_weights(weights)
    windows = samples.sliding_samples(cams, missing_as=0.0)
    base = {(r[0], r[1]): r[2] for r in forecast.temporal_features(windows, weights, shared, HEADS, 1).collect()}
    changed = windows.withColumn(
        "x", F.when(F.col("sample_idx") == 2, F.array(*[F.lit(99.0)] * W)).otherwise(F.col("x"))
    )
    after = {(r[0], r[1]): r[2] for r in forecast.temporal_features(changed, weights, shared, HEADS, 1).collect()}
    assert all(np.allclose(base[k], after[k]) for k in base if k[0] != 2)
    assert not np.allclose(base[(2, "n0")], after[(2, "n0")])
    batched = {(r[0], r[1]): r[2] for r in forecast.temporal_features(changed, weights, shared, HEADS, 4).collect()}
    assert not np.allclose(batched[(3, "n0")], base[(3, "n0")])


def test_graph_attention_hand_case(spark):
    shared = {"gat_w": np.eye(1), "gat_att_src": np.zeros(1), "gat_att_dst": np.zeros(1), "gat_b": np.zeros(1)}
    feats = spark.createDataFrame([(0, "a", [2.0]), (0, "b", [4.0])], forecast.FEATURES_SCHEMA)
    edges = spark.createDataFrame([("a", "b")], "src STRING, dst STRING")
    got = {r["node_id"]: r["g"] for r in forecast.graph_attention(feats, edges, shared).collect()}
    assert got == {"a": [2.0], "b": [3.0]}


def test_linear_head_hand_case(spark):
    shared = {"head_w": np.array([[1.0, 0.0], [1.0, 1.0]]), "head_b": np.array([0.0, 1.0])}
    g = spark.createDataFrame([(0, "a", [1.0, 2.0])], "sample_idx BIGINT, node_id STRING, g ARRAY<DOUBLE>")
    assert [tuple(r) for r in forecast.linear_head(g, shared).orderBy("step").collect()] == [(0, "a", 1, 1.0), (0, "a", 2, 4.0)]


def cam_rows(spark, values):
    return spark.createDataFrame(
        [("a", 1.0, 2.0, "R", START + timedelta(days=i), v) for i, v in enumerate(values)], CAM_COUNTS_SCHEMA
    )


def test_sliding_windows_keep_nulls(spark):
    got = [tuple(r) for r in samples.sliding_samples(cam_rows(spark, [1, 2, None, 4, 5]), window=2, horizon=2).orderBy("sample_idx").collect()]
    assert got == [(0, "a", [1.0, 2.0], [None, 4.0]), (1, "a", [2.0, None], [4.0, 5.0])]


def test_too_short_a_calendar_gives_no_windows(spark):
    df = cam_rows(spark, [1, 2])
    assert samples.sliding_samples(df, window=2, horizon=2).count() == 0
    assert tuple(samples.sample_count(df, window=2, horizon=2).first()) == (2, 1, 0, 0)


def test_head_fit_recovers_a_linear_target(spark):
    rng = np.random.default_rng(0)
    g = rng.normal(size=(200, 3))
    true_w, true_b = np.array([[1.0, -2.0, 0.5], [0.0, 3.0, 1.0]]), np.array([0.25, -1.0])
    y = g @ true_w.T + true_b
    mixed = spark.createDataFrame([(i, "a", list(map(float, g[i]))) for i in range(200)], "sample_idx BIGINT, node_id STRING, g ARRAY<DOUBLE>")
    windows = spark.createDataFrame([(i, "a", list(map(float, y[i]))) for i in range(200)], "sample_idx BIGINT, node_id STRING, y ARRAY<DOUBLE>")
    w, b = forecast.fit_head(mixed, windows, 3, 2)
    assert np.allclose(w, true_w, atol=1e-5) and np.allclose(b, true_b, atol=1e-5)


def test_degrees(spark, model):
    _, _, edges, _ = model
    nodes = spark.createDataFrame([(n,) for n in NODES], "node_id STRING")
    got = {r[0]: tuple(r[1:]) for r in graph.degrees(nodes, edges).collect()}
    assert got == {"n0": (1, 2, 0, 0), "n1": (2, 1, 0, 0), "n2": (1, 1, 1, 1)}


@pytest.mark.parametrize(
    "query, sql",
    [
        ("sliding_samples", "SLIDING_SAMPLES"),
        ("model_samples", "MODEL_SAMPLES"),
        ("sample_count", "SAMPLE_COUNT"),
        ("sensor_graph_degrees", "SENSOR_GRAPH_DEGREES"),
    ],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(getattr(forecasting, query)(spark, sf001), sf001, getattr(forecasting_sql, sql))


def test_forecast_jobs_run_on_the_tables(spark, sf0001):
    predicted = forecasting.forecast_next_two_days(spark, sf0001)
    windows = forecasting.sample_count(spark, sf0001).first()
    assert predicted.count() == windows["rows"] * 2
    last = forecasting.forecast_after_last_day(spark, sf0001).collect()
    assert len(last) == windows["nodes"] * 2
    errors = forecasting.forecast_backtest_error(spark, sf0001).collect()
    assert errors and all(r["mae"] >= 0 for r in errors)


def test_forecast_by_road_matches_a_direct_grouping(spark, sf0001):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in forecasting.forecast_by_road(spark, sf0001).collect()}
    predictions = forecasting.forecast_next_two_days(spark, sf0001).collect()
    rows = {
        (r["cam_id"], r["count_date"]): (r["cam_road"], r["count_num"])
        for r in spark.read.parquet(f"{sf0001}/cam_counts.parquet").where(F.col("cam_id").isNotNull()).collect()
    }
    groups = {}
    for p in predictions:
        if (p["node_id"], p["target_date"]) not in rows:
            continue
        road, observed = rows[(p["node_id"], p["target_date"])]
        groups.setdefault((road, p["target_date"], p["step"]), []).append((p["prediction"], observed))
    assert set(got) == set(groups)
    for key, members in groups.items():
        counts = [o for _, o in members if o is not None]
        cameras, mean_prediction, mean_observed, same_cameras = got[key]
        assert cameras == len(members)
        assert mean_prediction == pytest.approx(sum(p for p, _ in members) / len(members))
        assert mean_observed == (pytest.approx(sum(counts) / len(counts)) if counts else None)
        seen = [p for p, o in members if o is not None]
        assert same_cameras == (pytest.approx(sum(seen) / len(seen)) if seen else None)


def test_a_camera_with_incomplete_weights_fails(spark, model):
    cams, weights, _, _ = model
    shared = forecast.shared_weights(weights)
    windows = samples.sliding_samples(cams, missing_as=0.0)
    partial = weights.where(~((F.col("node_id") == "n1") & (F.col("name") == "l1.ff2_w")))
    with pytest.raises(Exception, match="lacks encoder weights l1.ff2_w"):
        forecast.temporal_features(windows, partial, shared, HEADS, 1).collect()


def test_last_windows_hold_the_last_days(spark):
    df = cam_rows(spark, [1, 2, 3, None, 5, 6])
    lo, hi = samples.calendar_bounds(df)
    series = samples.dense_series(df, F.col("count_num"), lo, 6, missing_as=0.0)
    got = [tuple(r) for r in samples.last_windows(series, 6, window=3).collect()]
    assert got == [(3, "a", [0.0, 5.0, 6.0])]


def test_errors_match_a_direct_calculation(spark, sf0001):
    """Target dates, backtest errors and those of repeating last week, worked out again from windows and counts."""
    from datetime import timedelta

    observed = {
        (r["cam_id"], r["count_date"]): r["count_num"]
        for r in spark.read.parquet(f"{sf0001}/cam_counts.parquet").where("count_num is not null").collect()
    }

    def mean_errors(forecasts):
        errors = {}
        for node, step, day, value in forecasts:
            if (node, day) in observed:
                errors.setdefault((node, step), []).append(abs(value - observed[node, day]))
        return {key: (len(e), pytest.approx(sum(e) / len(e))) for key, e in errors.items()}

    m = forecasting.model_inputs(spark, sf0001)
    rows = forecasting.forecast_next_two_days(spark, sf0001).collect()
    assert all(r["target_date"] == m.start + timedelta(r["sample_idx"] + 7 + r["step"]) for r in rows)
    want = mean_errors((r["node_id"], r["step"], r["target_date"], r["prediction"]) for r in rows)
    got = forecasting.forecast_backtest_error(spark, sf0001).collect()
    assert {(r["node_id"], r["step"]): (r["n"], r["mae"]) for r in got} == want

    m = forecasting.model_inputs(spark, sf0001, impute.PAST_RULES)
    windows = forecasting._windows(m, reused=True)
    day = {step: lambda i, step=step: m.start + timedelta(i + 7 + step) for step in (1, 2)}
    model = forecast.linear_head(forecasting._mixed(m, windows), m.shared).collect()
    want = mean_errors((r["node_id"], r["step"], day[r["step"]](r["sample_idx"]), r["prediction"]) for r in model)
    rival = mean_errors(
        (r["node_id"], step, day[step](r["sample_idx"]), r["x"][step]) for r in windows.collect() for step in (1, 2)
    )
    got = forecasting.forecast_vs_last_week(spark, sf0001).collect()
    assert {(r["node_id"], r["step"]): (r["n"], r["model_mae"]) for r in got} == want
    assert {(r["node_id"], r["step"]): (r["n"], r["last_week_mae"]) for r in got} == rival


def test_attention_sends_features_without_their_scores(spark, model):
    """The shuffle by window and camera carries its two keys, the projected features and a flag."""
    cams, weights, edges, _ = model
    shared = forecast.shared_weights(weights)
    features = spark.createDataFrame([(0, "n0", [1.0] * 4)], forecast.FEATURES_SCHEMA)
    plan = forecast.graph_attention(features, edges, shared)._jdf.queryExecution()
    text = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sent = [part for part in text.split("\n\n") if "Exchange\n" in part and "hashpartitioning(sample_idx" in part]
    assert [part.partition("Input [")[2].partition("]")[0] for part in sent] == [str(2 + len(shared["gat_w"]) + 1)]


def test_comparison_with_last_week_on_incomplete_tables(spark, model, tmp_path):
    """Made-up counts: target days without a row or a count, and rows without a camera, are left out."""
    cams, weights, edges, dense = model
    n1 = F.col("cam_id") == "n1"
    cams = cams.where(~n1 | (F.col("count_date") != START + timedelta(days=10)))
    cams = cams.withColumn("count_num", F.when(~n1 | (F.col("count_date") != START + timedelta(days=9)), F.col("count_num")))
    cams = cams.unionByName(cams.limit(1).withColumn("cam_id", F.lit(None).cast("string")))
    for name, table in (("cam_counts", cams), ("model_weights", weights), ("sensor_edges", edges)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r["node_id"], r["step"]): r for r in forecasting.forecast_vs_last_week(spark, str(tmp_path)).collect()}
    assert set(got) == {(node, step) for node in NODES for step in (1, 2)}
    for step, days in ((1, (8, 11, 12)), (2, (11, 12, 13))):
        assert got["n1", step]["n"] == 3
        assert got["n1", step]["last_week_mae"] == pytest.approx(np.mean([abs(dense[1, d - 7] - dense[1, d]) for d in days]))
        assert got["n0", step]["n"] == 5
