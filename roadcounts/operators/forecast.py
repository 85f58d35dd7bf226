"""Scoring the spatio-temporal forecaster on camera windows.

The model has three stages, applied with no activation between them:

1. **Temporal features** (per camera).  Each camera has its own two-layer
   transformer encoder of model width W (the window length), followed by a
   linear layer shared by all cameras.  A layer computes
   ``u = LN1(v + Wo.MHA(v) + bo)`` and ``v' = LN2(u + W2.relu(W1.u + b1) + b2)``
   with population-variance layer norm (epsilon 1e-5).  With one window per
   sequence, attention over a single token reduces to the value projection.
   With ``batch_size > 1`` the windows of one batch form the sequence and
   attend to each other through ``n_heads`` heads, without masking.
2. **Graph attention** over the sensor graph, separately for every sample:
   ``z = Wg.h``; edge j->i scores ``leaky_relu(a_src.z_j + a_dst.z_i, 0.2)``;
   scores are normalised by softmax over each node's in-edges (one self-loop
   included) and ``g_i = sum(alpha_j z_j) + b``.
3. **Linear head**: ``prediction[step] = head_w[step].g + head_b[step]``.

Stage 1 is a grouped map: windows and weights are both shuffled by camera
and cogrouped, and one NumPy call encodes all windows of a camera at once
(Arrow batches, no per-row Python).  A camera's windows number at most the
calendar length, so a group is bounded by the calendar, not by data volume.
Stages 2 and 3 are plain Spark SQL with the shared weights as literal
coefficients; the softmax runs over a window partitioned by
``(sample_idx, destination)``, so even a hub camera's edges are split by
sample across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARED_TENSORS = ("fc_w", "fc_b", "gat_w", "gat_att_src", "gat_att_dst", "gat_b", "head_w", "head_b")
LAYERS = ("l0", "l1")
LAYER_TENSORS = (
    "attn_in_w",
    "attn_in_b",
    "attn_out_w",
    "attn_out_b",
    "ff1_w",
    "ff1_b",
    "ff2_w",
    "ff2_b",
    "norm1_w",
    "norm1_b",
    "norm2_w",
    "norm2_b",
)
LAYER_NORM_EPS = 1e-5
LEAKY_SLOPE = 0.2

FEATURES_SCHEMA = "sample_idx BIGINT, node_id STRING, h ARRAY<DOUBLE>"


def shared_weights(weights: DataFrame) -> dict[str, np.ndarray]:
    """The tensors shared by all cameras (``node_id`` NULL), reshaped.

    Only the tensors that the model names are brought to the driver, so the
    model fixes their size, not the data.  A repeated name fails.
    """
    shared = weights.where(F.col("node_id").isNull() & F.col("name").isin(*SHARED_TENSORS))
    rows = shared.limit(len(SHARED_TENSORS) + 1).collect()
    out = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"]) for r in rows}
    if len(out) < len(rows):
        raise ValueError("a shared weight is given more than once")
    missing = [n for n in SHARED_TENSORS if n not in out]
    if missing:
        raise ValueError(f"shared weights lack {', '.join(missing)}")
    return out


def _layer_norm(z: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    mean = z.mean(axis=-1, keepdims=True)
    var = ((z - mean) ** 2).mean(axis=-1, keepdims=True)
    return (z - mean) / np.sqrt(var + LAYER_NORM_EPS) * w + b


def _attention(q, k, v, groups, n_heads):
    """Multi-head attention of the windows inside each group (no mask)."""
    d = q.shape[1]
    hd = d // n_heads
    out = np.empty_like(v)
    for idx in groups:
        for h in range(n_heads):
            cols = slice(h * hd, (h + 1) * hd)
            scores = q[idx, cols] @ k[idx, cols].T / np.sqrt(hd)
            scores -= scores.max(axis=1, keepdims=True)
            p = np.exp(scores)
            p /= p.sum(axis=1, keepdims=True)
            out[idx, cols] = p @ v[idx, cols]
    return out


def encoder_layer(x: np.ndarray, t: dict, prefix: str, n_heads: int, groups=None) -> np.ndarray:
    """One post-norm encoder layer over rows of ``x`` ([windows, width])."""
    d = x.shape[1]
    w_in = t[prefix + "attn_in_w"].reshape(3 * d, d)
    b_in = t[prefix + "attn_in_b"].reshape(3 * d)
    v = x @ w_in[2 * d :].T + b_in[2 * d :]
    if groups is None:
        att = v
    else:
        q = x @ w_in[:d].T + b_in[:d]
        k = x @ w_in[d : 2 * d].T + b_in[d : 2 * d]
        att = _attention(q, k, v, groups, n_heads)
    a = att @ t[prefix + "attn_out_w"].reshape(d, d).T + t[prefix + "attn_out_b"].reshape(d)
    u = _layer_norm(x + a, t[prefix + "norm1_w"].reshape(d), t[prefix + "norm1_b"].reshape(d))
    hidden = np.maximum(u @ t[prefix + "ff1_w"].reshape(-1, d).T + t[prefix + "ff1_b"].reshape(-1), 0.0)
    f = hidden @ t[prefix + "ff2_w"].reshape(d, -1).T + t[prefix + "ff2_b"].reshape(d)
    return _layer_norm(u + f, t[prefix + "norm2_w"].reshape(d), t[prefix + "norm2_b"].reshape(d))


def encode_windows(
    x: np.ndarray, node_tensors: dict, fc_w: np.ndarray, fc_b: np.ndarray, n_heads: int, groups=None
) -> np.ndarray:
    """Temporal features of one camera's windows: two encoder layers, then
    the shared linear layer.  ``groups`` lists row indices that form one
    attention sequence (None: every window alone)."""
    v = x
    for layer in LAYERS:
        v = encoder_layer(v, node_tensors, layer + ".", n_heads, groups)
    return v @ fc_w.T + fc_b


def _batch_groups(sample_idx: np.ndarray, batch_size: int):
    if batch_size <= 1:
        return None
    batch = sample_idx // batch_size
    order = np.argsort(sample_idx, kind="stable")
    return [order[batch[order] == b] for b in np.unique(batch)]


def temporal_features(
    samples: DataFrame, weights: DataFrame, shared: dict, n_heads: int = 2, batch_size: int = 1
) -> DataFrame:
    """``(sample_idx, node_id, h)``: each window encoded by its camera's encoder.

    ``batch_size`` windows (by ``sample_idx div batch_size``) form one
    attention sequence; with 1, windows never affect each other.  A camera
    with windows but no weights fails.
    """
    fc_w, fc_b = shared["fc_w"], shared["fc_b"]
    node_weights = weights.where(F.col("node_id").isNotNull()).select("node_id", "name", "values")

    def encode(windows: pd.DataFrame, tensors: pd.DataFrame) -> pd.DataFrame:
        if windows.empty:
            return pd.DataFrame({"sample_idx": [], "node_id": [], "h": []})
        node = windows["node_id"].iloc[0]
        if tensors.empty:
            raise ValueError(f"camera {node} has no encoder weights")
        t = {name: np.asarray(values, dtype=float) for name, values in zip(tensors["name"], tensors["values"])}
        if len(t) < len(tensors):
            raise ValueError(f"camera {node} has an encoder weight more than once")
        lacking = [f"{layer}.{n}" for layer in LAYERS for n in LAYER_TENSORS if f"{layer}.{n}" not in t]
        if lacking:
            raise ValueError(f"camera {node} lacks encoder weights {', '.join(lacking)}")
        x = np.stack(windows["x"].to_numpy()).astype(float)
        idx = windows["sample_idx"].to_numpy()
        h = encode_windows(x, t, fc_w, fc_b, n_heads, _batch_groups(idx, batch_size))
        return pd.DataFrame({"sample_idx": idx, "node_id": windows["node_id"].to_numpy(), "h": list(h)})

    left = samples.select("sample_idx", "node_id", "x").groupBy("node_id")
    return left.cogroup(node_weights.groupBy("node_id")).applyInPandas(encode, FEATURES_SCHEMA)


def _dot(values: list[Column], coefficients) -> Column:
    out = F.lit(0.0)
    for value, c in zip(values, coefficients):
        out = out + value * F.lit(float(c))
    return out


def _matvec(vector: Column, matrix: np.ndarray) -> list[Column]:
    items = [vector.getItem(j) for j in range(matrix.shape[1])]
    return [_dot(items, row) for row in matrix]


def usable_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst)`` rows between two distinct known nodes; repeats kept."""
    known = nodes.select(F.col("node_id").alias("_n"))
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    e = e.join(known, e["src"] == known["_n"], "left_semi")
    return e.join(known, e["dst"] == known["_n"], "left_semi")


def graph_attention(features: DataFrame, edges: DataFrame, shared: dict, nodes: DataFrame | None = None) -> DataFrame:
    """``(sample_idx, node_id, g)``: attention-weighted mix of each node's
    in-neighbours and itself, per sample (see module doc).

    ``features`` is read twice, so pass a materialised (checkpointed) frame.
    """
    gat_w, a_src, a_dst, bias = shared["gat_w"], shared["gat_att_src"], shared["gat_att_dst"], shared["gat_b"]
    k = gat_w.shape[0]
    z = _matvec(F.col("h"), gat_w)
    zs = [f"z{i}" for i in range(k)]
    projected = features.select("sample_idx", "node_id", *[zi.alias(name) for name, zi in zip(zs, z)])
    nodes = nodes if nodes is not None else features.select("node_id").distinct()
    links = usable_edges(edges, nodes)
    from_neighbours = projected.join(links, projected["node_id"] == links["src"]).select(
        "sample_idx", "dst", *zs, F.lit(False).alias("own")
    )
    from_self = projected.select("sample_idx", F.col("node_id").alias("dst"), *zs, F.lit(True).alias("own"))
    # Scores follow from z, so they are worked out after the shuffle, not sent along with it.
    messages = from_neighbours.unionByName(from_self).repartition("sample_idx", "dst")
    s_src, s_dst = (_dot([F.col(zi) for zi in zs], a) for a in (a_src, a_dst))
    w = Window.partitionBy("sample_idx", "dst")
    scored = messages.select("sample_idx", "dst", *zs, (s_src + F.max(F.when(F.col("own"), s_dst)).over(w)).alias("raw"))
    scored = scored.select(
        "sample_idx", "dst", *zs, F.when(F.col("raw") < 0, F.col("raw") * LEAKY_SLOPE).otherwise(F.col("raw")).alias("e")
    )
    weighted = scored.select("sample_idx", "dst", *zs, F.exp(F.col("e") - F.max("e").over(w)).alias("a"))
    sums = weighted.groupBy("sample_idx", "dst").agg(
        F.sum("a").alias("den"), *[F.sum(F.col("a") * F.col(zi)).alias(f"n{i}") for i, zi in enumerate(zs)]
    )
    g = F.array(*[F.col(f"n{i}") / F.col("den") + F.lit(float(bias[i])) for i in range(k)])
    return sums.select("sample_idx", F.col("dst").alias("node_id"), g.alias("g"))


def linear_head(mixed: DataFrame, shared: dict) -> DataFrame:
    """``(sample_idx, node_id, step, prediction)`` for steps 1.. of the head."""
    head_w, head_b = shared["head_w"], shared["head_b"]
    outputs = _matvec(F.col("g"), head_w)
    steps = F.array(
        *[F.struct(F.lit(s + 1).alias("step"), (out + F.lit(float(head_b[s]))).alias("prediction")) for s, out in enumerate(outputs)]
    )
    return mixed.select("sample_idx", "node_id", F.explode(steps).alias("p")).select(
        "sample_idx", "node_id", F.col("p.step").cast("int").alias("step"), "p.prediction"
    )


def fit_head(
    mixed: DataFrame, samples: DataFrame, features: int, steps: int, ridge: float = 1e-6
) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares head weights from mixed features and window targets.

    Each step is an ordinary ridge regression of ``y[step]`` on ``[g, 1]``.
    The normal equations are summed across the cluster (outer products of a
    few numbers per row, combined map-side), so only a (k+1)^2 matrix and
    (k+1) x steps right-hand side reach the driver.
    """
    joined = mixed.join(samples.select("sample_idx", "node_id", "y"), ["sample_idx", "node_id"])
    k = features
    feats = [F.col("g").getItem(i) for i in range(k)] + [F.lit(1.0)]
    targets = [F.col("y").getItem(s) for s in range(steps)]
    aggs = [F.sum(a * b).alias(f"xx_{i}_{j}") for i, a in enumerate(feats) for j, b in enumerate(feats) if j >= i]
    aggs += [F.sum(a * t).alias(f"xy_{i}_{s}") for i, a in enumerate(feats) for s, t in enumerate(targets)]
    row = joined.agg(*aggs).collect()[0]
    n = k + 1
    xx = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xy = np.array([[row[f"xy_{i}_{s}"] or 0.0 for s in range(steps)] for i in range(n)])
    scale = max(np.trace(xx) / n, 1.0)
    beta = np.linalg.solve(xx + ridge * scale * np.eye(n), xy)
    return beta[:k].T.copy(), beta[k].copy()


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so that Python workers on the
    executors can run the encoder without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
