"""Temporal convolutional surge model, trained data-parallel on the executors.

Architecture: Conv1d 8->64 (width 3, zero padding 1), ReLU, Conv1d 64->64, ReLU, mean over time,
dropout 0.15, linear 64->horizons; loss mean squared error; Adam (lr 1e-3), batches of 128.
The model has 14,147 weights, so the forward and backward passes are plain NumPy.

Training runs one Spark job per epoch: samples sit in fixed hash shards (written once to the
shared checkpoint folder); every shard starts the epoch from the broadcast weights and Adam
moments, runs local Adam over its own shuffled mini-batches, and returns its state and sample
count; samples are held as single-precision arrays, a bounded number at a time; the driver averages the states by count (federated averaging, McMahan et al., 2017).
Only weights, moments and loss sums reach the driver.
"""

from __future__ import annotations

import io
import sys
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-shard training and scoring functions run in Python workers; shipping this module by
# value means executors need NumPy, pandas and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANNELS = 8
HIDDEN = 64
WIDTH = 3
DROPOUT = 0.15
#: Samples that go through the layers at once when scoring.
PREDICT_ROWS = 1024
PARAM_NAMES = ("w1", "b1", "w2", "b2", "w3", "b3")


def init_params(horizons: int = 3, seed: int = 0) -> dict:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, as common for these layers."""
    rng = np.random.default_rng(seed)

    def u(shape, fan_in):
        bound = 1.0 / np.sqrt(fan_in)
        return rng.uniform(-bound, bound, size=shape)

    return {
        "w1": u((WIDTH * CHANNELS, HIDDEN), WIDTH * CHANNELS), "b1": u((HIDDEN,), WIDTH * CHANNELS),
        "w2": u((WIDTH * HIDDEN, HIDDEN), WIDTH * HIDDEN), "b2": u((HIDDEN,), WIDTH * HIDDEN),
        "w3": u((HIDDEN, horizons), HIDDEN), "b3": u((horizons,), HIDDEN),
    }


def param_count(params: dict) -> int:
    return int(sum(p.size for p in params.values()))


def _cols(x: np.ndarray) -> np.ndarray:
    """(B, T, C) -> (B, T, 3C): each step with its zero-padded neighbours (width-3 window)."""
    b, t, c = x.shape
    xp = np.zeros((b, t + 2, c), dtype=x.dtype)
    xp[:, 1:t + 1] = x
    return np.concatenate([xp[:, k:k + t] for k in range(WIDTH)], axis=2)


def _uncols(d: np.ndarray, c: int) -> np.ndarray:
    b, t, _ = d.shape
    dp = np.zeros((b, t + 2, c), dtype=d.dtype)
    for k in range(WIDTH):
        dp[:, k:k + t] += d[:, :, k * c:(k + 1) * c]
    return dp[:, 1:t + 1]


def forward(params: dict, x: np.ndarray, drop_mask: np.ndarray | None = None):
    """Predictions for inputs ``x`` (B, T, 8); returns (predictions, cache for backward)."""
    c1 = _cols(x)
    z1 = c1 @ params["w1"] + params["b1"]
    h1 = np.maximum(z1, 0.0)
    c2 = _cols(h1)
    z2 = c2 @ params["w2"] + params["b2"]
    h2 = np.maximum(z2, 0.0)
    pooled = h2.mean(axis=1)
    dropped = pooled * drop_mask if drop_mask is not None else pooled
    out = dropped @ params["w3"] + params["b3"]
    return out, (c1, z1, c2, z2, pooled, dropped, drop_mask)


def backward(params: dict, cache, d_out: np.ndarray) -> dict:
    """Gradients of the loss with respect to every parameter, given d loss / d predictions."""
    c1, z1, c2, z2, pooled, dropped, mask = cache
    g = {"w3": dropped.T @ d_out, "b3": d_out.sum(axis=0)}
    d_drop = d_out @ params["w3"].T
    d_pool = d_drop * mask if mask is not None else d_drop
    t = z2.shape[1]
    d_h2 = np.repeat(d_pool[:, None, :], t, axis=1) / t
    d_z2 = d_h2 * (z2 > 0)
    g["w2"] = c2.reshape(-1, c2.shape[2]).T @ d_z2.reshape(-1, HIDDEN)
    g["b2"] = d_z2.sum(axis=(0, 1))
    d_h1 = _uncols(d_z2 @ params["w2"].T, HIDDEN)
    d_z1 = d_h1 * (z1 > 0)
    g["w1"] = c1.reshape(-1, c1.shape[2]).T @ d_z1.reshape(-1, HIDDEN)
    g["b1"] = d_z1.sum(axis=(0, 1))
    return g


def mse_and_grad(params: dict, x: np.ndarray, y: np.ndarray, rng=None):
    """Mean squared error over all outputs and its gradients (dropout when ``rng`` is given)."""
    mask = None
    if rng is not None:
        mask = (rng.random((x.shape[0], HIDDEN)) >= DROPOUT) / (1.0 - DROPOUT)
    pred, cache = forward(params, x, mask)
    diff = pred - y
    loss = float(np.mean(diff * diff))
    grads = backward(params, cache, 2.0 * diff / diff.size)
    return loss, grads


def adam_step(params, grads, m, v, step, lr=1e-3, b1=0.9, b2=0.999, eps=1e-8):
    step += 1
    for k in PARAM_NAMES:
        m[k] = b1 * m[k] + (1 - b1) * grads[k]
        v[k] = b2 * v[k] + (1 - b2) * grads[k] * grads[k]
        mh = m[k] / (1 - b1 ** step)
        vh = v[k] / (1 - b2 ** step)
        params[k] = params[k] - lr * mh / (np.sqrt(vh) + eps)
    return step


def pack(state: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **{k: np.asarray(v) for k, v in state.items()})
    return buf.getvalue()


def unpack(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def stored_params(conv1_weight, conv1_bias, conv2_weight, conv2_bias, fc_weight, fc_bias) -> dict:
    """Weights kept as flat lists, in row-major order by output, input and tap, as this module's arrays."""
    def conv(weight, inputs):
        return np.array(weight, dtype=np.float64).reshape(HIDDEN, inputs, WIDTH).transpose(2, 1, 0).reshape(-1, HIDDEN)

    return {"w1": conv(conv1_weight, CHANNELS), "b1": np.array(conv1_bias, dtype=np.float64),
            "w2": conv(conv2_weight, HIDDEN), "b2": np.array(conv2_bias, dtype=np.float64),
            "w3": np.array(fc_weight, dtype=np.float64).reshape(-1, HIDDEN).T, "b3": np.array(fc_bias, dtype=np.float64)}


def _values(lists: pa.Array) -> np.ndarray:
    """The numbers of a column of (nested) lists, without an object for each list."""
    while pa.types.is_list(lists.type) or pa.types.is_large_list(lists.type):
        lists = lists.flatten()
    return lists.to_numpy(zero_copy_only=False)


def inputs_array(batch: pa.RecordBatch) -> np.ndarray:
    """The inputs of a batch's samples: (samples, steps, 8)."""
    return _values(batch.column("inputs")).reshape(batch.num_rows, -1, CHANNELS)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Samples in blocks of ``rows`` (the last may hold fewer), each with the shard of its first sample."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - n)
            batch = batch.slice(part.num_rows)
            # Copies, so that the batches themselves can go.
            held.append((part.column("shard")[0].as_py(), inputs_array(part).copy(),
                         _values(part.column("targets")).reshape(part.num_rows, -1).copy()))
            n += part.num_rows
            if n == rows:
                yield held[0][0], np.concatenate([x for _, x, _ in held]), np.concatenate([y for _, _, y in held])
                held, n = [], 0
    if n:
        yield held[0][0], np.concatenate([x for _, x, _ in held]), np.concatenate([y for _, _, y in held])


def _local_epoch(state_blob: bytes, epoch: int, batch_size: int, lr: float, seed: int, block_rows: int):
    """mapInArrow body: local Adam over one shard, returning its state and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = unpack(state_blob)
        params = {k: state[k] for k in PARAM_NAMES}
        m = {k: state["m_" + k] for k in PARAM_NAMES}
        v = {k: state["v_" + k] for k in PARAM_NAMES}
        step = int(state["step"])
        rng, shard, n, loss_sum = None, 0, 0, 0.0
        for first, x, y in _blocks(batches, block_rows):
            if rng is None:
                shard = first
                rng = np.random.default_rng([seed, epoch, shard])
            order = rng.permutation(len(x))
            for i in range(0, len(order), batch_size):
                idx = order[i:i + batch_size]
                loss, grads = mse_and_grad(params, x[idx].astype(np.float64), y[idx].astype(np.float64), rng)
                step = adam_step(params, grads, m, v, step, lr)
                loss_sum += loss * len(idx)
            n += len(x)
        if not n:
            return
        out = dict(params)
        out.update({"m_" + k: m[k] for k in PARAM_NAMES})
        out.update({"v_" + k: v[k] for k in PARAM_NAMES})
        out["step"] = np.array(step)
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([pack(out)], pa.binary()), pa.array([n], pa.int64()),
                                          pa.array([loss_sum], pa.float64())], names=["shard", "state", "n", "loss_sum"])
    return run


def _weighted_mean(states: list[tuple[dict, int]]) -> dict:
    total = sum(n for _, n in states)
    keys = states[0][0].keys()
    avg = {k: sum(s[k] * n for s, n in states) / total for k in keys if k != "step"}
    avg["step"] = np.array(int(round(sum(int(s["step"]) * n for s, n in states) / total)))
    return avg


def _merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: one count-weighted state for a group of shard states."""
    merged = _weighted_mean([(unpack(b), int(n)) for b, n in zip(pdf["state"], pdf["n"])])
    return pd.DataFrame({"state": [pack(merged)], "n": [int(pdf["n"].sum())],
                         "loss_sum": [float(pdf["loss_sum"].sum())]})


def _average(rows) -> dict:
    return _weighted_mean([(unpack(r.state), r.n) for r in rows])


def train(samples: DataFrame, horizons: int = 3, epochs: int = 25, batch_size: int = 128,
          lr: float = 1e-3, seed: int = 42, shard_rows: int = 50_000,
          shards: int | None = None) -> tuple[dict, list[float]]:
    """Train on ``samples`` (inputs, targets); returns the averaged weights and per-epoch
    training losses.  Shards are meant to hold at most ``shard_rows`` samples each; where equal samples
    make one larger, its task trains on that many at a time, so it never holds more (about 400 bytes each)."""
    spark = samples.sparkSession
    n = samples.count()
    if shards is None:
        parallel = spark.sparkContext.defaultParallelism
        shards = max(1, min(parallel, n // (4 * batch_size)), -(-n // shard_rows))
    sharded = (samples.select("inputs", "targets",
                              F.pmod(F.xxhash64(F.lit(seed), "inputs", "targets"), F.lit(shards)).alias("shard"))
               .repartition(shards, "shard").checkpoint(eager=True))
    params = init_params(horizons, seed)
    state = dict(params)
    state.update({"m_" + k: np.zeros_like(v) for k, v in params.items()})
    state.update({"v_" + k: np.zeros_like(v) for k, v in params.items()})
    state["step"] = np.array(0)
    losses = []
    # With many shards, states are first merged in about sqrt(shards) groups on the executors
    # (a two-level tree), so the driver receives few states per epoch.
    groups = int(np.ceil(np.sqrt(shards))) if shards > 16 else 0
    for epoch in range(epochs):
        body = _local_epoch(pack(state), epoch, batch_size, lr, seed, shard_rows)
        states = sharded.mapInArrow(body, "shard int, state binary, n long, loss_sum double")
        if groups:
            states = (states.groupBy(F.pmod(F.col("shard"), F.lit(groups)).alias("_g"))
                      .applyInPandas(_merge_group, "state binary, n long, loss_sum double"))
        rows = states.select("state", "n", "loss_sum").collect()
        state = _average(rows)
        losses.append(sum(r.loss_sum for r in rows) / max(1, sum(r.n for r in rows)))
    return {k: state[k] for k in PARAM_NAMES}, losses


def predict(samples: DataFrame, params: dict, keep: list[str]) -> DataFrame:
    """Predictions at every horizon for every sample, dropout off (``predicted`` array<float>)."""
    blob = pack(params)
    fields = [f for f in samples.schema.fields if f.name in keep]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = unpack(blob)
        for batch in batches:
            # The layers' outputs take about 50 KB a sample.
            for i in range(0, batch.num_rows, PREDICT_ROWS):
                part = batch.slice(i, PREDICT_ROWS)
                pred, _ = forward(p, inputs_array(part).astype(np.float64))
                ends = np.arange(len(pred) + 1, dtype=np.int32) * pred.shape[1]
                predicted = pa.ListArray.from_arrays(pa.array(ends), pa.array(pred.astype(np.float32).ravel()))
                yield pa.RecordBatch.from_arrays([*[part.column(name) for name in names], predicted], names=[*names, "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return samples.mapInArrow(run, f"{schema}, predicted array<float>")


def pooled_metrics(scored: DataFrame, split_col: str | None = "split") -> DataFrame:
    """Pooled MAE and RMSE over all samples and horizons, and MSE of each split."""
    pairs = scored.select("*", F.explode(F.arrays_zip("predicted", "targets")).alias("_p"))
    e = F.col("_p.predicted").cast("double") - F.col("_p.targets").cast("double")
    aggs = [F.count_distinct(*[c for c in ("hexagon", "service_type", "period_start")]).alias("samples"),
            F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")]
    if split_col:
        aggs += [F.avg(F.when(F.col(split_col) == "train", e * e)).alias("train_mse"),
                 F.avg(F.when(F.col(split_col) == "test", e * e)).alias("val_mse")]
    return pairs.agg(*aggs)
