import datetime as dt

import numpy as np
import pytest

from hexcast.operators import cnn
from hexcast.operators import features as ft
from hexcast.plans import sequence as q
from hexcast.schemas import SNAPSHOTS


def test_param_count():
    assert cnn.param_count(cnn.init_params(3)) == 14147


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = cnn.init_params(3, seed=1)
    x = rng.normal(size=(5, 12, 8))
    y = rng.normal(size=(5, 3))
    _, grads = cnn.mse_and_grad(params, x, y)
    for name in cnn.PARAM_NAMES:
        flat = params[name].ravel()
        for i in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + 1e-6
            up, _ = cnn.mse_and_grad(params, x, y)
            flat[i] = old - 1e-6
            down, _ = cnn.mse_and_grad(params, x, y)
            flat[i] = old
            num = (up - down) / 2e-6
            assert abs(num - grads[name].ravel()[i]) <= 1e-5 * max(1.0, abs(num)), name


def _series(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(3):
        surge = np.sin(np.arange(n) / 3.0 + h) * 10
        for i in range(n):
            p = base + dt.timedelta(seconds=450 * i)
            rows.append((100 + h, 1, 1, p, p + dt.timedelta(seconds=450), 0.5, None if i % 7 == 0 else 0.4,
                         10.0 + i % 5, 5.0, None, float(surge[i]), float(rng.normal()), None, 1.0))
    return spark.createDataFrame(rows, SNAPSHOTS)


def test_sequence_windows_by_position(spark):
    snaps = _series(spark, 30)
    got = ft.sequence_samples(snaps).orderBy("hexagon", "period_start").collect()
    # each series of 30 rows yields 30 - 12 - 12 = 6 samples
    assert len(got) == 18
    pdf = snaps.orderBy("hexagon", "period_start").toPandas()
    first = got[0]
    series = pdf[pdf.hexagon == first.hexagon].reset_index(drop=True)
    i = series.index[series.period_start == first.period_start.replace(tzinfo=None)][0] \
        if series.period_start.dt.tz is None else series.index[series.period_start == first.period_start][0]
    assert i == 12
    feats = ["acceptance_rate", "price_conversion", "demand_signal", "supply_signal", "surge_percent",
             "surge_absolute", "cumulative_surge_percent", "cumulative_surge_absolute"]
    want = series.loc[0:11, feats].fillna(0.0).to_numpy(dtype=np.float32)
    assert np.array_equal(np.array(first.inputs, dtype=np.float32), want)
    assert np.allclose(first.targets, series.surge_percent[[16, 20, 24]].to_numpy(dtype=np.float32))
    assert ft.horizon_steps([30, 60, 90]) == [4, 8, 12]


def test_short_series_give_nothing(spark):
    assert ft.sequence_samples(_series(spark, 24)).count() == 0


def test_training_beats_the_mean_on_a_planted_signal(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 12, 8)).astype(np.float32)
    # Targets are time averages, which a mean-pooled convolutional model can represent.
    y = np.stack([x[:, :, 4].mean(1) * 4.0, np.maximum(x[:, :, 0], 0).mean(1) * 3.0,
                  (x[:, :, 2] - x[:, :, 3]).mean(1) * 4.0], axis=1).astype(np.float32)
    rows = [(int(i), x[i].tolist(), y[i].tolist()) for i in range(len(x))]
    df = spark.createDataFrame(rows, "k long, inputs array<array<float>>, targets array<float>")
    params, losses = cnn.train(df, epochs=25, seed=1, shards=2)
    scored = cnn.predict(df, params, ["k", "targets"]).toPandas()
    pred = np.stack(scored.predicted.to_list())
    tgt = np.stack(scored.targets.to_list())
    mse = float(np.mean((pred - tgt) ** 2))
    baseline = float(np.mean((tgt - tgt.mean(0)) ** 2))
    assert losses[-1] < losses[0]
    assert mse < 0.5 * baseline, (mse, baseline)


def test_too_few_samples_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        q.fit_sequence_model(spark, ft.sequence_samples(_series(spark, 26)))


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_samples_match_sql(spark, request, where):
    from tests.helpers import compare_sql
    tables = request.getfixturevalue(where)
    compare_sql(q.sequence_samples(spark, tables), tables, q.SEQUENCE_SAMPLES_SQL,
                ["hexagon", "service_type", "period_start"], tol=1e-6)


def test_tree_average_equals_flat_average(spark):
    """Training with many shards (merged in groups on executors) still learns, and the two-level
    count-weighted mean equals the flat one."""
    import pandas as pd
    states = [({"a": np.full(3, float(i)), "step": np.array(i)}, i + 1) for i in range(5)]
    flat = cnn._weighted_mean(states)
    g1 = cnn._merge_group(pd.DataFrame({"state": [cnn.pack(s) for s, _ in states[:2]],
                                        "n": [n for _, n in states[:2]], "loss_sum": [0.0, 0.0]}))
    g2 = cnn._merge_group(pd.DataFrame({"state": [cnn.pack(s) for s, _ in states[2:]],
                                        "n": [n for _, n in states[2:]], "loss_sum": [0.0] * 3}))
    two = cnn._weighted_mean([(cnn.unpack(g.state[0]), int(g.n[0])) for g in (g1, g2)])
    assert np.allclose(two["a"], flat["a"])
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 12, 8)).astype(np.float32)
    y = np.stack([x[:, :, 4].mean(1) * 4.0] * 3, axis=1).astype(np.float32)
    df = spark.createDataFrame([(int(i), x[i].tolist(), y[i].tolist()) for i in range(len(x))],
                               "k long, inputs array<array<float>>, targets array<float>")
    _, losses = cnn.train(df, epochs=3, seed=2, shards=20)
    assert losses[-1] < losses[0]


def test_saved_weights_score_like_the_trained_model(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 12, 8)).astype(np.float32)
    y = x[:, :, :3].mean(1).astype(np.float32)
    df = spark.createDataFrame([(int(i), x[i].tolist(), y[i].tolist()) for i in range(len(x))],
                               "k long, inputs array<array<float>>, targets array<float>")
    params, _ = cnn.train(df, epochs=2, seed=4, shards=2)
    loaded = q.load_weights(q.weights_frame(spark, params))
    a = cnn.predict(df, params, ["k"]).orderBy("k").toPandas()
    b = cnn.predict(df, loaded, ["k"]).orderBy("k").toPandas()
    assert np.allclose(np.stack(a.predicted.to_list()), np.stack(b.predicted.to_list()))


def test_a_shard_is_held_in_blocks():
    """However many samples reach one task, it holds a block of them at a time and trains on all."""
    import pyarrow as pa
    x = np.arange(25 * 12 * 8, dtype=np.float32).reshape(25, 12, 8)
    batch = pa.RecordBatch.from_pydict({"shard": pa.array([3] * 25, pa.int32()), "inputs": x.tolist(), "targets": x[:, 0, :3].tolist()})
    blocks = list(cnn._blocks(iter([batch.slice(0, 12), batch.slice(12, 0), batch.slice(12)]), 10))
    assert [len(inputs) for _, inputs, _ in blocks] == [10, 10, 5] and {shard for shard, _, _ in blocks} == {3}
    assert np.array_equal(np.concatenate([inputs for _, inputs, _ in blocks]), x)
    assert np.array_equal(np.concatenate([targets for _, _, targets in blocks]), x[:, 0, :3])
    state = cnn.init_params(3)
    state |= {p + k: np.zeros_like(v) for k, v in cnn.init_params(3).items() for p in ("m_", "v_")} | {"step": np.array(0)}
    (out,) = cnn._local_epoch(cnn.pack(state), 0, 4, 1e-3, 1, 10)(iter([batch]))
    assert out.to_pydict()["n"] == [25] and cnn.unpack(out.column("state")[0].as_py())["step"] == 3 + 3 + 2
