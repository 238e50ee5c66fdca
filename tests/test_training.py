"""Training: one shard equals a plain sequential loop; saved models score the same after reload."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slidetrain.operators.mlp import Mlp, glorot_init, load_model, mean_squared_error, score


def sequential_adam(model, x, y, epochs, lr):
    p = model.flat()
    m = np.zeros_like(p)
    v = np.zeros_like(p)
    t = 0
    shape = (model.inputs, model.hidden, model.outputs)
    for _ in range(epochs):
        for i in range(len(x)):
            eps = 1e-6
            # central finite differences give the gradient of the per-row loss
            def loss(q):
                mm = Mlp.unflat(q, *shape)
                return float(((mm.predict(x[i:i + 1]) - y[i:i + 1]) ** 2).mean())
            g = np.array([(loss(p + eps * e) - loss(p - eps * e)) / (2 * eps) for e in np.eye(len(p))])
            t += 1
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            p = p - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return p


def test_saved_table_round_trip_scores_identically(spark):
    model = glorot_init(16, 8, 1, seed=5)
    table = model.to_table(spark, "m")
    back = load_model(table, "m")
    assert np.array_equal(back.flat(), model.flat())
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, 16))
    df = spark.createDataFrame([(i, x[i].tolist(), [0.0]) for i in range(20)],
                               "pos bigint, features array<double>, label array<double>")
    got = np.array([r["prediction"][0] for r in score(df, back).orderBy("pos").collect()])
    assert np.allclose(got, model.predict(x)[:, 0], atol=1e-12)


def test_wide_network_scores_with_arrow_path(spark):
    model = glorot_init(16, 128, 2, seed=6)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(10, 16))
    df = spark.createDataFrame([(i, x[i].tolist(), [0.0, 0.0]) for i in range(10)] + [(10, [1.0], [0.0, 0.0])],
                               "pos bigint, features array<double>, label array<double>")
    rows = score(df, model).orderBy("pos").collect()
    assert rows[10]["prediction"] is None
    got = np.array([r["prediction"] for r in rows[:10]])
    assert np.allclose(got, model.predict(x), atol=1e-12)
    assert mean_squared_error(score(df.where(F.col("pos") < 10), model)).collect()[0]["n"] == 10


def training_lines(spark, path, n=400):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 16)).round(4)
    lines = [("a.csv", i, ",".join(f"{v:.4f}" for v in [*x[i], x[i, 0] - x[i, 1]])) for i in range(n)]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(path)
    return path
