"""A small two-layer ReLU regressor: ``relu(x W0 + b0) W1 + b1``.

Parameters live in a table ``(layer, kind, i, j, value)`` (kind 'weight' or
'bias'; i is 0 for a bias). Only this table, bounded by the network size,
ever comes to the Spark driver. Scoring multiplies whole Arrow batches on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.functions.arrow_nn import forward_udf


@dataclass
class Mlp:
    w0: np.ndarray  # (inputs, hidden)
    b0: np.ndarray  # (hidden,)
    w1: np.ndarray  # (hidden, outputs)
    b1: np.ndarray  # (outputs,)

    @property
    def inputs(self) -> int:
        return self.w0.shape[0]

    @property
    def hidden(self) -> int:
        return self.w0.shape[1]

    @property
    def outputs(self) -> int:
        return self.w1.shape[1]

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w0.ravel(), self.b0, self.w1.ravel(), self.b1])

    @staticmethod
    def unflat(v: np.ndarray, inputs: int, hidden: int, outputs: int) -> "Mlp":
        v = np.asarray(v, dtype=np.float64)
        a = inputs * hidden
        b = a + hidden
        c = b + hidden * outputs
        return Mlp(v[:a].reshape(inputs, hidden).copy(), v[a:b].copy(),
                   v[b:c].reshape(hidden, outputs).copy(), v[c:c + outputs].copy())

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w0 + self.b0, 0.0) @ self.w1 + self.b1

    def rows(self) -> list[tuple]:
        out = []
        for layer, (w, b) in enumerate(((self.w0, self.b0), (self.w1, self.b1))):
            for i in range(w.shape[0]):
                for j in range(w.shape[1]):
                    out.append((layer, "weight", i, j, float(w[i, j])))
            for j in range(b.shape[0]):
                out.append((layer, "bias", 0, j, float(b[j])))
        return out

    def to_table(self, spark: SparkSession, model_id: str | None = None) -> DataFrame:
        schema = "layer int, kind string, i int, j int, value double"
        df = spark.createDataFrame(self.rows(), schema)
        if model_id is not None:
            df = df.select(F.lit(model_id).alias("model_id"), *df.columns)
        return df


def glorot_init(inputs: int, hidden: int, outputs: int, seed: int) -> Mlp:
    """Seeded Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    l0 = np.sqrt(6.0 / (inputs + hidden))
    l1 = np.sqrt(6.0 / (hidden + outputs))
    return Mlp(rng.uniform(-l0, l0, (inputs, hidden)), np.zeros(hidden),
               rng.uniform(-l1, l1, (hidden, outputs)), np.zeros(outputs))


def load_model(params: DataFrame, model_id: str | None = None) -> Mlp:
    """Read one model's parameters (bounded by network size) into NumPy arrays."""
    if model_id is not None:
        params = params.where(F.col("model_id") == model_id)
    rows = params.select("layer", "kind", "i", "j", "value").collect()
    if not rows:
        raise ValueError(f"no parameters for model {model_id!r}")
    dims = {}
    for r in rows:
        key = (r["layer"], r["kind"])
        mi, mj = dims.get(key, (0, 0))
        dims[key] = (max(mi, r["i"] + 1), max(mj, r["j"] + 1))
    inputs, hidden = dims[(0, "weight")]
    _, outputs = dims[(1, "weight")]
    m = Mlp(np.zeros((inputs, hidden)), np.zeros(hidden), np.zeros((hidden, outputs)), np.zeros(outputs))
    target = {(0, "weight"): m.w0, (1, "weight"): m.w1}
    for r in rows:
        if r["kind"] == "weight":
            target[(r["layer"], "weight")][r["i"], r["j"]] = r["value"]
        elif r["layer"] == 0:
            m.b0[r["j"]] = r["value"]
        else:
            m.b1[r["j"]] = r["value"]
    return m


def _dot(terms: list[Column]) -> Column:
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return acc


def score(df: DataFrame, model: Mlp, features: str = "features", out: str = "prediction") -> DataFrame:
    """Add ``out`` = the network's outputs for array column ``features`` (double precision).

    Each Arrow batch takes one matrix product. Rows whose width is not the
    network's get null.
    """
    return df.withColumn(out, forward_udf(model.w0, model.b0, model.w1, model.b1)(F.col(features)))


def squared_error(label: str = "label", prediction: str = "prediction", width: int | None = None) -> Column:
    """Mean over outputs of (label - prediction)^2 for one sample.

    With a known ``width`` (rows already checked to have it) the sum is written
    out term by term, which code generation compiles; otherwise higher-order
    array functions handle any width.
    """
    if width:
        lab, pred = F.col(label), F.col(prediction)
        terms = [(lab[k] - pred[k]) * (lab[k] - pred[k]) for k in range(width)]
        return _dot(terms) / F.lit(float(width))
    diffs = F.zip_with(F.col(label), F.col(prediction), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v) / F.size(F.col(prediction))


def mean_squared_error(scored: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(by..., n, mse): the mean over rows of the per-sample mean squared error."""
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(squared_error(label, prediction)).alias("mse")))
