"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Beside a weight for each feature, the machine learns a short vector for it; two
features that occur together add the product of their vectors. The sum over all
pairs is half the square of the summed vectors less the sum of their squares, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.session import read_table, ship_package

WORD_SLOTS = 4096
META_SLOTS = 64
MOST_LABELS = 4000
RANK = 8
GOOD = 0.7
MARKS = re.compile(r"[^\w\s]+")
# Byte classes for shares of a text: capitals, small letters, digits, white space, punctuation, all others.
CLASSES = np.array([0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\x0b\x0c"
                    else 4 if 33 <= b < 127 else 5 for b in range(256)])
STATS = 14


def _structure(text: str, words: Counter, marks: int) -> list[float]:
    """How a text is built: lengths, repetition, kinds of characters, and its most repetitive line."""
    lines = Counter(text.split("\n"))
    del lines[""]
    total, n_lines = max(1, words.total()), max(1, lines.total())
    kinds = np.bincount(CLASSES[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)], minlength=6)
    distinct = [len(set(some)) / len(some) for some in map(str.split, lines) if some]
    return [*(kinds / max(1, kinds.sum())), np.log1p(total), np.log1p(n_lines), len(words) / total,
            max(words.values(), default=0) / total, len(lines) / n_lines, marks / total, min(distinct, default=1.0),
            sum(n for line, n in lines.items() if line.isupper()) / n_lines]


def features(text: str | None, metadata: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(slots, values) of a whole text and its metadata; null counts as empty."""
    text = text or ""
    words, marks = Counter(text.split()), Counter(MARKS.findall(text))
    structure = _structure(text, words, marks.total())
    words.update(marks)
    slots = np.fromiter((crc32(word.encode("utf-8", "replace")) for word in words), dtype=np.int64, count=len(words)) % WORD_SLOTS
    weights = np.sqrt(np.bincount(slots, weights=np.fromiter(words.values(), dtype=np.float64, count=len(words)), minlength=WORD_SLOTS))
    used = np.flatnonzero(weights)
    meta = np.array(sorted({WORD_SLOTS + STATS + crc32(m.encode()) % META_SLOTS for m in metadata}), dtype=np.int64)
    return (np.concatenate([used, WORD_SLOTS + np.arange(STATS), meta]),
            np.concatenate([weights[used] / np.sqrt(max(1, words.total())), structure, np.ones(len(meta))]))


def _metadata(docs: DataFrame, columns: tuple[str, ...]) -> Column:
    """Metadata as texts: numbers by their power of two, others as they are; nulls are left out."""
    kinds = dict(docs.dtypes)
    found = [F.concat(F.lit(f"{c}="), F.floor(F.log2(F.greatest(F.abs(F.col(c)), F.lit(1)))).cast("string")
                      if kinds[c] in ("int", "bigint", "double", "float") else F.col(c).cast("string")) for c in columns]
    return F.array_compact(F.array(*found).cast("array<string>"))


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = RANK, steps: int = 100, rate: float = 0.05, decay: float = 1e-4,
                seed: int = 3) -> dict:
    """Fit bias, weights and vectors to labels 0 and 1 by logistic loss (Adam over the whole sample)."""
    rng = np.random.default_rng(seed)
    parts = [np.full(1, np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], rank))]
    parts = [p.astype(np.float32) for p in parts]
    squares = x * x
    means, spreads = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        bias, weights, vectors = parts
        both = x @ np.column_stack([vectors, weights])
        sums = both[:, :-1]
        raw = bias + both[:, -1] + 0.5 * ((sums ** 2).sum(axis=1) - squares @ (vectors ** 2).sum(axis=1))
        pull = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / max(1, len(y))).astype(np.float32)
        slopes = (np.column_stack([pull[:, None] * sums, pull]).T @ x).T
        grads = [pull.sum(keepdims=True), slopes[:, -1] + decay * weights,
                 slopes[:, :-1] - vectors * (pull @ squares)[:, None] + decay * vectors]
        for part, grad, mean, spread in zip(parts, grads, means, spreads, strict=True):
            mean += 0.1 * (grad - mean)
            spread += 0.01 * (grad ** 2 - spread)
            part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return {"bias": parts[0][0], "weights": parts[1], "vectors": parts[2]}


def score_text(text: str | None, metadata: list[str], model: dict) -> float:
    """Probability that a text is good."""
    slots, values = features(text, metadata)
    values = np.where(slots >= WORD_SLOTS, (values - model["center"][slots]) * model["scale"][slots], values).clip(-5, 5)
    sums = values @ model["vectors"][slots]
    pairs = 0.5 * (sums @ sums - values ** 2 @ (model["vectors"][slots] ** 2).sum(axis=1))
    return float(1 / (1 + np.exp(-np.clip(model["bias"] + values @ model["weights"][slots] + pairs, -30, 30))))


def standardized(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(matrix, center, scale): statistics are centred and scaled by the sample, words and metadata taken as they are."""
    x = np.zeros((len(rows), WORD_SLOTS + STATS + META_SLOTS), dtype=np.float32)
    for row, (slots, values) in zip(x, rows, strict=True):
        row[slots] = values
    center, scale = np.zeros(x.shape[1], np.float32), np.ones(x.shape[1], np.float32)
    stats = slice(WORD_SLOTS, WORD_SLOTS + STATS)
    if len(x):
        center[stats], scale[stats] = x[:, stats].mean(axis=0), 1 / np.maximum(x[:, stats].std(axis=0), 1e-3)
    return np.clip((x - center) * scale, -5, 5), center, scale


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), most_labels: int = MOST_LABELS) -> dict:
    """Fit the machine on at most ``most_labels`` of the ``labels`` (doc_id, good: 0 or 1), chosen by a hash of doc_id.

    ``metadata`` names columns of ``docs`` that may tell something about quality.
    Labels that are null or have no document are not used; of several labels of a
    doc_id the largest counts. Without labels of both kinds every text scores their
    smoothed share.
    """
    ship_package(docs.sparkSession)
    # At most most_labels rows: only their texts are read on.
    chosen = (labels.where("good IS NOT NULL").groupBy("doc_id").agg(F.max("good").alias("_good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))

    @F.pandas_udf("slots array<long>, vals array<double>")
    def rows(texts: pd.Series, meta: pd.Series) -> pd.DataFrame:
        found = [features(t, [] if m is None else list(m)) for t, m in zip(texts, meta, strict=True)]
        return pd.DataFrame({"slots": [s for s, _ in found], "vals": [v for _, v in found]})

    sample = (docs.withColumn("_meta", _metadata(docs, metadata)).select("doc_id", "text", "_meta").join(F.broadcast(chosen), "doc_id")
              .select("_good", rows("text", "_meta").alias("x")).select("_good", "x.*").toPandas())
    x, center, scale = standardized(list(zip(sample["slots"], sample["vals"], strict=True)))
    return fit_machine(x, sample["_good"].to_numpy(dtype=np.float32)) | {"center": center, "scale": scale}


def quality_scores(docs: DataFrame, model: dict, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``quality``, the probability (0 to 1) that the whole text is good; null and empty texts get one too."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series, meta: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, [] if m is None else list(m), model) for t, m in zip(texts, meta, strict=True)], dtype="float64")

    return docs.withColumn("quality", score("text", _metadata(docs, metadata)))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them, chosen by doc_id, is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    model = fit_quality(docs, labels, ("n_chars",))
    return quality_scores(docs, model, ("n_chars",)).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        F.when(F.col("quality") >= GOOD, 1).otherwise(0).alias("predicted"))
