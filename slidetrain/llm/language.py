"""Language identification with error-correcting output codes over character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.session import read_table, ship_package

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400
CLOSE_CALL = 0.6


def ngram_profile(text: str, chunk: int = 1 << 20) -> np.ndarray:
    """Square roots of the shares of hashed one- to three-character runs in the whole text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for start in range(0, len(text), chunk):
        code = np.frombuffer(text[start:start + chunk + 2].lower().encode("utf-32-le", "replace"), dtype="<u4")
        mixed = np.zeros(len(code), dtype=np.uint32)
        for n in range(min(3, len(code))):
            mixed = (mixed[:len(code) - n] + code[n:]) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from the others."""
    if languages <= 5:
        splits = range(1, 2 ** max(1, languages - 1))
        return np.array([[1 if row and s >> (row - 1) & 1 else -1 for s in splits] for row in range(languages)])
    rng = np.random.default_rng(seed)
    drawn = [rng.choice([-1, 1], size=(languages, 10 * int(np.ceil(np.log2(languages))))) for _ in range(50)]
    return max(drawn, key=lambda c: -(c @ c.T - np.eye(languages) * 1e9).max())


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, rounds: int = 400) -> dict:
    """Fit one binary classifier per bit of the codewords on at most ``per_language`` texts of each language.

    The sample is drawn by a hash of doc_id, so reruns agree, and texts are read only
    once it is known; of rows that share doc_id and lang one is used. Rows whose text
    or lang is null are not used. Without any labelled row the model knows no language.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_profile(text).tobytes() for text in texts])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    # At most per_language ids of each language.
    chosen = F.broadcast(labelled.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order))
                         .where(F.col("_rank") <= per_language).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct())
    sample = (labelled.select("doc_id", "lang", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang")))
              .select("doc_id", "lang", profile("text").alias("profile")).groupBy("doc_id", "lang").agg(F.min("profile").alias("profile"))
              .orderBy("lang", F.xxhash64("doc_id"), "doc_id").toPandas())
    names = sorted(sample["lang"].unique())
    if not names:
        return {"names": [], "codes": np.zeros((0, 0)), "weights": np.zeros((FEATURES, 0)), "bias": np.zeros(0)}
    codes = codewords(len(names))
    x = np.stack([np.frombuffer(p, dtype=np.float32) for p in sample["profile"]])
    sides = codes[np.searchsorted(names, sample["lang"])].astype(np.float32)
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    for _ in range(rounds):
        pull = sides / (1 + np.exp(np.clip(sides * (x @ weights + bias), -50, 50))) / len(x)
        weights += 20 * (x.T @ pull - 1e-5 * weights)
        bias += pull.sum(axis=0)
    return {"names": names, "codes": codes, "weights": weights, "bias": bias}


def decode_language(text: str | None, model: dict) -> tuple[str, float, bool]:
    """(language, score, ambiguous): the codeword with the least logistic loss, summed over its bits."""
    if not model["names"] or not text or not any(map(str.isalpha, text)):
        return "und", 0.0, True
    margins = ngram_profile(text) @ model["weights"] + model["bias"]
    losses = np.logaddexp(0, -model["codes"] * margins).sum(axis=1)
    shares = np.exp(losses.min() - losses)
    best = int(losses.argmin())
    score = float(1 / shares.sum())
    return model["names"][best], score, score < CLOSE_CALL


def predict_language(text: Column, model: dict) -> Column:
    """Struct (lang, score, ambiguous) of a text; ``und`` if it is null or has no letter."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decode_language(t, model) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(text)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are written in some language.

    A document without lang gets the predicted one, unless that is ambiguous.
    If no document has a lang, none can be learned: all texts with a letter stay.
    """
    model = fit_languages(docs)
    if not model["names"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = docs.where(predict_language(F.col("text"), model)["lang"] != "und")
    found = predict_language(F.when(F.col("lang").isNull(), F.col("text")), model)
    return known.withColumn("_found", found).withColumn(
        "lang", F.coalesce("lang", F.when(~F.col("_found.ambiguous"), F.col("_found.lang")))).drop("_found")


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by doc_id, is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")
