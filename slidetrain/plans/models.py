"""Scoring and evaluating saved regressors; saving and reloading parameter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.operators.batches import assign_batches
from slidetrain.operators.mlp import load_model, mean_squared_error, score, squared_error
from slidetrain.plans.csv_reports import split_train_validation
from slidetrain.session import read_table, run_dir
from slidetrain.sources.csv_rows import csv_to_samples

CSV_MODELS = ("csv-16-8-1", "csv-16-32-1")
WINDOW_MODEL = "win-16-8-4"


def width_filter(samples: DataFrame, features: int, label: int | None = None) -> DataFrame:
    cond = F.size("features") == features
    if label is not None:
        cond = cond & (F.size("label") == label)
    return samples.where(cond)


def predict_with_model(samples: DataFrame, params: DataFrame, model_id: str) -> DataFrame:
    model = load_model(params, model_id)
    return score(width_filter(samples, model.inputs), model).select("pos", "label", "prediction")


def model_mse(samples: DataFrame, params: DataFrame, model_ids=CSV_MODELS) -> DataFrame:
    """Per model: rows scored and mean squared error over the rows with the model's width."""
    from functools import reduce
    parts = []
    for mid in model_ids:
        model = load_model(params, mid)
        scored = score(width_filter(samples, model.inputs), model)
        parts.append(mean_squared_error(scored).select(F.lit(mid).alias("model_id"), "n", "mse"))
    return reduce(DataFrame.unionByName, parts)


def mse_by_split(samples: DataFrame, params: DataFrame, model_ids=CSV_MODELS) -> DataFrame:
    """Per model and split: the split is decided over all rows, then the width filter applies."""
    from functools import reduce
    split = split_train_validation(samples)
    parts = []
    for mid in model_ids:
        model = load_model(params, mid)
        scored = score(width_filter(split, model.inputs), model)
        parts.append(mean_squared_error(scored, by=["split"])
                     .select(F.lit(mid).alias("model_id"), "split", "n", "mse"))
    return reduce(DataFrame.unionByName, parts)


def mse_by_batch(samples: DataFrame, params: DataFrame, model_id: str = WINDOW_MODEL,
                 batch_size: int = 1000) -> DataFrame:
    """Per batch of window samples: n, mse and the worst per-sample error."""
    model = load_model(params, model_id)
    good = width_filter(assign_batches(samples, batch_size), model.inputs, model.outputs)
    scored = score(good, model).withColumn("_se", squared_error(width=model.outputs))
    return scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.avg("_se").alias("mse"),
                                          F.max("_se").alias("max_se"))


def worst_residuals(samples: DataFrame, params: DataFrame, model_id: str = "csv-16-8-1",
                    k: int = 100) -> DataFrame:
    """The k rows with the largest squared error (ties to the smaller pos), ranked 1..k.

    The top-k is a bounded per-partition sort (TakeOrderedAndProject), not a full sort.
    """
    model = load_model(params, model_id)
    scored = score(width_filter(samples, model.inputs), model).select(
        "pos", F.element_at("label", 1).alias("label"), F.element_at("prediction", 1).alias("prediction"))
    scored = scored.withColumn("sq_error", F.pow(F.col("label") - F.col("prediction"), 2))
    top = scored.orderBy(F.col("sq_error").desc(), F.col("pos").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("sq_error").desc(), F.col("pos").asc())).cast("int"))
    return ranked.select("rank", "pos", "label", "prediction", "sq_error")


def predict_next_vectors(samples: DataFrame, params: DataFrame, model_id: str = WINDOW_MODEL) -> DataFrame:
    """Predicted next-token vector per window sample, and its error against the label."""
    model = load_model(params, model_id)
    scored = score(width_filter(samples, model.inputs), model)
    se = F.when(F.size("label") == model.outputs, squared_error(width=model.outputs))
    return scored.select("pos", "prediction", se.alias("se"))


def save_models(params: DataFrame, store: str) -> None:
    """Write every model to the store, one folder per model_id, replacing only those ids.

    Dynamic partition overwrite replaces a re-saved model and keeps the others.
    """
    (params.select("model_id", "layer", "kind", "i", "j", "value").dropDuplicates(["model_id", "layer", "kind", "i", "j"])
     .repartition("model_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_id").parquet(store))


def read_models(spark: SparkSession, store: str) -> DataFrame:
    """All saved models; their ids stay strings, also those that look like numbers."""
    return (spark.read.schema("model_id string, layer int, kind string, i int, j int, value double").parquet(store)
            .select("model_id", "layer", "kind", "i", "j", "value"))


# ---- table-level queries -------------------------------------------------

def _csv(spark, tables_dir):
    return csv_to_samples(read_table(spark, tables_dir, "training_rows"))


def _params(spark, tables_dir):
    return read_table(spark, tables_dir, "model_params")


def _windows(spark, tables_dir):
    from slidetrain.plans.prepare import _embedded
    return _embedded(spark, tables_dir)


def run_predict_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_with_model(_csv(spark, tables_dir), _params(spark, tables_dir), "csv-16-8-1")


def run_model_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_mse(_csv(spark, tables_dir), _params(spark, tables_dir))


def run_mse_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mse_by_split(_csv(spark, tables_dir), _params(spark, tables_dir))


def run_mse_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mse_by_batch(_windows(spark, tables_dir), _params(spark, tables_dir))


def run_worst_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_residuals(_csv(spark, tables_dir), _params(spark, tables_dir))


def run_predict_next_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = predict_next_vectors(_windows(spark, tables_dir), _params(spark, tables_dir))
    out = run_dir(spark, "scored")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = run_dir(spark, "models")
    params = _params(spark, tables_dir)
    save_models(params, store)
    save_models(params, store)
    return read_models(spark, store)


# ---- reference SQL (DuckDB), used by the tests -----------------------------

# Every model read back from the store: one row per parameter, values unchanged.
SAVE_AND_RELOAD_MODEL_SQL = "SELECT DISTINCT model_id, layer, kind, i, j, value FROM model_params"
