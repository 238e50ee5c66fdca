"""Exactly-once micro-batch tables for ``foreachBatch`` sinks.

A micro-batch writes its output to ``<table>/batch=<id>`` with dynamic partition
overwrite. When a query restarts from its checkpoint and replays a batch id,
the replay overwrites that batch's own folder, so no row is written twice. A
batch merging against earlier output reads only batches with smaller ids,
which keeps a replay's result identical to the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, replacing what an earlier attempt at it wrote."""
    (df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm_path = spark.sparkContext._gateway.jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only batches with id < ``before``).

    ``schema`` names the columns to read, so a table without any row yet can be read too.
    """
    if not table_exists(spark, table):
        return spark.createDataFrame([], schema + ", batch bigint")
    df = spark.read.schema(schema + ", batch bigint").parquet(table)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
