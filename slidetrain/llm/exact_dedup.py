"""Exact de-duplication of whole texts, safe for groups of copies of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.session import read_table

SALTS = 16


def content_of(text: Column) -> Column:
    """The text as it is compared: each run of ASCII white space is one space, null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document with the copy that stays of its group of equal texts.

    Texts are equal when they agree after each run of ASCII white space becomes
    one space; null counts as empty. Copies are merged within each task, then by
    (digest, text, salt), then over the salts. Grouping by the text itself
    compares full contents each time, so two texts with one digest stay apart.
    The groups' ids go back to the documents without their texts.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256. Rows that repeat a doc_id are copies like any others, and each
    is returned. An empty table gives no rows; columns other than doc_id and
    text are not read.
    """
    rows = docs.select("doc_id", content_of(F.col("text")).alias("content")).withColumns({
        "digest": F.unhex(F.sha2("content", 256)), "check": F.xxhash64("content")})
    salted = (rows.groupBy("digest", "check", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")))
    winners = (salted.groupBy("digest", "check", "content")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
               .select("digest", "check", "keep_id", "group_size"))
    return (rows.select("doc_id", "digest", "check").join(winners, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def row_key(docs: DataFrame) -> Column:
    """A key that rows share only if doc_id and content agree; null ids equal each other and come last."""
    return F.struct(docs["doc_id"].isNull().alias("none"), docs["doc_id"].alias("id"), F.sha2(content_of(docs["text"]), 256).alias("digest"))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each of the row keys in ``keys`` (_key)."""
    return docs.withColumn("_key", row_key(docs)).join(keys, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts: that of the smallest doc_id, or one without doc_id if none has any."""
    kept = exact_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return keep_rows(docs, kept.select(F.struct(
        F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).alias("_key")))


def documents_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENTS_EXACT_DEDUP_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content)
"""
