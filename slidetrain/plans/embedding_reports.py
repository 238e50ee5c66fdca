"""Reports over the embedding table: validity, conflicts, widths, per-dimension statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.functions.binary import pack_doubles
from slidetrain.session import read_table
from slidetrain.sources.embeddings import (classify_embedding_lines, embedding_lookup,
                                           latest_embeddings, parse_embedding_lines,
                                           validate_embedding_lines)
from slidetrain.sources.lines import unique_lines


def all_finite(c):
    return F.forall(c, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def embedding_conflicts(parsed: DataFrame) -> DataFrame:
    """Ids whose valid lines carry two or more bit-different vectors, with the kept one.

    Vectors are compared by their packed IEEE bytes, so -0.0 and 0.0 differ and
    NaN equals NaN, as bit equality requires.
    """
    with_bits = parsed.withColumn("_bits", pack_doubles("embedding"))
    return (with_bits.groupBy("token_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("_bits").alias("distinct_vectors"),
                 F.max(F.struct("file", "line_no", "embedding")).alias("_last"))
            .where(F.col("distinct_vectors") >= 2)
            .select("token_id", "lines", "distinct_vectors", F.col("_last.embedding").alias("kept")))


def embedding_width_check(lookup: DataFrame) -> DataFrame:
    """Kept vectors counted by (width, all values finite), with the smallest id of each group."""
    return (lookup.groupBy(F.size("embedding").cast("int").alias("width"),
                           all_finite(F.col("embedding")).alias("finite"))
            .agg(F.count(F.lit(1)).alias("ids"), F.min("token_id").alias("example_id")))


def embedding_dim_stats(lookup: DataFrame, dim: int = 4) -> DataFrame:
    """Per dimension of the kept, finite, ``dim``-wide vectors: n, mean, sample stddev, min, max."""
    good = lookup.where((F.size("embedding") == dim) & all_finite(F.col("embedding")))
    values = good.select(F.posexplode("embedding").alias("k", "v"))
    stats = (values.groupBy(F.col("k").cast("int").alias("k"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                  F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max")))
    dims = lookup.sparkSession.range(dim).select(F.col("id").cast("int").alias("k"))
    return (dims.join(stats, "k", "left")
            .select("k", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
                    F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max"))


# ---- table-level queries -------------------------------------------------

def run_parse_embedding_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_embedding_lines(read_table(spark, tables_dir, "embedding_lines"))


def run_validate_embedding_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from slidetrain.session import run_dir
    checked = validate_embedding_lines(read_table(spark, tables_dir, "embedding_lines"))
    out = run_dir(spark, "embedding-quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(out)
    return checked.select("file", "line_no", "valid", "reason", "width")


def run_latest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_lookup(read_table(spark, tables_dir, "embedding_lines"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = unique_lines(read_table(spark, tables_dir, "embedding_lines"))
    return classify_embedding_lines(lines).where("valid").select("file", "line_no", "token_id", "embedding")


def run_embedding_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_conflicts(_valid(spark, tables_dir))


def run_embedding_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_width_check(latest_embeddings(_valid(spark, tables_dir)))


def run_embedding_dim_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_dim_stats(latest_embeddings(_valid(spark, tables_dir)))


# ---- reference SQL (DuckDB), used by the tests -----------------------------

# Valid embedding lines: two TAB fields (trailing empty fields dropped), a padded
# 32-bit id, and one or more numeric pieces inside optional brackets.
VALID_EMBEDDINGS_SQL = r"""
WITH e AS (
  SELECT DISTINCT file, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs
  FROM embedding_lines
), p AS (
  SELECT file, line_no,
         CASE WHEN len(fs) = 2 AND regexp_matches(fs[1], '^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$')
              THEN TRY_CAST(regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS token_id,
         list_transform(string_split(regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\[', ''), '\]$', ''), ',+$', ''), ','),
             lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pieces
  FROM e
), v AS (
  SELECT file, line_no, token_id, list_transform(pieces, lambda x: CAST(x AS DOUBLE)) AS embedding
  FROM p
  WHERE token_id IS NOT NULL AND list_bool_and(list_transform(pieces, lambda x: regexp_matches(x,
        '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$')))
)
"""

LATEST_EMBEDDINGS_SQL = VALID_EMBEDDINGS_SQL + """
SELECT token_id, arg_max(embedding, (file, line_no)) AS embedding, count(*) AS lines
FROM v GROUP BY token_id
"""

PARSE_EMBEDDING_LINES_SQL = VALID_EMBEDDINGS_SQL + """
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS pos, file, line_no, token_id, embedding FROM v
"""

VALIDATE_EMBEDDING_LINES_SQL = r"""
WITH e AS (
  SELECT DISTINCT file, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs FROM embedding_lines
), p AS (
  SELECT file, line_no, fs,
    CASE WHEN len(fs) = 2 AND regexp_matches(fs[1], '^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$')
         THEN TRY_CAST(regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS token_id,
    CASE WHEN len(fs) = 2 THEN list_transform(string_split(regexp_replace(regexp_replace(regexp_replace(
         regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\[', ''), '\]$', ''), ',+$', ''), ','),
         lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS pieces
  FROM e
), r AS (
  SELECT file, line_no, pieces,
    CASE WHEN len(fs) <> 2 THEN 'field_count' WHEN token_id IS NULL THEN 'bad_id'
         WHEN NOT list_bool_and(list_transform(pieces, lambda x: regexp_matches(x,
              '^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$'))) THEN 'bad_value'
         ELSE 'ok' END AS reason
  FROM p
)
SELECT file, line_no, reason = 'ok' AS valid, reason,
       CASE WHEN reason = 'ok' THEN CAST(len(pieces) AS INTEGER) END AS width
FROM r
"""

_LATEST = "WITH lk AS (" + LATEST_EMBEDDINGS_SQL + ")"

EMBEDDING_WIDTH_CHECK_SQL = _LATEST + """
SELECT CAST(len(embedding) AS INTEGER) AS width, list_bool_and(list_transform(embedding, lambda x: isfinite(x))) AS finite,
       count(*) AS ids, min(token_id) AS example_id
FROM lk GROUP BY ALL
"""

EMBEDDING_DIM_STATS_SQL = _LATEST + """
, good AS (SELECT * FROM lk WHERE len(embedding) = 4 AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))),
v AS (SELECT unnest(range(4)) AS k, unnest(embedding) AS x FROM good),
dims AS (SELECT unnest(range(4)) AS k)
SELECT CAST(dims.k AS INTEGER) AS k, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min, max(x) AS max
FROM dims LEFT JOIN v USING (k) GROUP BY dims.k
"""
