"""Vectors for tokens that have none, made from the tokens around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.operators.embed import embed_tokens
from slidetrain.operators.nearest import finite_vectors
from slidetrain.operators.ordinal import ranks
from slidetrain.operators.windows import sliding_windows
from slidetrain.session import materialize, read_table, run_dir
from slidetrain.sources.embeddings import embedding_lookup
from slidetrain.sources.tokens import parse_token_lines


def fill_missing_vectors(tokens: DataFrame, lookup: DataFrame, reach: int = 4, embedding_dim: int = 4) -> DataFrame:
    """(token_id, occurrences, neighbours, embedding) for every id of ``tokens`` (pos, token_id) that ``lookup`` lacks.

    The embedding is the mean vector of all tokens up to ``reach`` places before or
    behind any occurrence of the id. Unknown tokens and those whose vector isn't
    ``embedding_dim`` finite values are no neighbours; ids without any get no row.
    """
    embedded = embed_tokens(tokens.select("pos", "token_id"), lookup, embedding_dim)
    usable = (F.col("unknown") == 0) & finite_vectors("vector", embedding_dim)
    token = embedded.select(F.col("pos") + reach, F.struct("token_id", "unknown", F.when(usable, F.col("vector")).alias("vector")))
    # Empty places before the first and behind the last token, so that every token is the middle of a window.
    count, spark = tokens.count(), tokens.sparkSession
    blanks = spark.range(2 * reach).select(F.when(F.col("id") < reach, F.col("id")).otherwise(F.col("id") + count), F.struct(
        F.lit(None).cast("int"), F.lit(0), F.lit(None).cast("array<double>")))
    around = sliding_windows(token.union(blanks).toDF("pos", "_t"), 2 * reach, value_col="_t")
    middle = F.col("context")[reach]
    vectors = F.filter(F.concat("context.vector", F.array("target.vector")), lambda v: v.isNotNull())  # an unknown middle has none
    found = around.where(middle["unknown"] == 1).select(middle["token_id"].alias("token_id"), vectors.alias("near"))

    def total(place: int):
        return F.sum(F.aggregate("near", F.lit(0.0), lambda so_far, vector: so_far + vector[place]))

    return found.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.size("near")).alias("neighbours"), F.array(*map(total, range(embedding_dim))).alias("_sums")).where(
        "neighbours > 0").select("token_id", "occurrences", "neighbours", F.transform("_sums", lambda s: s / F.col("neighbours")).alias("embedding"))


def write_embedding_lines(vectors: DataFrame, path: str, file: str = "filled") -> None:
    """Write (token_id, embedding) as a line table that sample preparation reads."""
    line = F.concat(F.col("token_id").cast("string"), F.lit("\t["), F.array_join(F.col("embedding").cast("array<string>"), ", "), F.lit("]"))
    (ranks(vectors.select("token_id", "embedding"), ["token_id"], "line_no").select(F.lit(file).alias("file"), "line_no", line.alias("line"))
     .write.mode("overwrite").parquet(path))


def run_fill_missing_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors for all unknown tokens of the corpus, also written as embedding lines."""
    filled = materialize(fill_missing_vectors(parse_token_lines(read_table(spark, tables_dir, "token_lines")),
                                              embedding_lookup(read_table(spark, tables_dir, "embedding_lines"))))
    write_embedding_lines(filled, run_dir(spark, "filled-vectors"))
    return filled
