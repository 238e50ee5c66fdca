"""Embedding table: ``token_id TAB [v, v, ...]`` lines.

A line is valid when, after trailing empty fields are dropped, it has exactly
two TAB fields, the trimmed first is a signed 32-bit integer, and the trimmed
second, with one optional leading '[' and trailing ']' removed and trailing
empty pieces dropped, splits on ',' into one or more trimmed numbers (decimal
with optional exponent, NaN or Infinity). Widths are not checked here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetrain.functions.text import (FLOAT_PIECE, field, parse_float_piece, parse_int32,
                                       split_fields, strip_trailing, trim_ctl)
from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, dense_positions
from slidetrain.sources.lines import unique_lines


def classify_embedding_lines(lines: DataFrame) -> DataFrame:
    """Add token_id, embedding, width (null unless valid), reason and valid."""
    with_f = lines.withColumn("_f", split_fields("line", "\t"))
    token_id = parse_int32(field(F.col("_f"), 1))
    body = trim_ctl(field(F.col("_f"), 2))
    body = F.regexp_replace(F.regexp_replace(body, r"\A\[", ""), r"\]\z", "")
    pieces = F.transform(F.split(strip_trailing(body, ","), ",", -1), lambda p: trim_ctl(p))
    with_p = with_f.withColumn("_p", F.when(F.size("_f") == 2, pieces))
    values_ok = F.forall(F.col("_p"), lambda p: p.rlike(FLOAT_PIECE))
    reason = (F.when(F.size("_f") != 2, F.lit("field_count"))
              .when(token_id.isNull(), F.lit("bad_id"))
              .when(~values_ok, F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    ok = F.col("reason") == "ok"
    return (with_p
            .withColumn("reason", reason)
            .withColumn("valid", ok)
            .withColumn("token_id", F.when(ok, token_id))
            .withColumn("embedding", F.when(ok, F.transform(F.col("_p"), parse_float_piece)))
            .withColumn("width", F.size("embedding").cast("int"))
            .withColumn("width", F.when(ok, F.col("width")))
            .drop("_f", "_p"))


def validate_embedding_lines(embedding_lines: DataFrame) -> DataFrame:
    """One row per distinct (file, line_no): valid, reason, width."""
    lines = unique_lines(embedding_lines)
    return classify_embedding_lines(lines).select("file", "line_no", "line", "valid", "reason", "width")


def parse_embedding_lines(embedding_lines: DataFrame,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Valid embedding lines in text order: (pos, file, line_no, token_id, embedding)."""
    lines = unique_lines(embedding_lines)
    valid = classify_embedding_lines(lines).where("valid").select(
        "file", "line_no", "token_id", "embedding")
    numbered = dense_positions(valid, ["file"], "line_no", block_rows=block_rows)
    return numbered.select("pos", "file", "line_no", "token_id", "embedding")


def latest_embeddings(parsed: DataFrame) -> DataFrame:
    """One vector per token id: the last valid line in text order wins.

    ``parsed`` needs token_id, embedding and an order (file, line_no). The
    aggregate keeps the max (file, line_no) struct per id, which Spark combines
    map-side, so a hot id costs one buffer per task, not one row per line.
    """
    return (parsed.groupBy("token_id")
            .agg(F.max(F.struct("file", "line_no", "embedding")).alias("_last"),
                 F.count(F.lit(1)).alias("lines"))
            .select("token_id", F.col("_last.embedding").alias("embedding"), "lines"))


def embedding_lookup(embedding_lines: DataFrame) -> DataFrame:
    """The id-to-vector lookup that sample preparation joins against."""
    lines = unique_lines(embedding_lines)
    valid = classify_embedding_lines(lines).where("valid").select(
        "file", "line_no", "token_id", "embedding")
    return latest_embeddings(valid)
