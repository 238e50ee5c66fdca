"""Line tables: raw text inputs stored one row per line (file, line_no, line, ...).

Deliveries may repeat lines; a (file, line_no) pair is one line however many
times it arrived. ``distinct_lines`` collapses repeats with an aggregate that
Spark combines map-side, so a line delivered a huge number of times never
lands in one task as that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ("file", "line_no")


def read_line_table(spark: SparkSession, path: str, input_format: str = "parquet",
                    recursive: bool = True) -> DataFrame:
    """Read a line table; a missing path fails here, before any output is touched.

    ``input_format="parquet"`` reads a table of (file, line_no, line, ...) rows;
    ``"text"`` reads raw text files and numbers their lines (``read_text_lines``).
    """
    if input_format == "parquet":
        return spark.read.parquet(path)
    if input_format == "text":
        return read_text_lines(spark, path, recursive=recursive)
    raise ValueError(f"unknown input format {input_format!r}")


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Raw text files as (file, line_no, line), line_no zero-based within each file.

    Spark reads large files in several splits and keeps no line numbers, so
    lines are numbered in two steps: each split's lines are counted (the split
    is named by file and byte offset), the running sum over a file's splits in
    offset order gives every split its first line number, and inside a split
    lines keep the order in which the reader produced them. Splits are bounded
    by ``spark.sql.files.maxPartitionBytes``, so no step holds more than one
    split; the numbered lines are checkpointed so both passes see the same read.
    """
    from pyspark.sql import Window

    from slidetrain.session import materialize
    raw = (spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_seq")))
    ranked = materialize(raw.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("file", "_start").orderBy("_seq"))))
    splits = ranked.groupBy("file", "_start").agg(F.max("_rn").cast("bigint").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, ["file", "_start"])
            .select("file", (F.col("_off") + F.col("_rn") - 1).cast("bigint").alias("line_no"), "line"))


def distinct_lines(df: DataFrame, key_cols: Sequence[str] = LINE_KEY,
                   latest_col: str | None = "landed_at", copies_col: str | None = None) -> DataFrame:
    """One row per key; when copies differ the one with the latest ``latest_col`` wins.

    Ties on ``latest_col`` are broken by the remaining columns, so the result is
    deterministic. With ``copies_col`` the number of input rows per key is added.
    """
    keys = list(key_cols)
    others = [c for c in df.columns if c not in keys]
    if latest_col and latest_col in others:
        ordered = [latest_col] + [c for c in others if c != latest_col]
    else:
        ordered = others
    aggs = []
    if ordered:
        aggs.append(F.max(F.struct(*ordered)).alias("_row"))
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    if not aggs:
        return df.select(*keys).distinct()
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in others]
    if copies_col:
        cols.append(F.col(copies_col))
    return grouped.select(*cols)


def unique_lines(df: DataFrame, cols: Sequence[str] = ("file", "line_no", "line")) -> DataFrame:
    """Drop repeated deliveries of the same line.

    Copies of a (file, line_no) carry the same content, so a key-only
    ``distinct`` suffices; it runs as a hash aggregate with map-side combining.
    """
    return df.select(*cols).distinct()


def number_lines(lines: DataFrame, pos_col: str = "pos", block_rows: int | None = None) -> DataFrame:
    """Dense text-order position of every distinct (file, line_no), blank lines included."""
    from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, dense_positions
    distinct = lines.select("file", "line_no").distinct()
    return dense_positions(distinct, ["file"], "line_no", pos_col=pos_col,
                           block_rows=block_rows or DEFAULT_BLOCK_ROWS)
