"""Tokenizer output: ``word TAB token_id TAB count`` lines.

A line is valid when, after trailing empty fields are dropped, it has exactly
three TAB fields and the trimmed second field is a signed 32-bit decimal
integer. Only the id is used for samples; word and count feed the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetrain.functions.text import field, parse_int32, parse_uint64, split_fields, strip_trailing
from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, dense_positions
from slidetrain.sources.lines import unique_lines

TOKEN_REASONS = ("ok", "field_count", "bad_id")
# A valid line, but for the range of its id, which is the group.
VALID_LINE = r"\A[^\t]*+\t[\x00-\x20&&[^\t]]*+([+-]?[0-9]++)[\x00-\x20&&[^\t]]*+\t[^\t]++\t*+\z"


def classify_token_lines(lines: DataFrame) -> DataFrame:
    """Add token_id (null when malformed), reason ('ok', 'field_count', 'bad_id') and valid."""
    # A filter on the result repeats these expressions for every row, so they find the id without splitting the line.
    text = strip_trailing("line", "\t")
    first_two = F.substring_index(text, "\t", 2)
    token_id = parse_int32(F.substring_index(first_two, "\t", -1))
    reason = (F.when((first_two == text) | (F.substring_index(text, "\t", 3) != text), F.lit("field_count"))
              .when(token_id.isNull(), F.lit("bad_id"))
              .otherwise(F.lit("ok")))
    return (lines.withColumn("_f", split_fields("line", "\t"))
            .withColumn("reason", reason)
            .withColumn("token_id", F.when(F.col("reason") == "ok", token_id))
            .withColumn("valid", F.col("reason") == "ok")
            .withColumn("word", F.when(F.col("valid"), field(F.col("_f"), 1)))
            .withColumn("declared", F.when(F.col("valid"), parse_uint64(field(F.col("_f"), 3))))
            .drop("_f"))


def valid_token_id(line: str):
    """The id on a valid line, else null: what ``classify_token_lines`` finds, in one pass over the text."""
    return F.regexp_extract(line, VALID_LINE, 1).try_cast("int")


def validate_token_lines(token_lines: DataFrame) -> DataFrame:
    """One row per distinct (file, line_no): line, valid, reason."""
    lines = unique_lines(token_lines)
    return classify_token_lines(lines).select("file", "line_no", "line", "valid", "reason")


def valid_token_lines(token_lines: DataFrame, extra_cols=()) -> DataFrame:
    """Distinct valid token lines with token_id (unnumbered)."""
    lines = unique_lines(token_lines)
    classified = classify_token_lines(lines).where("valid")
    return classified.select("file", "line_no", "token_id", *extra_cols)


def number_tokens(token_lines: DataFrame, extra_cols=(), **options) -> DataFrame:
    """Distinct valid token lines with their position in text order; ``options`` are those of ``dense_positions``.

    Lines are parsed where they are read, so only ids travel, and copies go as the lines are put in order.
    """
    ids = token_lines.select("file", "line_no", valid_token_id("line").alias("token_id"), *extra_cols)
    return dense_positions(ids.where("token_id IS NOT NULL"), ["file"], "line_no", copies=True, **options)


def parse_token_lines(token_lines: DataFrame, extra_cols=(),
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The ordered token sequence: (pos, file, line_no, token_id), pos dense over valid lines."""
    numbered = number_tokens(token_lines, extra_cols, block_rows=block_rows)
    return numbered.select("pos", "file", "line_no", "token_id", *extra_cols)


def require_no_malformed(classified: DataFrame, what: str) -> None:
    """Fail the job when any line is malformed (strict preparation)."""
    bad = classified.where(~F.col("valid")).select("file", "line_no", "reason").limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"malformed {what} line {row['file']}:{row['line_no']} ({row['reason']})")
