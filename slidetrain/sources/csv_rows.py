"""Numeric CSV training rows ``x1,...,xk,y``.

A line is kept when, after trailing empty fields are dropped, every trimmed
field is a plain decimal (sign, digits, optional point, at least one digit
after it or in place of it). Headers, blanks, ``name: value`` lines, empty
fields, exponents and NaN are dropped silently. Kept lines become samples:
all fields but the last are features, the last is a one-value label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetrain.functions.text import PLAIN_DECIMAL, split_fields, trim_ctl
from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, dense_positions
from slidetrain.sources.lines import unique_lines


def numeric_fields(line_col: str = "line"):
    return split_fields(line_col, ",")


def is_numeric_row(line_col: str = "line"):
    """True when every field of the line is a plain decimal number."""
    return F.forall(numeric_fields(line_col), lambda f: trim_ctl(f).rlike(PLAIN_DECIMAL))


def filter_numeric_rows(training_rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Kept lines renumbered 0..n-1 in text order: (pos, file, line_no, line)."""
    lines = unique_lines(training_rows)
    kept = lines.where(is_numeric_row("line"))
    numbered = dense_positions(kept, ["file"], "line_no", block_rows=block_rows)
    return numbered.select("pos", "file", "line_no", "line")


def to_features_label(rows: DataFrame, line_col: str = "line") -> DataFrame:
    """Replace the line by features (all fields but the last) and a one-value label."""
    # try_cast: the optimizer may evaluate this before the numeric filter on other lines.
    values = F.transform(numeric_fields(line_col), lambda f: trim_ctl(f).try_cast("double"))
    with_v = rows.withColumn("_v", values)
    return (with_v
            .withColumn("features", F.slice("_v", 1, F.size("_v") - 1))
            .withColumn("label", F.slice("_v", -1, 1))
            .drop("_v", line_col))


def csv_to_samples(training_rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(pos, features, label) for every kept numeric CSV line."""
    kept = filter_numeric_rows(training_rows, block_rows)
    return to_features_label(kept.select("pos", "line")).select("pos", "features", "label")
