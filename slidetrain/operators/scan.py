"""Carry the last non-null value forward within ordered groups, in bounded blocks.

``last_before`` answers "what was the most recent marker before this row" (for
example the epoch a logged score belongs to). A window partitioned by the
group alone would put a hot group, say one run holding a third of all lines,
into one task. Instead rows are cut into blocks of ``block_rows`` sequence
numbers; each block finds its own last marker, a small per-block table
carries markers across blocks, and rows then look only inside their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, block_of


def last_before(df: DataFrame, group_cols: Sequence[str], seq_col: str, value_col: str,
                out_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` strictly before each row in seq order."""
    groups = list(group_cols)
    blocked = df.withColumn("_blk", block_of(seq_col, block_rows))
    in_block = (Window.partitionBy(*groups, "_blk").orderBy(seq_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    local = blocked.withColumn("_local", F.last(value_col, ignorenulls=True).over(in_block))
    marked = F.when(F.col(value_col).isNotNull(), F.struct(F.col(seq_col), F.col(value_col).alias("v")))
    per_block = local.groupBy(*groups, "_blk").agg(F.max(marked).alias("_m"))
    earlier = (Window.partitionBy(*groups).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_block.select(*groups, "_blk",
                               F.last(F.col("_m.v"), ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carried, [*groups, "_blk"], "left")
            .withColumn(out_col, F.coalesce("_local", "_carry"))
            .drop("_blk", "_local", "_carry"))
