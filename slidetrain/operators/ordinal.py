"""Dense zero-based positions in a total order, counted in many tasks.

A DataFrame has no row order, yet windows, batches and the ordered split all
depend on text order. ``dense_positions`` numbers rows by a lexicographic key
(for example file, then line number) in two passes:

1. rows are grouped into bounded blocks (key prefix, ``seq div block_rows``)
   and ranked inside them, so no task holds more than a block, however skewed
   a single file or key is;
2. running sums over the sizes of the blocks give each block its first position.
   They are taken in two levels, within and over range partitions, so a block for
   every row, as with many one-line files, spreads as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.session import materialize

DEFAULT_BLOCK_ROWS = 1 << 16


def block_of(seq_col: str, block_rows: int):
    return F.floor(F.col(seq_col) / F.lit(block_rows)).cast("bigint")


def dense_positions(df: DataFrame, key_cols: Sequence[str], seq_col: str,
                    pos_col: str = "pos", restart_cols: Sequence[str] = (),
                    block_rows: int = DEFAULT_BLOCK_ROWS, stored: bool = False, copies: bool = False) -> DataFrame:
    """Add ``pos_col``: the number of rows before each row in (key_cols, seq_col) order.

    Rows must be unique in (key_cols, seq_col) and seq_col must be integral. Say
    ``copies`` if rows may be there several times: one of each is kept and numbered. They
    meet in the shuffle that the numbering needs anyway, sorted, so none is held in a hash table.
    With ``restart_cols`` (a prefix of ``key_cols``) numbering restarts at 0
    for every distinct value of those columns.

    The ranked rows are needed twice (block sizes and the final join), so they are
    checkpointed once to the shared checkpoint folder; what made them runs a single
    time and the checkpoint keeps the block partitioning, so the join shuffles only
    the small offsets table. Say ``stored`` if ``df`` is read from storage with little
    work: it is then read again instead, and no second copy of wide rows is written.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    keys, restart = list(key_cols), list(restart_cols)
    if restart != keys[:len(restart)]:
        raise ValueError("restart_cols must be a prefix of key_cols")
    blocks = df.withColumn("_blk", block_of(seq_col, block_rows))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(seq_col)
    if copies:
        ranked = blocks.withColumn("_rn", F.dense_rank().over(in_block)).withColumn("_before", F.lag(seq_col).over(in_block))
        ranked = ranked.where(~F.col("_before").eqNullSafe(F.col(seq_col))).drop("_before")
    else:
        ranked = blocks.withColumn("_rn", F.row_number().over(in_block))
    if stored and not copies:
        sizes = blocks.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    else:
        ranked = materialize(ranked)
        # Block sizes come from the ranked rows themselves, reusing their partitioning.
        sizes = ranked.groupBy(*keys, "_blk").agg(F.max("_rn").cast("bigint").alias("_cnt"))
    if restart:
        before = Window.partitionBy(*restart).orderBy(*keys, "_blk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    else:
        offsets = running_sums(sizes, [*keys, "_blk"], "_cnt", "_off")
    return (ranked.join(offsets.drop("_cnt"), [*keys, "_blk"])
            .withColumn(pos_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_blk", "_rn", "_off"))


def running_sums(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of the integers ``value_col`` over all rows before each row in the order of ``order_cols``."""
    rows = materialize(df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()))
    totals = dict(map(tuple, rows.groupBy("_part").agg(F.sum(value_col)).collect()))  # one number per partition
    before = [0, *accumulate(totals.get(part, 0) for part in range(max(totals, default=0)))]
    first = F.element_at(F.lit(before).cast("array<bigint>"), F.col("_part") + 1)
    earlier = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out_col, first + F.coalesce(F.sum(value_col).over(earlier), F.lit(0))).drop("_part")


def ranks(df: DataFrame, order_cols: Sequence[str], pos_col: str) -> DataFrame:
    """Add ``pos_col``: each row's place from 0 in the order of ``order_cols``, which may be of any type but must be unique."""
    return running_sums(df.withColumn("_one", F.lit(1)), order_cols, "_one", pos_col).drop("_one")
