"""Sliding (context, next token) windows over a dense token sequence.

The sequence is cut into blocks of ``block_rows`` positions. Each token is
copied into its own block and, when it lies within ``w`` positions of the
block start, into the previous block as well, so every window lies wholly
inside the block that owns its start. ``lead`` inside each block then reads
the w following tokens. This costs one shuffle and ``w / block_rows`` extra
rows, and bounds every window partition by ``block_rows + w`` rows, unlike an
unpartitioned window, which would run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS


def _check_window(window_size: int) -> None:
    if window_size < 1:
        raise ValueError("window_size must be at least 1")


def sliding_windows(tokens: DataFrame, window_size: int = 4, pos_col: str = "pos",
                    value_col: str = "token_id", group_cols: Sequence[str] = (),
                    block_rows: int = DEFAULT_BLOCK_ROWS, out_pos: str = "pos") -> DataFrame:
    """(group..., out_pos, context, target) for every full window of the sequence.

    ``tokens`` holds one row per position, positions dense from 0 within each
    group (or globally without groups) and values never null. Window p has
    context values at p .. p+w-1 and target at p+w; sequences of at most w
    tokens give no rows.
    """
    _check_window(window_size)
    w = window_size
    b = max(int(block_rows), w)
    groups = list(group_cols)
    pos = F.col(pos_col)
    first_blk = F.floor(F.greatest(pos - F.lit(w), F.lit(0)) / F.lit(b)).cast("bigint")
    own_blk = F.floor(pos / F.lit(b)).cast("bigint")
    exploded = tokens.select(*groups, pos.alias("_p"), F.col(value_col).alias("_v"),
                             F.explode(F.sequence(first_blk, own_blk)).alias("_blk"))
    win = Window.partitionBy(*groups, "_blk").orderBy("_p")
    leads = [F.lead("_v", k).over(win).alias(f"_l{k}") for k in range(1, w + 1)]
    with_leads = exploded.select(*groups, "_p", "_blk", "_v", *leads)
    kept = with_leads.where((F.floor(F.col("_p") / F.lit(b)) == F.col("_blk"))
                            & F.col(f"_l{w}").isNotNull())
    context = F.array(F.col("_v"), *[F.col(f"_l{k}") for k in range(1, w)])
    return kept.select(*groups, F.col("_p").alias(out_pos), context.alias("context"),
                       F.col(f"_l{w}").alias("target"))
