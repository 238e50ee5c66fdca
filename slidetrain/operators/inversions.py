"""Counting pairs of rows that are out of order, in groups of about the square root of all rows.

Every row has a position in each of two orders. Positions are cut into blocks. A row's
partner that is later in the first order and earlier in the second lies either in other
blocks of both orders, which a table of counts per pair of blocks answers, or shares a
block of one order with it, where both are compared.
"""

from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.session import materialize, ship_package


def later_smaller_counts(values: np.ndarray) -> np.ndarray:
    """For each value, how many later ones are smaller; merges sorted halves, from pairs upwards."""
    places = np.arange(len(values))
    counts = np.zeros(len(values), dtype=np.int64)
    size = 1
    while size < len(values):
        order = np.lexsort((places // size % 2, values, places // (2 * size)))
        block, right = places[order] // (2 * size), places[order] // size % 2
        seen = np.cumsum(right) - right
        within = seen - seen[np.searchsorted(block, block, side="left")]
        counts[order[right == 0]] += within[right == 0]
        size *= 2
    return counts


def count_inversions(rows: DataFrame, first: str, second: str, out: str) -> DataFrame:
    """Add ``out``: how many rows come later by ``first`` and earlier by ``second``; both are dense positions from 0."""
    ship_package(rows.sparkSession)
    rows = materialize(rows)
    size = max(1, isqrt(rows.count()))
    blocks = ceil(max(1, rows.count()) / size)
    places = rows.select(F.col(first).alias("a"), F.col(second).alias("b"),
                         F.floor(F.col(first) / size).alias("block_a"), F.floor(F.col(second) / size).alias("block_b"))

    def within_a(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("a")
        return pdf.assign(near=later_smaller_counts(pdf["b"].to_numpy()))

    def within_b(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["block_a", "b"])  # so that rows of the same block of a, counted before, are in order
        return pdf.assign(near=pdf["near"] + later_smaller_counts(pdf["b"].to_numpy()))

    schema = "a long, b long, block_a long, block_b long, near long"
    near = places.groupBy("block_a").applyInPandas(within_a, schema).groupBy("block_b").applyInPandas(within_b, schema)
    cells = places.groupBy("block_a", "block_b").count()
    earlier_b = Window.partitionBy("block_a").orderBy("block_b").rowsBetween(Window.unboundedPreceding, -1)
    later_a = Window.partitionBy("block_b").orderBy(F.desc("block_a")).rowsBetween(Window.unboundedPreceding, -1)
    far = (places.select("block_a").distinct().withColumn("block_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
           .join(cells, ["block_a", "block_b"], "left").withColumn("far", F.sum("count").over(earlier_b))
           .withColumn("far", F.sum("far").over(later_a)).select("block_a", "block_b", "far"))
    counted = near.join(far, ["block_a", "block_b"]).select(
        F.col("a").alias(first), (F.col("near") + F.coalesce("far", F.lit(0))).cast("bigint").alias(out))
    return rows.join(counted, first)
