"""Helpers for comparing rows inside buckets, and for joining the found links to components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetrain.session import materialize

BLOCK_ROWS = 1000


def tiles(rows: DataFrame, bucket: list[str], id_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each bucket into tiles small enough to compare in memory.

    A bucket of n rows is cut into ceil(n / block_rows) blocks, and each pair of
    blocks (and each block with itself) is one tile, so every pair of rows of a
    bucket meets in a tile. Buckets of one row are left out. Adds ``tile`` (its
    hash), ``block`` and ``inner`` (whether the tile holds a single block).
    """
    sizes = (rows.groupBy(*bucket).agg(F.count("*").alias("_n")).where("_n > 1")
             .select(*bucket, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    dealt = (rows.join(sizes, bucket)
             .withColumn("block", F.pmod(F.xxhash64(F.col(id_col), F.lit("block")), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.withColumn("tile", F.xxhash64(*bucket, F.least("block", "_other"), F.greatest("block", "_other")))
            .withColumn("inner", F.col("_blocks") == 1)
            .withColumn("inner", F.col("inner") | (F.col("block") == F.col("_other")))
            .drop("_blocks", "_other"))


def sorted_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[dict[str, np.ndarray]]:
    """The runs of equal ``key`` in batches that are sorted by it, as arrays by column."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        now = {c: batch[c].to_numpy() for c in batch.columns}
        if held is not None:
            now = {c: np.concatenate([held[c], now[c]]) for c in now}
        if not len(now[key]):
            continue
        starts = [0, *(np.flatnonzero(now[key][1:] != now[key][:-1]) + 1).tolist()]
        for start, end in zip(starts, starts[1:], strict=False):
            yield {c: v[start:end] for c, v in now.items()}
        held = {c: v[starts[-1]:] for c, v in now.items()}
    if held is not None:
        yield held


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join the same rows as the symmetric matrix ``linked``, fewer than it has rows."""
    left, right = [], []
    todo = np.ones(len(linked), dtype=bool)
    for first in range(len(linked)):
        if not todo[first]:
            continue
        todo[first] = False
        stack = [first]
        while stack:
            row = stack.pop()
            found = np.flatnonzero(linked[row] & todo).tolist()
            todo[found] = False
            left += [row] * len(found)
            right += found
            stack += found
    return left, right


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Alternates two steps that keep components as they are and pull every node
    towards the smallest one it can see, until each node hangs on it directly.
    Minima are combined before each shuffle, and each round is checkpointed, so
    neither a very popular node nor a lost executor stops it.
    """
    pairs = materialize(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .where("hi <> lo").distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state[0] == 0 or state == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())
        before = state
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        wide = (both.where("near > node").join(least, "node")
                .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        low = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = wide.join(low, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("least").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("p"))
        pairs = materialize(moved.select("p.hi", "p.lo").where("hi <> lo").distinct())
