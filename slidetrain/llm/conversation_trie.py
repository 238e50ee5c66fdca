"""Prefix trie of conversations: which openings they share, and how much text those openings would save.

Conversations become rows of turn digests, range-partitioned by them, so that those
with a common opening lie next to each other. Each shard sorts its rows as padded
matrices. Where a row differs from the one before it, all deeper nodes start anew; so
every figure of a node is a sum or minimum over a run of rows. Runs that go on in the
next shard are added up by their prefix.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidetrain.session import materialize, ship_package

SHARD_TURNS = 1_000_000
BAND = 32
PARTS = ("shard int, depth long, key binary, conv_id long, parent_key binary, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_chars long, ends array<long>")


def _matrix(rows: np.ndarray, first: int, paths: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turn digests first .. first + BAND - 1 of some rows, as two numbers each; zeros where a row has ended."""
    at = first + np.arange(BAND)
    inside = at < lengths[rows, None]
    return np.where(inside[..., None], paths[np.where(inside, starts[rows, None] + at, 0)], 0)


def sort_paths(conv: np.ndarray, paths: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common): rows by their turns, then by conversation, and how many turns each shares with the row before it."""
    order = np.argsort(conv, kind="stable")
    bands = range(0, int(lengths.max(initial=0)), BAND)
    for first in reversed(bands):  # from the last columns to the first: rows that have ended stay in front
        deep = lengths[order] > first
        rows = order[deep]
        keys = _matrix(rows, first, paths, starts, lengths).reshape(len(rows), -1)
        order = np.concatenate([order[~deep], rows[np.lexsort(keys.T[::-1])]])
    common, sizes = np.zeros(len(order), dtype=np.int64), lengths[order]
    for first in bands:
        rows = np.flatnonzero((common[1:] == first) & (sizes[1:] > first) & (sizes[:-1] > first)) + 1
        now, before = (_matrix(order[r], first, paths, starts, lengths) for r in (rows, rows - 1))
        changed = np.logical_or.accumulate((now != before).any(axis=2), axis=1)
        common[rows] = np.minimum(first + (~changed).sum(axis=1), sizes[rows])
    return order, common


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each opening of a conversation, from none to ``depth`` turns."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(depth):
        digest.update(path[16 * at:16 * at + 16])
        keys.append(digest.digest())
    return keys


def shard_nodes(conv: np.ndarray, lengths: np.ndarray, blob: bytes, chars: np.ndarray, before: int, after: int):
    """Column dicts of the trie nodes that rows of one shard pass, depth by depth from the deepest.

    ``before`` and ``after`` are the numbers of turns that the shard's first and last
    row share with their neighbours in other shards, -1 without one. Nodes shared
    with another shard get a key.
    """
    paths = np.frombuffer(blob, dtype=">u8").astype(np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    order, common = sort_paths(conv, paths, starts, lengths)
    common[0] = before
    conv, lengths, starts = conv[order], lengths[order], starts[order]
    edge = [blob[16 * starts[i]:16 * (starts[i] + lengths[i])] for i in (0, -1)]
    keys = [_prefix_keys(edge[0], before), _prefix_keys(edge[1], after)]
    leaf = np.append(common[1:], after) < lengths  # no later row goes on from here
    saved = np.zeros(len(conv), dtype=np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    reach = -lengths[longest_first]
    below = None
    for depth in range(int(lengths.max()), -1, -1):
        rows = np.sort(longest_first[:np.searchsorted(reach, -depth, side="right")])
        if depth:
            saved[rows] += np.where(common[rows] >= depth, chars[starts[rows] + depth - 1], 0)
        new = common[rows] < depth
        new[0] = True
        runs = np.flatnonzero(new)
        key = np.full(len(runs), None, dtype=object)
        if before >= depth:
            key[0] = keys[0][depth]
        if after >= depth:
            key[-1] = keys[1][depth]
        ended = lengths[rows] == depth
        node = {
            "first": rows[runs], "key": key, "depth": np.full(len(runs), depth), "conv_id": np.minimum.reduceat(conv[rows], runs),
            "n_convs": np.diff(np.append(runs, len(rows))), "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), runs),
            "n_children": np.add.reduceat((~ended & (common[rows] <= depth)).astype(np.int64), runs),
            "saved_chars": np.add.reduceat(saved[rows], runs),
            "ends": (np.append(0, np.cumsum(np.add.reduceat(ended.astype(np.int64), runs))), conv[rows[ended]])}
        if below is not None:
            parent = np.searchsorted(node["first"], below["first"], side="right") - 1
            opened = np.array([k is not None for k in key])[parent]
            yield below | {"parent_key": key[parent], "parent_conv_id": (node["conv_id"][parent], opened)}
        below = node
    none = np.ones(len(below["first"]), dtype=bool)
    yield below | {"parent_key": np.full(len(none), None, dtype=object), "parent_conv_id": (below["conv_id"], none)}


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, chars): the digests of each conversation's turns, 16 bytes each, and their texts' lengths."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.coalesce("role", "text").isNotNull(), F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")))
    return (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars")))


def _shared_turns(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard: how many turns its first and last row share with the neighbouring shards' rows, -1 without any."""

    @F.pandas_udf("long")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            if a is None or b is None:
                found.append(-1)
                continue
            size = min(len(a), len(b)) // 16
            a, b = (np.frombuffer(x, dtype="V16", count=size) for x in (a, b))
            found.append(int(np.append(np.flatnonzero(a != b), size)[0]))
        return pd.Series(found, dtype="int64")

    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # one row per shard
    near = ends.select("shard", "first", "last", F.lag("last").over(order).alias("left"), F.lead("first").over(order).alias("right"))
    return {r[0]: (r[1], r[2]) for r in near.select("shard", shared("left", "first"), shared("last", "right")).collect()}


def conversation_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct opening: the first ``depth`` turns (role, text) of some
    conversations, from the root with none. ``nodes`` has a row each: conv_id (the
    smallest conversation in it; with depth it names the node), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without
    children below it, itself included) and saved_chars: characters that need not be
    stored again if each node below it, itself included, keeps its last text once.
    ``ends`` lists the conversations that end in a node: (conv_id, depth, part, ends),
    a row per shard that holds some, ascending by part and within it.

    Turns are read by number, nulls first. A null role or text counts as empty; a row
    with neither names its conversation but adds no turn. Rows without conv_id are in
    no conversation. An empty table gives no nodes; other columns are not read.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = materialize(conversation_paths(turns))
    total = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = materialize(paths.repartitionByRange(ceil(total / shard_turns) or 1, "path", "conv_id")
                         .withColumn("shard", F.spark_partition_id()))
    shared = _shared_turns(shards)
    kinds = {"key": pa.binary(), "parent_key": pa.binary()}

    def build(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else []
        if not len(table):
            return
        shard, chars = table["shard"][0].as_py(), table["chars"].combine_chunks()
        for node in shard_nodes(table["conv_id"].to_numpy(), chars.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
                                b"".join(table["path"].to_pylist()), chars.flatten().to_numpy(zero_copy_only=False), *shared[shard]):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.full(len(node["first"]), shard), pa.int32()), "depth": pa.array(node["depth"], pa.int64()),
                "key": pa.array(node["key"], kinds["key"]), "conv_id": pa.array(node["conv_id"], pa.int64()),
                "parent_key": pa.array(node["parent_key"], kinds["parent_key"]),
                "parent_conv_id": pa.array(node["parent_conv_id"][0], pa.int64(), mask=node["parent_conv_id"][1]),
                **{c: pa.array(node[c], pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")},
                "ends": pa.ListArray.from_arrays(pa.array(node["ends"][0], pa.int32()), pa.array(node["ends"][1], pa.int64()))})

    parts = materialize(shards.select("shard", "conv_id", "path", "chars").mapInArrow(build, PARTS))
    sums = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    across = parts.where("key IS NOT NULL").groupBy("key").agg(
        F.min("conv_id").alias("name"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in sums])
    # What each shard needs to know of the nodes it shares: joined by shard too, so that no opening is a hot key.
    names = materialize(parts.where("key IS NOT NULL").select("shard", "key").join(across.select("key", "name"), "key"))
    inside = parts.where("key IS NULL").join(names.select("shard", F.col("key").alias("parent_key"), "name"),
                                             ["shard", "parent_key"], "left")
    parents = names.groupBy(F.col("key").alias("parent_key")).agg(F.min("name").alias("parent"))
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *sums]
    nodes = inside.withColumnRenamed("name", "parent").select(*columns).union(
        across.join(parents, "parent_key", "left").withColumnRenamed("name", "conv_id").select(*columns))
    ends = (parts.where(F.size("ends") > 0).join(names, ["shard", "key"], "left")
            .select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends"))
    return nodes, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of the comma-joined conversations that end in each node of ``ends``."""
    kinds = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches):
        now, state = None, None
        for batch in batches:
            out = []
            for conv_id, depth, some in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ends")), strict=True):
                text = ",".join(map(str, some)).encode()
                if now == (conv_id, depth):
                    state.update(b"," + text)
                    continue
                if now:
                    out.append((*now, state.hexdigest()))
                now, state = (conv_id, depth), hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(kinds)], schema=kinds)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*now, state.hexdigest()), kinds)], schema=kinds)

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))
