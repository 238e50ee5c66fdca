"""Token id files: frequency-ranked ids in one to four bytes, with their lengths in separate control bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.llm.tokenizing import token_ids, tokenizer_path
from slidetrain.session import read_table, run_dir, ship_package

# The four value lengths that each control byte stands for, lowest two bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

ROWS = "part long, doc_id long, first long, n long, control binary, data binary"
TOKENIZED_ROWS = 1000


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data): two bits of length for each value, and its bytes without leading zeros."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros((len(values) + 3) // 4 * 4, dtype=np.uint8)
    codes[:len(values)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values of ``encode_values``."""
    sizes = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    whole = np.zeros((count, 4), dtype=np.uint8)
    whole[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return whole.view("<u4").ravel()


def _coded(ids: list[np.ndarray]) -> dict[str, pa.Array]:
    coded = [encode_values(i) for i in ids]
    return {"control": pa.array([c for c, _ in coded], pa.binary()), "data": pa.array([d for _, d in coded], pa.binary())}


def _decoded(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [decode_values(c, d, n) for c, d, n in zip(*(batch[x].to_pylist() for x in ("control", "data", "n")), strict=True)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents, each with ``end_id`` behind it, below the new folder ``path``.

    ``path``/ids holds a row per document in ascending doc_id order, nulls first, file
    by file; ``path``/ranks the id of each rank, the most frequent first;
    ``path``/unranked the same ids as they were before ranking. A null or empty text is its end id alone, rows that repeat a doc_id are written each, and
    columns other than doc_id and text are not read.
    """
    ship_package(docs.sparkSession)

    def tokenize(batches):
        for batch in batches:
            for some in (batch.slice(at, TOKENIZED_ROWS) for at in range(0, len(batch), TOKENIZED_ROWS)):
                ids = list(token_ids(some["text"].to_pylist(), tokenizer, end_id))
                yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"], "n": pa.array([len(i) for i in ids], pa.int64()), **_coded(ids)})

    def count(batches):
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([*_decoded(batch), np.zeros(0, "<u4")]), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        yield pa.RecordBatch.from_pydict({"id": pa.array(np.flatnonzero(counts)), "n": pa.array(counts[counts > 0])})

    def rank(batches):
        first = 0
        for batch in batches:
            ids = _decoded(batch)
            sizes = np.array([len(i) for i in ids], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(ids), TaskContext.get().partitionId(), dtype=np.int64)), "doc_id": batch["doc_id"],
                "first": pa.array(first + np.cumsum(sizes) - sizes), "n": batch["n"], **_coded([rank_of[i] for i in ids])})
            first += int(sizes.sum())

    unranked = "doc_id long, n long, control binary, data binary"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tokenize, unranked)
     .write.parquet(f"{path}/unranked"))
    rows = docs.sparkSession.read.schema(unranked).parquet(f"{path}/unranked")
    # One row per id of the vocabulary at most.
    ranks = (rows.select("n", "control", "data").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy(dtype=np.int64))
    rank_of = np.zeros(int(ranks.max(initial=0)) + 1, dtype="<u4")
    rank_of[ranks] = np.arange(len(ranks))
    docs.sparkSession.createDataFrame(list(enumerate(ranks.tolist())), "rank long, id long").write.parquet(f"{path}/ranks")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(rank, ROWS).write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ids are little-endian 32-bit integers."""
    ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy(dtype="<u4")

    def decode(batches):
        for batch in batches:
            ids = pa.array([ranks[r].tobytes() for r in _decoded(batch)], pa.binary())
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("part", "doc_id", "first", "n")} | {"ids": ids})

    rows = spark.read.schema(ROWS).parquet(f"{path}/ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per task that wrote a part, so the ids themselves are never shuffled.
    return (rows.mapInArrow(decode, "part long, doc_id long, first long, n long, ids binary").join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), F.col("n").alias("n_tokens"), "ids"))


def documents_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token id files, read them back and return a checksum of each document's ids."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
