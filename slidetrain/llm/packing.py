"""Packing documents into fixed token windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.llm.tokenizing import token_ids, tokenizer_path
from slidetrain.session import read_table, ship_package

WINDOW = 2048
MOST_OPEN = 4096
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows, online.

    A piece joins a window at the fill level that makes the sum of the squared
    numbers of partly filled windows per level smallest; ``levels`` holds those
    numbers. When ``most_open`` windows are open, and at the end, the emptiest
    ones are cut to fill the fullest, which leaves at most one with room.
    """

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.levels = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list]:
        """Place a document; yields the windows that are full now."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start:start + self.window], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        after = self.levels[size:].copy()
        after[-1] = 0
        before = self.levels[:self.window - size + 1]
        growth = np.where(before > 0, after - before, self.window * self.most_open)
        growth[0] = after[0]
        level = int(growth.argmin())
        content = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        content.append((doc_id, whole, ids[whole:], len(ids)))
        if level + size == self.window:
            yield content
            return
        self.open[level + size].append(content)
        self.levels[level + size] += 1
        if self.levels.sum() >= self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Cut the emptiest open windows to fill the fullest; yields all of them."""
        contents = [c for level in self.open for c in level]
        first, spare = 0, []
        while first < len(contents) or spare:
            content = contents.pop() if first < len(contents) else []
            room = self.window - sum(len(p[2]) for p in content)
            while room and (spare or first < len(contents)):
                if not spare:
                    spare, first = list(contents[first]), first + 1
                doc_id, start, ids, total = spare.pop()
                content.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], total))
                room -= len(content[-1][2])
            yield content
        self.levels[:] = 0
        self.open = [[] for _ in self.open]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    Each task packs the documents it reads, without a shuffle, so no group of
    documents meets in one task. Returns a row per piece: doc_id, start (ids of
    the document before it), length, ids_crc32 (of its ids as little-endian
    32-bit integers), doc_tokens (with the end id), sequence_id and offset in
    that sequence. A null or empty text is its end id alone; rows that repeat a
    doc_id are packed each. An empty table gives no rows; columns other than
    doc_id and text are not read.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence, rows = Packer(window), TaskContext.get().partitionId() << 36, []

        def windows():
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"].to_pylist(), tokenizer, end_id), strict=True):
                    yield from packer.add(doc_id, ids)
            yield from packer.close()

        for content in windows():
            offset = 0
            for doc_id, start, ids, total in content:
                rows.append((doc_id, start, len(ids), crc32(ids.tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= 10_000:
                yield table(rows)
                rows = []
        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(columns)})

    columns = [c.split()[0] for c in PIECE.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE)


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 byte-level BPE tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)
