"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within distance k are found by a generalised pigeonhole rule. The
64 bits are grouped into parts, and k + 1 units are shared among the parts; a
part with u units is probed with radius u - 1. Two fingerprints within distance
k must then agree within the radius in some part, whatever the shares. The
shares are chosen by dynamic programming on candidate counts estimated from a
bounded sample, so they change the cost but never the result.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.llm.exact_dedup import keep_rows, row_key
from slidetrain.llm.groups import connected_components, sorted_groups, spanning_links, tiles
from slidetrain.session import materialize, read_table, ship_package

SAMPLE_ROWS = 1024
PROBE_COST = 20
BITS = 64


def fingerprint(text: str | None, shingle_words: int, chunk: int = 1 << 16) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half of the shingles' XXH64 hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), chunk):
        part = hashes[start:start + chunk].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _group_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near equal size, each around its most correlated bits."""
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda i: alike[i, left].sum())]
        left.remove(group[0])
        while len(group) < ceil((len(left) + len(group)) / (parts - k)):
            group.append(max(left, key=lambda i: alike[i, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def plan_probes(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits, radius) probes for ``total`` fingerprints like those of ``sample``."""
    flags = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    with np.errstate(all="ignore"):
        alike = np.abs(np.nan_to_num(np.corrcoef(flags.T.astype(float)))) if len(sample) > 1 else np.eye(BITS)
    apart = sample[:, None] ^ sample[None, :]
    pairs = max(1, len(sample) * (len(sample) - 1))
    total = max(total, len(sample), 2)
    best = (float("inf"), [])
    for parts in range(1, min(max_distance + 1, BITS) + 1):
        plans = {0: (0.0, [])}
        for bits in _group_bits(alike, parts):
            mask = np.uint64(sum(1 << i for i in bits))
            far = np.bitwise_count(apart & mask)
            nexts = dict(plans)
            for units in range(1, max_distance + 2):
                flips = ceil((units - 1) / 2)
                reach = min(2 * flips, len(bits))
                meet = (np.count_nonzero(far <= reach) - len(sample)) / pairs
                meet = max(meet, sum(comb(len(bits), j) for j in range(reach + 1)) / 2.0 ** len(bits))
                rows = sum(comb(len(bits), j) for j in range(flips + 1))
                cost = PROBE_COST * total * rows + meet * total * total / 2
                for used, (spent, probes) in plans.items():
                    if used + units <= max_distance + 1:
                        option = (spent + cost, [*probes, (bits, units - 1)])
                        nexts[used + units] = min(nexts.get(used + units, (float("inf"), [])), option,
                                                  key=lambda x: x[0])
            plans = nexts
        best = min(best, plans.get(max_distance + 1, best), key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all of ``prints`` (id, print: distinct) within ``max_distance`` bits.

    Of a large group only enough links to hold it together are returned.
    """
    ship_package(prints.sparkSession)
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE_ROWS).select("print").toPandas()["print"]
    probes = plan_probes(sample.to_numpy(dtype=np.int64).view(np.uint64), prints.count(), max_distance)
    keys = []
    for part, (bits, radius) in enumerate(probes):
        mask = F.lit(_signed(sum(1 << i for i in bits)))
        flips = [_signed(sum(1 << i for i in some))
                 for n in range(ceil(radius / 2) + 1) for some in combinations(bits, n)]
        keys += [F.struct(F.lit(part).alias("part"), F.col("print").bitwiseXOR(F.lit(flip)).bitwiseAND(mask).alias("key"))
                 for flip in flips]
    probed = prints.select("id", "print", F.explode(F.array(*keys)).alias("k")).select("id", "print", "k.part", "k.key")

    def compare(batches):
        for group in sorted_groups(batches, "tile"):
            values = group["print"].view(np.uint64)
            linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance
            if np.count_nonzero(linked) > len(values):
                left, right = spanning_links(linked)
                yield pd.DataFrame({"a": group["id"][left], "b": group["id"][right]})

    return (tiles(probed, ["part", "key"], "id").select("tile", "id", "print")
            .repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long"))


def simhash(docs: DataFrame, shingle_words: int) -> Column:
    """The fingerprint of each document's text as a signed number."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return prints(docs["text"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and component of near copies of every document.

    Words are runs without ASCII white space, with A-Z in lower case; a text of
    fewer than ``shingle_words`` words is one shingle; a null or wordless text
    has fingerprint zero and is linked like any other.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links of at most ``max_distance`` bits. Documents with
    equal fingerprints are compared once. An empty table gives no rows; columns
    other than doc_id and text are not read.
    """
    prints = materialize(docs.select("doc_id", simhash(docs, shingle_words).alias("print")))
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    components = connected_components(fingerprint_links(classes, max_distance))
    found = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of each component of near copies: that of the smallest doc_id, or one without doc_id if none has any.

    Fingerprints stand for the documents while they are linked, so null and
    repeated ids are safe.
    """
    classes = materialize(docs.select(row_key(docs).alias("key"), simhash(docs, shingle_words).alias("print"))
                          .groupBy("print").agg(F.min("key").alias("key")))
    components = connected_components(fingerprint_links(classes.select(F.col("print").alias("id"), "print"), max_distance))
    kept = (classes.join(components, F.col("print") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "print").alias("component")).agg(F.min("key").alias("_key")))
    return keep_rows(docs, kept.select("_key"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
