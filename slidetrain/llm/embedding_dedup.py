"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks."""

from __future__ import annotations

from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.llm.groups import connected_components, sorted_groups, spanning_links, tiles
from slidetrain.session import materialize, read_table, ship_package

WIDTH = 1.8
BUCKET_ROWS = 500
MISS = 0.03


def meeting_chance(cosine: float) -> float:
    """How likely one projection of WIDTH puts two unit vectors of this cosine into the same step."""
    steps = WIDTH / sqrt(2 - 2 * min(cosine, 0.9999))
    return erf(steps / sqrt(2)) - sqrt(2 / pi) / steps * (1 - exp(-steps ** 2 / 2))


def hash_shape(rows: int, least_cosine: float = 0.9) -> tuple[int, int]:
    """Projections per table and number of tables for ``rows`` vectors.

    Projections are added until unrelated vectors fill small buckets, and tables until
    a pair at ``least_cosine`` is missed with chance MISS at most.
    """
    near, far = meeting_chance(least_cosine), meeting_chance(0)
    projections = max(1, ceil(log(max(2.0, rows / BUCKET_ROWS)) / -log(far)))
    return projections, ceil(log(MISS) / log(1 - near ** projections))


def near_embeddings(vectors: DataFrame, least_cosine: float = 0.9, seed: int = 5) -> DataFrame:
    """Number of linked vectors and component of every vector of (vec_id, embedding).

    Vectors of cosine ``least_cosine`` or more are linked; equal ones are compared
    once and counted by their number. Null, empty and zero vectors and those with
    null or non-finite components link with nothing; vectors of different lengths
    never link. Returns vec_id, n_links, component_id (smallest vec_id reachable)
    and kept. An empty table gives no rows; other columns are not read.
    """
    ship_package(vectors.sparkSession)
    sound = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < "
                   "double('Infinity')) AND exists(embedding, x -> x <> 0)")
    classes = materialize(vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    projections, tables = hash_shape(classes.count(), least_cosine)

    def codes(batches):
        for batch in batches:
            found = []
            for vector in batch["embedding"]:
                unit = np.asarray(vector, dtype=np.float64)
                unit = unit / np.abs(unit).max()
                unit /= np.linalg.norm(unit)
                if len(unit) not in drawn:
                    rng = np.random.default_rng([seed, len(unit)])
                    drawn[len(unit)] = (rng.normal(size=(len(unit), tables * projections)),
                                        rng.uniform(0, WIDTH, tables * projections))
                lines, shift = drawn[len(unit)]
                steps = np.floor((unit @ lines + shift) / WIDTH).astype(np.int64).reshape(tables, projections)
                found.append((steps + 64) @ (1_000_003 ** np.arange(projections, dtype=np.int64)) + len(unit))
            yield batch.assign(codes=found)

    def compare(batches):
        for group in sorted_groups(batches, "tile"):
            lengths = np.array([len(v) for v in group["embedding"]])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                unit = np.stack(group["embedding"][at]).astype(np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                linked = unit @ unit.T >= least_cosine
                np.fill_diagonal(linked, False)
                seen, block = np.stack(group["codes"][at]), group["block"][at]
                if not group["inner"][0]:
                    linked &= block[:, None] != block[None, :]
                for earlier in range(int(group["part"][0])):
                    linked &= seen[:, earlier][:, None] != seen[:, earlier][None, :]
                if linked.any():
                    ids, links = group["id"][at], linked @ group["n"][at]
                    left, right = spanning_links(linked)
                    yield pd.DataFrame({"a": ids, "b": ids, "links": links})[links > 0]
                    yield pd.DataFrame({"a": ids[left], "b": ids[right], "links": 0})

    drawn: dict = {}
    coded = classes.mapInPandas(codes, "embedding array<float>, id long, n long, codes array<long>")
    dealt = tiles(coded.select("*", F.posexplode("codes").alias("part", "key")), ["part", "key"], "id")
    found = materialize(dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long, links long"))
    components = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = classes.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    plain = vectors.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (vectors.where(sound).select("vec_id", "embedding").join(known, "embedding")
            .select("vec_id", "n_links", F.col("component").alias("component_id")).union(plain)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embeddings_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.9."""
    return near_embeddings(read_table(spark, tables_dir, "embeddings"))
