"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document finishes at the
virtual time (words of its source up to its end) / (target of its source), and
the mix takes documents by finish time until the budget is spent. The targets
add up to the budget, so that happens at virtual time 1 for every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.llm.exact_dedup import row_key
from slidetrain.session import materialize, read_table

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_DOCS = 20_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, repeats=MOST_REPEATS) -> DataFrame:
    """Add ``target`` to the table of sources (source, source_size), which has a row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. No target
    exceeds ``repeats`` times its source's size; what a full source leaves is
    shared by weight among the rest. A source is full if its limit per weight is
    below the level that remains once all sources with lower limits are full.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("_n", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.col("_n") % len(weights) + 1).cast("int")))
    most = (F.col("source_size") * repeats).cast("double")
    by_limit = everything.orderBy(most / F.col("_w"), "_n")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum(most).over(earlier), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0))))
    levelled = weighed.withColumn("_level", level).withColumn("_open", most / F.col("_w") >= F.col("_level"))
    final = F.min(F.when(F.col("_open"), F.struct(most / F.col("_w"), "_n", "_level"))).over(everything)["_level"]
    return levelled.withColumn("_final", final).select(
        "source", "source_size", F.least(most, F.coalesce(F.col("_final") * F.col("_w"), most)).alias("target"))


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns doc_id, source, size, source_size, target, taken and finish, the
    virtual time at which the document is first through. A source that gets more
    than its size goes through its queue again. The last document that fits a
    source's target in part counts with that part. Null and wordless texts have
    size 0 and are never taken; where a source has no other texts, finish is null. Reruns give the same rows. An empty table gives
    no rows; columns other than doc_id, text and source are not read.
    """
    sized = materialize(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
        .cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("_turn")))
    blocks = max(1, sized.count() // BLOCK_DOCS)
    sized = sized.withColumn("_block", F.floor((F.col("_turn") / 2.0 ** 64 + 0.5) * blocks))
    totals = sized.groupBy("source", "_block").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    targets = source_targets(totals.groupBy("source").agg(F.sum("_sum").alias("source_size")))
    offsets = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_block").alias("_b"), "_start", "source_size", "target")
    queue = Window.partitionBy("source", "_block").orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = sized.withColumn("_end", F.sum("size").over(queue)).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_b")))
    end = F.col("_start") + F.col("_end")
    part = [F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - (end - F.col("size"))
                                         - F.col("source_size") * again)) for again in range(MOST_REPEATS)]
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         sum(part[1:], part[0]).cast("long").alias("taken"), F.try_divide(end, "target").alias("finish"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: whole documents with all their columns, repeated as taken, in order of finish time.

    A document of which the mix takes at least half counts as taken whole. Rows
    are told apart by doc_id and text, so null and shared ids are safe.
    """
    keyed = docs.withColumn("_key", row_key(docs))
    mix = mix_documents(keyed.select(F.col("_key").alias("doc_id"), "text", "source")).where("taken > 0").groupBy("doc_id").agg(
        F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("_times"), F.min("finish").alias("_finish"),
        F.max(F.col("source_size") / F.col("target")).alias("_lap")).where("_times > 0")
    turns = mix.select("doc_id", F.posexplode(F.array_repeat("_finish", F.col("_times"))).alias("_again", "_at"), "_lap")
    turns = turns.select(F.col("doc_id").alias("_key"), (F.col("_at") + F.col("_again") * F.col("_lap")).alias("_at"))
    return keyed.join(turns, "_key").orderBy("_at", "_key").select(*docs.columns)


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, by source weights."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
