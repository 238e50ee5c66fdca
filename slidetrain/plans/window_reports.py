"""Statistics over the (context, next token) windows of the token sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.operators.batches import assign_batches, batch_summary
from slidetrain.operators.embed import embed_tokens
from slidetrain.operators.ordinal import ranks
from slidetrain.operators.windows import sliding_windows
from slidetrain.session import read_table
from slidetrain.sources.embeddings import embedding_lookup
from slidetrain.sources.tokens import number_tokens, parse_token_lines


def bigram_counts(tokens: DataFrame) -> DataFrame:
    """Every adjacent (prev_id, next_id) pair with its count (windows of size 1)."""
    pairs = sliding_windows(tokens.select("pos", "token_id"), 1)
    return (pairs.groupBy(F.col("context")[0].alias("prev_id"), F.col("target").alias("next_id"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def context_next_token(windows: DataFrame) -> DataFrame:
    """Per distinct context: windows, distinct targets, the most frequent target (smaller id on ties)."""
    per_target = windows.groupBy("context", "target").agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(F.col("_n"), (-F.col("target").cast("bigint")).alias("_neg")))
    return (per_target.groupBy("context")
            .agg(F.sum("_n").cast("bigint").alias("windows"),
                 F.count(F.lit(1)).alias("distinct_targets"),
                 best.alias("_best"))
            .select("context", "windows", "distinct_targets",
                    (-F.col("_best._neg")).cast("int").alias("top_target"),
                    F.col("_best._n").alias("top_count")))


def top_targets(windows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent targets (ties to the smaller id) with their share of all windows.

    The top-k is taken with a per-partition bounded sort (TakeOrderedAndProject),
    so only k rows per partition are merged.
    """
    counts = windows.groupBy("target").agg(F.count(F.lit(1)).alias("windows"))
    total = counts.agg(F.sum("windows").alias("_total"))
    top = counts.orderBy(F.col("windows").desc(), F.col("target").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("windows").desc(), F.col("target").asc())))
    return (ranked.crossJoin(F.broadcast(total))
            .select(F.col("rank").cast("int"), F.col("target").alias("token_id"), "windows",
                    (F.col("windows") / F.col("_total")).alias("share")))


def repeated_windows(windows: DataFrame) -> DataFrame:
    """Windows (context and target) that occur two or more times, with their first position."""
    return (windows.groupBy("context", "target")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("first_pos"))
            .where(F.col("occurrences") >= 2))


def window_size_sweep(tokens: DataFrame, sizes=(1, 2, 3, 4, 6, 8)) -> DataFrame:
    """For each window size: windows, distinct contexts, distinct pairs, singleton pairs.

    Every size is read off one set of windows of the largest size: the size-w
    window at p is the first w ids of the id run starting at p plus id p+w, so
    the sequence is shuffled once. The last few positions, too close to the end
    for the largest window, come from a tail of at most ``max(sizes)`` tokens.
    Runs in order stand next to those they share most ids with, so how many ids
    neighbours share tells for every size at once which windows are new.
    """
    top = max(sizes)
    toks = tokens.select("pos", "token_id")
    full = sliding_windows(toks, top).select("pos", F.concat("context", F.array("target")).alias("ids"))
    n = toks.agg(F.count(F.lit(1)).alias("n"))
    tail_tokens = toks.crossJoin(F.broadcast(n)).where(F.col("pos") >= F.col("n") - F.lit(top))
    tail = (tail_tokens.groupBy().agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("t"))
            .select(F.posexplode(F.col("t")).alias("i", "e"), F.col("t"))
            .select(F.col("e.pos").alias("pos"),
                    F.transform(F.slice("t", F.col("i") + 1, top + 1), lambda x: x["token_id"]).alias("ids")))
    runs = full.unionByName(tail).where(F.size("ids") > 1).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    near = Window.partitionBy(F.col("ids")[0], F.col("ids")[1]).orderBy("ids")
    unlike = F.array_position(F.zip_with(F.lag("ids").over(near), "ids", lambda a, b: a.eqNullSafe(b)), False)
    runs = runs.select("ids", "n", F.size("ids").alias("len"), F.coalesce(F.lag(F.size("ids")).over(near), F.lit(0)).alias("len_before"),
                       F.coalesce(unlike - 1, F.lit(0)).alias("shared"))
    runs = runs.withColumn("shared_after", F.coalesce(F.lead("shared").over(near), F.lit(0)))
    sums = {}
    for w in sizes:
        reaches, new = F.col("len") > w, F.col("shared") <= w
        sums[f"windows_{w}"] = F.sum(F.when(reaches, F.col("n")).otherwise(0))
        sums[f"contexts_{w}"] = F.count_if(reaches & ((F.col("shared") < w) | (F.col("len_before") <= w)))
        sums[f"pairs_{w}"] = F.count_if(reaches & new)
        sums[f"singles_{w}"] = F.count_if(reaches & new & (F.col("shared_after") <= w) & (F.col("n") == 1))
    # Contexts of one id are told apart by grouping, as neighbours are compared only where two ids are the same.
    by_first = runs.groupBy(F.col("ids")[0].alias("first")).agg(*[total.alias(name) for name, total in sums.items()])
    if 1 in sizes:
        by_first = by_first.withColumn("contexts_1", F.lit(1))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    rows = by_first.agg(F.array(*[F.struct(
        F.lit(int(w)).alias("w"), total(f"windows_{w}").alias("windows"), total(f"contexts_{w}").alias("distinct_contexts"),
        total(f"pairs_{w}").alias("distinct_pairs"), total(f"singles_{w}").alias("singleton_pairs")) for w in sizes]).alias("rows"))
    return rows.select(F.inline("rows"))


def approx_distinct_windows(windows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact window count and a HyperLogLog++ estimate of distinct (context, target) windows."""
    key = F.concat(F.col("context"), F.array("target"))
    return windows.agg(F.count(F.lit(1)).alias("windows"),
                       F.approx_count_distinct(key, rsd).cast("double").alias("distinct_windows"))


def sample_windows(windows: DataFrame, fraction: float = 0.01, seed: int = 12345) -> DataFrame:
    """Keep each window independently with probability ``fraction``.

    The decision hashes (seed, pos) only, so the sample is the same for any
    partitioning and needs no shuffle: a narrow filter.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("pos"))
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return windows.where(unit < F.lit(fraction))


def windows_per_file(token_lines: DataFrame, window_size: int = 4) -> DataFrame:
    """Windows inside each file only: (file, start, context, target)."""
    numbered = number_tokens(token_lines, pos_col="k", restart_cols=["file"])
    return sliding_windows(numbered.select("file", "k", "token_id"), window_size, pos_col="k",
                           group_cols=["file"], out_pos="start")


def sample_quality_by_file(token_lines: DataFrame, lookup: DataFrame, window_size: int = 4) -> DataFrame:
    """Per file, how many of its windows hold a token without a vector; the file with the largest share ranks first."""
    tokens = number_tokens(token_lines, pos_col="k", restart_cols=["file"])
    known = embed_tokens(tokens.select("file", "k", "token_id"), lookup, pos_col="k")
    windows = sliding_windows(known, window_size, pos_col="k", value_col="unknown", group_cols=["file"])
    bad = (F.array_max("context") + F.col("target") > 0).cast("bigint")
    files = (windows.groupBy("file").agg(F.count(F.lit(1)).alias("windows"), F.sum(bad).alias("unknown_windows"))
             .withColumn("share", F.col("unknown_windows") / F.col("windows")).withColumn("_clean", -F.col("share")))
    return ranks(files, ["_clean", "file"], "_r").select(
        "file", "windows", "unknown_windows", "share", (F.col("_r") + 1).alias("rank"))


# ---- table-level queries -------------------------------------------------

def _windows(spark: SparkSession, tables_dir: str, w: int = 4) -> DataFrame:
    tokens = parse_token_lines(read_table(spark, tables_dir, "token_lines"))
    return sliding_windows(tokens.select("pos", "token_id"), w)


def run_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windows(spark, tables_dir)


def run_sample_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files by the share of their windows that hold an unknown token."""
    return sample_quality_by_file(read_table(spark, tables_dir, "token_lines"),
                                  embedding_lookup(read_table(spark, tables_dir, "embedding_lines")))


def run_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bigram_counts(parse_token_lines(read_table(spark, tables_dir, "token_lines")))


def run_context_next_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context_next_token(_windows(spark, tables_dir))


def run_top_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_targets(_windows(spark, tables_dir))


def run_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_windows(_windows(spark, tables_dir))


def run_window_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_size_sweep(parse_token_lines(read_table(spark, tables_dir, "token_lines")))


def run_approx_distinct_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_windows(_windows(spark, tables_dir))


def run_sample_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_windows(_windows(spark, tables_dir))


def run_windows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows_per_file(read_table(spark, tables_dir, "token_lines"))


def run_assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_summary(assign_batches(_windows(spark, tables_dir), 1000))


# ---- reference SQL (DuckDB), used by the tests -----------------------------

def _tokens_sql() -> str:
    from slidetrain.plans.token_reports import PARSE_TOKEN_LINES_SQL
    return f"WITH t AS ({PARSE_TOKEN_LINES_SQL})"


# Windows of 4 over the global token sequence.
SLIDING_WINDOWS_SQL = _tokens_sql() + """
, w AS (
  SELECT pos, [token_id, lead(token_id, 1) OVER o, lead(token_id, 2) OVER o, lead(token_id, 3) OVER o] AS context,
         lead(token_id, 4) OVER o AS target
  FROM t WINDOW o AS (ORDER BY pos)
)
SELECT pos, context, target FROM w WHERE target IS NOT NULL
"""

BIGRAM_COUNTS_SQL = _tokens_sql() + """
, p AS (SELECT token_id AS prev_id, lead(token_id) OVER (ORDER BY pos) AS next_id FROM t)
SELECT prev_id, next_id, count(*) AS pairs FROM p WHERE next_id IS NOT NULL GROUP BY ALL
"""

ASSIGN_BATCHES_SQL = "WITH w AS (" + SLIDING_WINDOWS_SQL + """)
SELECT pos // 1000 AS batch_id, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS rows
FROM w GROUP BY ALL
"""

TOP_TARGETS_SQL = "WITH w AS (" + SLIDING_WINDOWS_SQL + """), c AS (
  SELECT target AS token_id, count(*) AS windows FROM w GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY windows DESC, token_id) AS INTEGER) AS rank, token_id, windows,
       windows / (SELECT count(*) FROM w) AS share
FROM c ORDER BY windows DESC, token_id LIMIT 20
"""

REPEATED_WINDOWS_SQL = "WITH w AS (" + SLIDING_WINDOWS_SQL + """)
SELECT context, target, count(*) AS occurrences, min(pos) AS first_pos
FROM w GROUP BY ALL HAVING count(*) >= 2
"""

CONTEXT_NEXT_TOKEN_SQL = "WITH w AS (" + SLIDING_WINDOWS_SQL + """),
ct AS (SELECT context, target, count(*) AS n FROM w GROUP BY ALL)
SELECT context, CAST(sum(n) AS BIGINT) AS windows, count(*) AS distinct_targets,
       arg_max(target, n * 4294967296 - target) AS top_target, max(n) AS top_count
FROM ct GROUP BY context
"""

WINDOWS_PER_FILE_SQL = """
WITH p AS (""" + __import__("slidetrain.plans.token_reports", fromlist=["x"]).VALID_TOKENS_SQL + """
  SELECT file, row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS k, token_id
  FROM v WHERE token_id IS NOT NULL
), w AS (
  SELECT file, k AS start,
         [token_id, lead(token_id, 1) OVER o, lead(token_id, 2) OVER o, lead(token_id, 3) OVER o] AS context,
         lead(token_id, 4) OVER o AS target
  FROM p WINDOW o AS (PARTITION BY file ORDER BY k)
)
SELECT file, start, context, target FROM w WHERE target IS NOT NULL
"""

WINDOW_SIZE_SWEEP_SQL = _tokens_sql() + """
, s AS (SELECT unnest([1, 2, 3, 4, 6, 8]) AS w),
ids AS (SELECT pos, list(token_id) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS run FROM t),
win AS (SELECT s.w, ids.run[1:s.w] AS ctx, ids.run[s.w + 1] AS tgt FROM ids, s WHERE len(ids.run) >= s.w + 1),
pairs AS (SELECT w, ctx, tgt, count(*) AS c FROM win GROUP BY ALL),
agg AS (SELECT w, CAST(sum(c) AS BIGINT) AS windows, count(*) AS distinct_pairs,
               count(*) FILTER (WHERE c = 1) AS singleton_pairs FROM pairs GROUP BY w),
ctxs AS (SELECT w, count(DISTINCT ctx) AS distinct_contexts FROM pairs GROUP BY w)
SELECT CAST(s.w AS INTEGER) AS w, coalesce(windows, 0) AS windows, coalesce(distinct_contexts, 0) AS distinct_contexts,
       coalesce(distinct_pairs, 0) AS distinct_pairs, coalesce(singleton_pairs, 0) AS singleton_pairs
FROM s LEFT JOIN agg USING (w) LEFT JOIN ctxs USING (w)
"""


def _sample_quality_sql() -> str:
    from slidetrain.plans.embedding_reports import LATEST_EMBEDDINGS_SQL
    return f"""
WITH w AS ({WINDOWS_PER_FILE_SQL}), v AS (SELECT token_id FROM ({LATEST_EMBEDDINGS_SQL})),
ids AS (SELECT file, start, unnest(list_append(context, target)) AS token_id FROM w),
bad AS (SELECT DISTINCT file, start FROM ids WHERE token_id NOT IN (SELECT token_id FROM v)),
f AS (SELECT w.file, count(*) AS windows, count(bad.start) AS unknown_windows
      FROM w LEFT JOIN bad USING (file, start) GROUP BY w.file)
SELECT file, windows, unknown_windows, unknown_windows / windows AS share,
       row_number() OVER (ORDER BY unknown_windows / windows DESC, file) AS rank
FROM f
"""


# Files ranked by the share of windows in which some token has no vector.
SAMPLE_QUALITY_BY_FILE_SQL = _sample_quality_sql()
