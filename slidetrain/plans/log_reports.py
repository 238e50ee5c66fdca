"""Reports over training runs, read from the trainer's log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidetrain.session import read_table, run_dir
from slidetrain.sources.train_logs import training_history


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def seconds_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def loss_curve_per_run(history: DataFrame) -> DataFrame:
    """Per run and epoch with a loss: the loss and the iteration scores logged in that epoch."""
    losses = (history.where(F.col("event") == "epoch_loss")
              .groupBy("run_id", "epoch").agg(F.max(F.struct("seq", "value")).alias("_l"))
              .select("run_id", "epoch", F.col("_l.value").alias("loss")))
    scores = (history.where((F.col("event") == "iteration_score") & F.col("epoch").isNotNull())
              .groupBy("run_id", "epoch")
              .agg(F.count(F.lit(1)).alias("scores"),
                   F.avg(F.when(_finite(F.col("value")), F.col("value"))).alias("mean_score"),
                   F.max("iteration").alias("last_iteration")))
    return (losses.join(scores, ["run_id", "epoch"], "left")
            .select("run_id", "epoch", "loss", F.coalesce("scores", F.lit(0)).cast("bigint").alias("scores"),
                    "mean_score", "last_iteration"))


def epoch_time_per_run(history: DataFrame) -> DataFrame:
    """Per run and epoch with both lines: when it started (its first start line) and ended (its last end line), in seconds between."""
    start, end = (F.when(F.col("event") == event, F.struct("seq", "logged_at")) for event in ("epoch_start", "epoch_end"))
    times = history.groupBy("run_id", "epoch").agg(F.min(start)["logged_at"].alias("started"), F.max(end)["logged_at"].alias("ended"))
    both = times.where(F.col("started").isNotNull() & F.col("ended").isNotNull())
    return both.select("run_id", "epoch", "started", "ended", seconds_between("started", "ended").alias("seconds"))


def best_epoch_per_run(history: DataFrame) -> DataFrame:
    """Per run: epoch count, best finite loss (earliest on a tie), last loss, finished."""
    loss = F.col("event") == "epoch_loss"
    finite_loss = loss & _finite(F.col("value"))
    best = F.min(F.when(finite_loss, F.struct(F.col("value"), F.col("epoch"))))
    last = F.max(F.when(loss, F.struct(F.col("epoch"), F.col("seq"), F.col("value"))))
    agg = history.groupBy("run_id").agg(
        F.sum(loss.cast("int")).cast("bigint").alias("epochs"), best.alias("_best"), last.alias("_last"),
        F.max((F.col("event") == "saved").cast("int")).alias("_saved"))
    return agg.select("run_id", "epochs", F.col("_best.epoch").alias("best_epoch"),
                      F.col("_best.value").alias("best_loss"), F.col("_last.epoch").alias("last_epoch"),
                      F.col("_last.value").alias("last_loss"), (F.col("_saved") == 1).alias("finished"))


def epoch_divergence(history: DataFrame, factor: float = 2.0) -> DataFrame:
    """Per run and epoch loss: the smallest finite earlier loss and whether the epoch is bad."""
    losses = (history.where(F.col("event") == "epoch_loss")
              .groupBy("run_id", "epoch").agg(F.max(F.struct("seq", "value")).alias("_l"))
              .select("run_id", "epoch", F.col("_l.value").alias("loss")))
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    with_best = losses.withColumn("best_before",
                                  F.min(F.when(_finite(F.col("loss")), F.col("loss"))).over(earlier))
    bad = F.isnan("loss") | (F.col("best_before").isNotNull() & (F.col("loss") > F.lit(factor) * F.col("best_before")))
    return with_best.withColumn("bad", bad)


def diverging_runs(history: DataFrame) -> DataFrame:
    """Runs whose loss turned NaN or exceeded twice the best earlier loss, at the first such epoch."""
    flagged = epoch_divergence(history).where("bad")
    first = flagged.groupBy("run_id").agg(F.min(F.struct("epoch", "loss", "best_before")).alias("_f"))
    return first.select("run_id", F.col("_f.epoch").alias("first_bad_epoch"),
                        F.col("_f.loss").alias("loss_then"), F.col("_f.best_before").alias("best_before"))


def run_durations(log_lines: DataFrame) -> DataFrame:
    """Per run: distinct lines, first and last log time, seconds between, finished."""
    lines = log_lines.select("run_id", "seq", "logged_at", "line").distinct()
    agg = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("started"),
        F.max("logged_at").alias("ended"),
        F.max(F.col("line").startswith("Saving model to: ").cast("int")).alias("_saved"))
    return agg.select("run_id", "lines", "started", "ended",
                      seconds_between(F.col("started"), F.col("ended")).alias("seconds"),
                      (F.col("_saved") == 1).alias("finished"))


def training_throughput(history: DataFrame) -> DataFrame:
    """Per run with iteration scores: updates per second between the first and last score."""
    scores = history.where(F.col("event") == "iteration_score")
    agg = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scores"),
        F.min(F.struct("iteration", "logged_at")).alias("_first"),
        F.max(F.struct("iteration", "logged_at")).alias("_last"))
    seconds = seconds_between(F.col("_first.logged_at"), F.col("_last.logged_at"))
    out = agg.select("run_id", "scores", F.col("_first.iteration").alias("first_iteration"),
                     F.col("_last.iteration").alias("last_iteration"), seconds.alias("seconds"))
    return out.withColumn("updates_per_second", F.when(
        F.col("seconds") != 0, (F.col("last_iteration") - F.col("first_iteration")) / F.col("seconds")))


# ---- table-level queries -------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_history(read_table(spark, tables_dir, "train_log_lines"))


def run_training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "history")
    _history(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_loss_curve_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loss_curve_per_run(_history(spark, tables_dir))


def run_best_epoch_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_epoch_per_run(_history(spark, tables_dir))


def run_epoch_time_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall time of every epoch that logged its start and end."""
    return epoch_time_per_run(_history(spark, tables_dir))


def run_diverging_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diverging_runs(_history(spark, tables_dir))


def run_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_durations(read_table(spark, tables_dir, "train_log_lines"))


def run_training_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_throughput(_history(spark, tables_dir))


# ---- reference SQL (DuckDB), used by the tests -----------------------------

RUN_DURATIONS_SQL = """
WITH l AS (SELECT DISTINCT run_id, seq, logged_at, line FROM train_log_lines)
SELECT run_id, count(*) AS lines, min(logged_at) AS started, max(logged_at) AS ended,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds,
       bool_or(starts_with(line, 'Saving model to: ')) AS finished
FROM l GROUP BY run_id
"""

_NUM = r"[+-]?(?:NaN|Infinity|[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?)"

TRAINING_HISTORY_SQL = rf"""
WITH l AS (SELECT DISTINCT run_id, seq, logged_at, line FROM train_log_lines),
t AS (
  SELECT run_id, seq, logged_at, line,
    CASE WHEN regexp_full_match(line, 'Epoch ([0-9]+) completed with average loss: ({_NUM})') THEN 'epoch_loss'
         WHEN regexp_full_match(line, 'Score at iteration ([0-9]+) is ({_NUM})') THEN 'iteration_score'
         WHEN regexp_full_match(line, '=== Epoch ([0-9]+) Start ===') THEN 'epoch_start'
         WHEN regexp_full_match(line, '=== Epoch ([0-9]+) End ===') THEN 'epoch_end'
         WHEN regexp_full_match(line, 'Duration: ([0-9]+)ms') THEN 'duration_ms'
         WHEN regexp_full_match(line, 'Score: ({_NUM})') THEN 'epoch_score'
         WHEN regexp_full_match(line, 'Saving model to: (.*)') THEN 'saved' END AS event
  FROM l
), e AS (
  SELECT *,
    CASE WHEN event IN ('epoch_loss', 'epoch_start', 'epoch_end')
         THEN TRY_CAST(regexp_extract(line, '([0-9]+)', 1) AS INTEGER) END AS epoch_here,
    CASE WHEN event = 'iteration_score' THEN CAST(regexp_extract(line, '^Score at iteration ([0-9]+)', 1) AS BIGINT) END AS iteration,
    CASE WHEN event IN ('epoch_loss', 'iteration_score', 'epoch_score') THEN CAST(regexp_extract(line, '({_NUM})$', 1) AS DOUBLE)
         WHEN event = 'duration_ms' THEN CAST(regexp_extract(line, '([0-9]+)ms$', 1) AS DOUBLE) END AS value
  FROM t WHERE event IS NOT NULL
)
SELECT run_id, seq, event,
  CAST(CASE WHEN event IN ('epoch_loss', 'epoch_start', 'epoch_end') THEN epoch_here
       WHEN event = 'iteration_score' THEN last_value(CASE WHEN event = 'epoch_loss' THEN epoch_here END IGNORE NULLS)
            OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       WHEN event IN ('duration_ms', 'epoch_score') THEN last_value(CASE WHEN event = 'epoch_end' THEN epoch_here END IGNORE NULLS)
            OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS INTEGER) AS epoch,
  iteration, value, logged_at
FROM e
"""

_LOSSES = "WITH h AS (" + TRAINING_HISTORY_SQL + """),
losses AS (SELECT run_id, epoch, arg_max(value, seq) AS loss FROM h WHERE event = 'epoch_loss' GROUP BY ALL)
"""

LOSS_CURVE_PER_RUN_SQL = _LOSSES + """,
scores AS (
  SELECT run_id, epoch, count(*) AS scores, avg(value) FILTER (WHERE isfinite(value)) AS mean_score,
         max(iteration) AS last_iteration
  FROM h WHERE event = 'iteration_score' AND epoch IS NOT NULL GROUP BY ALL)
SELECT run_id, epoch, loss, coalesce(scores, 0) AS scores, mean_score, last_iteration
FROM losses LEFT JOIN scores USING (run_id, epoch)
"""

BEST_EPOCH_PER_RUN_SQL = "WITH h AS (" + TRAINING_HISTORY_SQL + """)
SELECT run_id, count(*) FILTER (WHERE event = 'epoch_loss') AS epochs,
  first(epoch ORDER BY value, epoch) FILTER (WHERE event = 'epoch_loss' AND isfinite(value)) AS best_epoch,
  min(value) FILTER (WHERE event = 'epoch_loss' AND isfinite(value)) AS best_loss,
  max(epoch) FILTER (WHERE event = 'epoch_loss') AS last_epoch,
  first(value ORDER BY epoch DESC, seq DESC) FILTER (WHERE event = 'epoch_loss') AS last_loss,
  bool_or(event = 'saved') AS finished
FROM h GROUP BY run_id
"""

# Wall time of every epoch with a start and an end line: the first start and the last end count.
EPOCH_TIME_PER_RUN_SQL = "WITH h AS (" + TRAINING_HISTORY_SQL + """),
t AS (SELECT run_id, epoch, min_by(logged_at, seq) FILTER (event = 'epoch_start') AS started,
             max_by(logged_at, seq) FILTER (event = 'epoch_end') AS ended
      FROM h GROUP BY run_id, epoch)
SELECT run_id, epoch, started, ended, (epoch_us(ended) - epoch_us(started)) / 1e6 AS seconds
FROM t WHERE started IS NOT NULL AND ended IS NOT NULL
"""

DIVERGING_RUNS_SQL = _LOSSES + """,
b AS (
  SELECT run_id, epoch, loss,
    min(CASE WHEN isfinite(loss) THEN loss END) OVER (PARTITION BY run_id ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM losses)
SELECT run_id, first(epoch ORDER BY epoch) AS first_bad_epoch, first(loss ORDER BY epoch) AS loss_then,
       first(best_before ORDER BY epoch) AS best_before
FROM b WHERE isnan(loss) OR (best_before IS NOT NULL AND loss > 2 * best_before)
GROUP BY run_id
"""

TRAINING_THROUGHPUT_SQL = "WITH h AS (" + TRAINING_HISTORY_SQL + """),
s AS (
  SELECT run_id, count(*) AS scores, min(iteration) AS first_iteration, max(iteration) AS last_iteration,
         min(logged_at) FILTER (WHERE iteration = (SELECT min(iteration) FROM h h2 WHERE h2.run_id = h.run_id
                                                   AND h2.event = 'iteration_score')) AS t0,
         max(logged_at) FILTER (WHERE iteration = (SELECT max(iteration) FROM h h2 WHERE h2.run_id = h.run_id
                                                   AND h2.event = 'iteration_score')) AS t1
  FROM h WHERE event = 'iteration_score' GROUP BY run_id)
SELECT run_id, scores, first_iteration, last_iteration, (epoch_us(t1) - epoch_us(t0)) / 1e6 AS seconds,
       CASE WHEN epoch_us(t1) <> epoch_us(t0)
            THEN (last_iteration - first_iteration) / ((epoch_us(t1) - epoch_us(t0)) / 1e6) END AS updates_per_second
FROM s
"""
