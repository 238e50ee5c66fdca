"""Streaming jobs over landing folders of line tables, packed samples and trainer logs.

Each ``start_*`` function takes a streaming DataFrame (for example
``spark.readStream.schema(...).parquet(landing)``), starts a query with the
given checkpoint location, and returns it; the matching ``read_*`` function
returns the job's table as it stands. Per-batch work runs in ``foreachBatch``
on the executors; output lands in exactly-once batch tables (see ``batches``).
Token lines that arrive again are looked for in the earlier batches that held lines
of the same stretch of the same file; embedding lines and packed samples by the keys in
Spark's state store. So the work of a batch follows its own rows, and a restart repeats
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slidetrain.operators.batches import assign_batches
from slidetrain.operators.embed import embed_tokens, embed_windows
from slidetrain.operators.mlp import Mlp, score, squared_error
from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS, block_of, dense_positions, running_sums
from slidetrain.operators.windows import sliding_windows
from slidetrain.plans.packed import decode_packed_samples
from slidetrain.session import materialize
from slidetrain.sources.embeddings import classify_embedding_lines
from slidetrain.sources.lines import LINE_KEY, distinct_lines
from slidetrain.sources.tokens import classify_token_lines, valid_token_id
from slidetrain.sources.train_logs import training_history
from slidetrain.streaming.batches import read_batches, write_batch

STATE_PARTITIONS = "8"
VALID_ROWS = "file string, line_no bigint, token_id int"
FILE_ROWS = "file string, tokens bigint"
WINDOW_ROWS = "file string, start bigint, features array<double>, label array<double>"


def _start(stream: DataFrame, fn, checkpoint: str, trigger_available_now: bool = True, stateful: bool = False) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        # Streams plan without adaptive execution; what a batch does is ordinary batch work, of any size.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        fn(batch, batch_id)

    writer = stream.writeStream.foreachBatch(fn if stateful else run).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    if not stateful:
        return writer.start()
    # Every batch commits each partition of the state, and a query keeps their number for good: Spark's many shuffle
    # partitions would cost small streams most of their time. The query copies the settings as it starts.
    conf = stream.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", conf.get("spark.slidetrain.statePartitions", STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def _new_keys(batch: DataFrame, earlier: DataFrame, keys) -> DataFrame:
    return batch.join(earlier.select(*keys).distinct(), list(keys), "left_anti")


def _new_lines(batch: DataFrame, table: str, batch_id: int, kept: Sequence[str]) -> DataFrame:
    """Each token line of ``batch`` once, without those that an earlier batch wrote to one of the tables ``kept``.

    ``<table>/stretches`` has the stretches of each file that a batch held lines of, so
    only batches that may hold the same lines are read again.
    """
    spark = batch.sparkSession
    held = batch.select("file", block_of("line_no", DEFAULT_BLOCK_ROWS).alias("stretch")).distinct()
    write_batch(held, f"{table}/stretches", batch_id)
    stretches = read_batches(spark, f"{table}/stretches", "file string, stretch bigint")
    own = stretches.where(F.col("batch") == batch_id).drop("batch")
    earlier = [r["batch"] for r in stretches.where(F.col("batch") < batch_id).join(own, ["file", "stretch"], "left_semi")
               .select("batch").distinct().collect()]
    lines = batch.dropDuplicates([*LINE_KEY])
    for name in kept if earlier else ():
        before = read_batches(spark, f"{table}/{name}", "file string, line_no bigint").where(F.col("batch").isin(earlier))
        lines = lines.join(before.select(*LINE_KEY), [*LINE_KEY], "left_anti")
    return lines


# ---- exactly-once ingest of token lines ------------------------------------

TOKEN_ROWS = "file string, line_no bigint, line string, written_at timestamp, landed_at timestamp"


def start_dedupe_token_lines(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep every (file, line_no) once in ``table``, with the number of copies that have arrived.

    A batch merges its own copies of a line; the few lines that several batches held
    are merged as the table is read.
    """
    return _start(stream, lambda batch, batch_id: write_batch(distinct_lines(
        batch.select(*LINE_KEY, "landed_at", "written_at", "line"), copies_col="copies"), table, batch_id), checkpoint)


def read_dedupe_token_lines(spark: SparkSession, table: str) -> DataFrame:
    """Each line as its newest copy has it, with all of its copies counted."""
    rows = read_batches(spark, table, TOKEN_ROWS + ", copies bigint")
    newest = F.max(F.struct("landed_at", "written_at", "line")).alias("_r")
    return rows.groupBy(*LINE_KEY).agg(newest, F.sum("copies").alias("copies")).select(
        *LINE_KEY, "_r.line", "_r.written_at", "_r.landed_at", "copies")


# ---- the embedding lookup, merged as files land ----------------------------

LOOKUP_ROWS = "token_id int, last struct<file:string,line_no:bigint,embedding:array<double>>, lines bigint"


def start_upsert_embedding_lookup(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Quarantine malformed lines; bring the lookup rows of the ids on new lines up to date.

    Which vector wins is decided by text order (file, line_no), not arrival, so a
    late file that sorts earlier never overrides a later one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        classified = materialize(classify_embedding_lines(batch.select("file", "line_no", "line")))
        write_batch(classified.where(~F.col("valid")).select(*LINE_KEY, "line", "reason"), f"{table}/quarantine", batch_id)
        new = classified.where("valid").groupBy("token_id").agg(
            F.max(F.struct("file", "line_no", "embedding")).alias("last"), F.count(F.lit(1)).alias("lines"))
        earlier = read_batches(batch.sparkSession, f"{table}/lookup", LOOKUP_ROWS, before=batch_id).join(new, "token_id", "left_semi")
        before = earlier.groupBy("token_id").agg(F.max(F.struct("batch", "last", "lines")).alias("_b"))
        write_batch(new.join(before, "token_id", "left").select(
            "token_id", F.greatest("last", "_b.last").alias("last"),
            (F.col("lines") + F.coalesce("_b.lines", F.lit(0))).alias("lines")), f"{table}/lookup", batch_id)
    return _start(stream.dropDuplicates([*LINE_KEY]), merge, checkpoint, stateful=True)


def read_embedding_lookup(spark: SparkSession, table: str) -> DataFrame:
    """Latest row per id across lookup updates (later batches supersede earlier ones)."""
    updates = read_batches(spark, f"{table}/lookup", LOOKUP_ROWS)
    return (updates.groupBy("token_id").agg(F.max(F.struct("batch", "last", "lines")).alias("_u"))
            .select("token_id", F.col("_u.last.embedding").alias("embedding"), F.col("_u.lines").alias("lines")))


# ---- unknown-token rate per arrival hour ------------------------------------

def start_unknown_rate(stream: DataFrame, lookup: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep every valid token once, by (file, line_no), with its arrival time and whether it has a vector.

    No row is too late to count.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        known = lookup.select("token_id").distinct().withColumn("_known", F.lit(True))
        # Copies are merged after parsing, when a line is but a few numbers.
        ids = batch.select(*LINE_KEY, "landed_at", valid_token_id("line").alias("token_id")).where("token_id IS NOT NULL")
        write_batch(_new_lines(ids, table, batch_id, ["tokens"]).join(known, "token_id", "left").select(
            *LINE_KEY, "landed_at", F.col("_known").isNull().alias("unknown")), f"{table}/tokens", batch_id)
    return _start(stream, merge, checkpoint)


def read_unknown_rate(spark: SparkSession, table: str) -> DataFrame:
    """Per hour of landed_at: valid tokens, tokens without a vector, rate."""
    tokens = read_batches(spark, f"{table}/tokens", "landed_at timestamp, unknown boolean")
    return (tokens.groupBy(F.date_trunc("hour", "landed_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("tokens"), F.count_if("unknown").alias("unknown"))
            .withColumn("rate", F.col("unknown") / F.col("tokens")))


# ---- valid tokens per hour of writing time, late files dropped --------------

def _tokens_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The valid tokens on ``lines`` of ``files``, in the tasks that read the lines."""
    ids = lines.select(*LINE_KEY, "written_at", valid_token_id("line").alias("token_id")).where("token_id IS NOT NULL")
    # Left to itself, Spark may send all tokens to the one task that holds the names of the files.
    return ids.join(F.broadcast(files), "file")


def start_token_counts_hourly(stream: DataFrame, table: str, checkpoint: str,
                              max_lateness_seconds: int = 7200) -> StreamingQuery:
    """Count valid tokens per written_at hour; drop files written over 2 h before the newest seen.

    The files of earlier batches are read back from the batch table, so the rule is
    exact however arrivals are dealt over batches, and across restarts: a file is late
    if its written_at is more than ``max_lateness_seconds`` before the largest
    written_at of files that landed strictly earlier.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        files = materialize(batch.groupBy("file").agg(F.max("written_at").alias("written_at"), F.max("landed_at").alias("landed_at")))
        seen = read_batches(batch.sparkSession, f"{table}/files", "file string, written_at timestamp, landed_at timestamp, "
                            "late boolean, newest_before timestamp", before=batch_id)
        # One row per arrival: the newest file of all arrivals before it.
        arrivals = seen.select("written_at", "landed_at").union(files.select("written_at", "landed_at")).groupBy("landed_at").agg(
            F.max("written_at").alias("_newest"))
        before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        marked = files.join(arrivals.select("landed_at", F.max("_newest").over(before).alias("newest_before")), "landed_at").select(
            "file", "written_at", "landed_at", F.coalesce(
                F.unix_micros("written_at") < F.unix_micros("newest_before") - F.lit(max_lateness_seconds * 1_000_000),
                F.lit(False)).alias("late"), "newest_before")
        marked = materialize(marked)
        write_batch(marked, f"{table}/files", batch_id)
        counted = marked.where(~F.col("late")).select("file")
        per_hour = (_tokens_of(batch, counted).distinct().groupBy(F.date_trunc("hour", "written_at").alias("window_start"), "file", "token_id")
                    .agg(F.count(F.lit(1)).alias("tokens")))
        write_batch(per_hour, f"{table}/counts", batch_id)
    return _start(stream, merge, checkpoint)


def read_token_counts_hourly(spark: SparkSession, table: str) -> DataFrame:
    counts = read_batches(spark, f"{table}/counts", "window_start timestamp, file string, token_id int, tokens bigint")
    return counts.groupBy("window_start").agg(
        F.sum("tokens").cast("bigint").alias("tokens"), F.countDistinct("file").alias("files"),
        F.countDistinct("token_id").alias("distinct_ids"))


def read_dropped_files(spark: SparkSession, table: str) -> DataFrame:
    files = read_batches(spark, f"{table}/files", "file string, written_at timestamp, landed_at timestamp, "
                         "late boolean, newest_before timestamp")
    return files.where("late").select(
        "file", "written_at", "landed_at", "newest_before",
        ((F.unix_micros("newest_before") - F.unix_micros("written_at")) / 1e6).alias("behind_seconds"))


# ---- windows per token file, as each file lands -----------------------------

def _rebuild_files(batch: DataFrame, lookup: DataFrame, table: str, batch_id: int, window_size: int, embedding_dim: int) -> None:
    """Write the windows of every file on whose lines ``batch`` has news, and what its neighbours need to know of it.

    Only batches that held earlier parts of these files are read again.
    """
    spark = batch.sparkSession
    new = _new_lines(batch.select("file", "line_no", "line"), table, batch_id, ["tokens", "quarantine"])
    classified = materialize(classify_token_lines(new).select("file", "line_no", "token_id", "valid", "reason",
                                                              F.when(~F.col("valid"), F.col("line")).alias("line")))
    write_batch(classified.where(~F.col("valid")).select(*LINE_KEY, "line", "reason"), f"{table}/quarantine", batch_id)
    valid = classified.where("valid").select(*LINE_KEY, "token_id")
    write_batch(valid, f"{table}/tokens", batch_id)
    touched = valid.select("file").distinct()
    parts = read_batches(spark, f"{table}/files", FILE_ROWS, before=batch_id).join(touched, "file", "left_semi")
    earlier = [r["batch"] for r in parts.select("batch").distinct().collect()]
    tokens = read_batches(spark, f"{table}/tokens", VALID_ROWS).where(F.col("batch").isin(batch_id, *earlier))
    numbered = materialize(dense_positions(tokens.join(touched, "file", "left_semi").select(*LINE_KEY, "token_id"), ["file"],
                                           "line_no", pos_col="k", restart_cols=["file"]).select("file", "k", "token_id"))
    windows = embed_windows(numbered, lookup, window_size, embedding_dim, group_cols=["file"], pos_col="k")
    write_batch(windows.select("file", F.col("pos").alias("start"), "features", "label"), f"{table}/windows", batch_id)
    sizes = numbered.groupBy("file").agg((F.max("k") + 1).alias("tokens"))
    ends = numbered.join(sizes, "file").where((F.col("k") < window_size) | (F.col("k") >= F.col("tokens") - window_size))
    write_batch(embed_tokens(ends.select("file", "k", "token_id"), lookup, embedding_dim, "k").select("file", "k", "vector"),
                f"{table}/ends", batch_id)
    write_batch(sizes, f"{table}/files", batch_id)


def _newest(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """The rows of each file as it was last rebuilt."""
    rows = read_batches(spark, f"{table}/{name}", schema)
    files = read_batches(spark, f"{table}/files", FILE_ROWS).groupBy("file").agg(F.max("batch").alias("batch"))
    return rows.join(files, ["file", "batch"], "left_semi").drop("batch")


def start_windows_per_file(stream: DataFrame, lookup: DataFrame, table: str, checkpoint: str,
                           window_size: int = 4, embedding_dim: int = 4) -> StreamingQuery:
    """Embedded windows of every file, rebuilt from all of its lines when more of them land."""
    return _start(stream, lambda batch, batch_id: _rebuild_files(
        batch, lookup, table, batch_id, window_size, embedding_dim), checkpoint)


def read_windows_per_file(spark: SparkSession, table: str) -> DataFrame:
    """The windows of every file as last rebuilt."""
    return _newest(spark, table, "windows", WINDOW_ROWS)


# ---- incremental sample preparation ---------------------------------------

def start_prepare_samples(stream: DataFrame, lookup: DataFrame, table: str, checkpoint: str,
                          window_size: int = 4, embedding_dim: int = 4) -> StreamingQuery:
    """Keep what ``read_prepared_samples`` makes the samples of all lines landed so far from.

    Windows are stored by file and place in it. A late file moves the samples of all
    files after it, but only its own windows are written: positions follow from the
    files' sizes, and the few windows that reach from one file into the next from the
    files' first and last tokens.
    """
    return start_windows_per_file(stream, lookup, table, checkpoint, window_size, embedding_dim)


def read_prepared_samples(spark: SparkSession, table: str, window_size: int = 4, batch_size: int = 1000) -> DataFrame:
    """(pos, batch_id, features, label): what a full run over the valid lines landed so far would write."""
    starts = running_sums(_newest(spark, table, "files", FILE_ROWS), ["file"], "tokens", "_first").select("file", "_first")
    inside = _newest(spark, table, "windows", WINDOW_ROWS).join(starts, "file").select(
        (F.col("_first") + F.col("start")).alias("pos"), "features", "label")
    ends = _newest(spark, table, "ends", "file string, k bigint, vector array<double>").join(starts, "file").select(
        (F.col("_first") + F.col("k")).alias("pos"), F.struct((F.col("_first") + F.col("k")).alias("pos"), "file", "vector").alias("_t"))
    # Of the windows over these tokens, those without a gap that begin and end in different files.
    across = sliding_windows(ends, window_size, value_col="_t").where(
        (F.col("target.pos") == F.col("pos") + window_size) & (F.col("target.file") != F.col("context")[0]["file"]))
    samples = inside.unionByName(across.select("pos", F.flatten("context.vector").alias("features"), F.col("target.vector").alias("label")))
    return assign_batches(samples, batch_size).select("pos", "batch_id", "features", "label")


# ---- training history and divergence alerts from shipped logs ---------------

LOG_ROWS = "run_id string, seq bigint, logged_at timestamp, line string, received_at timestamp"


def _merge_log_lines(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    spark = batch.sparkSession
    first = (batch.groupBy("run_id", "seq")
             .agg(F.min(F.struct("received_at", "logged_at", "line")).alias("_r"))
             .select("run_id", "seq", "_r.logged_at", "_r.line", "_r.received_at"))
    earlier = read_batches(spark, f"{table}/lines", LOG_ROWS, before=batch_id)
    fresh = _new_keys(first, earlier, ["run_id", "seq"])
    write_batch(fresh, f"{table}/lines", batch_id)
    return fresh.select("run_id").distinct()


def start_training_history(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert history rows of every run that received lines; late lines re-derive the run."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = materialize(_merge_log_lines(batch, table, batch_id))
        lines = read_batches(spark, f"{table}/lines", LOG_ROWS, before=batch_id + 1)
        history = training_history(lines.join(touched, "run_id"))
        write_batch(history, f"{table}/history", batch_id)
    return _start(stream, merge, checkpoint)


def read_training_history(spark: SparkSession, table: str) -> DataFrame:
    """The newest derivation of every (run_id, seq)."""
    rows = read_batches(spark, f"{table}/history", "run_id string, seq bigint, event string, epoch int, "
                        "iteration bigint, value double, logged_at timestamp")
    latest = rows.groupBy("run_id").agg(F.max("batch").alias("_b"))
    return (rows.join(latest, "run_id").where(F.col("batch") == F.col("_b"))
            .select("run_id", "seq", "event", "epoch", "iteration", "value", "logged_at"))


def start_loss_alerts(stream: DataFrame, table: str, checkpoint: str, factor: float = 2.0) -> StreamingQuery:
    """Alert once per run when its received epoch losses 1..E prove E is its first bad epoch."""
    from slidetrain.plans.log_reports import epoch_divergence

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = materialize(_merge_log_lines(batch, table, batch_id))
        lines = read_batches(spark, f"{table}/lines", LOG_ROWS, before=batch_id + 1).join(
            touched, "run_id")
        history = training_history(lines.drop("received_at")).join(
            lines.select("run_id", "seq", "received_at"), ["run_id", "seq"])
        losses = history.where(F.col("event") == "epoch_loss")
        flagged = epoch_divergence(history, factor)
        first_bad = (flagged.where("bad").groupBy("run_id")
                     .agg(F.min(F.struct("epoch", "loss")).alias("_f"))
                     .select("run_id", F.col("_f.epoch").alias("first_bad_epoch"), F.col("_f.loss").alias("loss_then")))
        prefix = (losses.join(first_bad, "run_id").where(F.col("epoch") <= F.col("first_bad_epoch"))
                  .groupBy("run_id", "first_bad_epoch", "loss_then")
                  .agg(F.countDistinct("epoch").alias("_have"), F.max("received_at").alias("alert_at")))
        proven = prefix.where(F.col("_have") == F.col("first_bad_epoch"))
        done = read_batches(spark, f"{table}/alerts", "run_id string", before=batch_id)
        new_alerts = _new_keys(proven, done, ["run_id"]).select("run_id", "first_bad_epoch", "loss_then", "alert_at")
        write_batch(new_alerts, f"{table}/alerts", batch_id)
    return _start(stream, merge, checkpoint)


def read_loss_alerts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, f"{table}/alerts", "run_id string, first_bad_epoch int, loss_then double, "
                        "alert_at timestamp").drop("batch")


# ---- scoring packed samples as runs write them -----------------------------

def start_score_samples(stream: DataFrame, model: Mlp, table: str, checkpoint: str) -> StreamingQuery:
    """Decode, quarantine damaged records, score ok ones once per (run_id, batch_id, seq)."""
    key = ["run_id", "batch_id", "seq"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(decode_packed_samples(batch, model.inputs, model.outputs))
        write_batch(decoded.where(~F.col("ok")).select(*key, "reason"), f"{table}/quarantine", batch_id)
        scored = score(decoded.where("ok").select(*key, "features", "label"), model).select(*key, "prediction", squared_error().alias("mse"))
        write_batch(scored, f"{table}/scored", batch_id)
    return _start(stream.dropDuplicates(key), merge, checkpoint, stateful=True)


def read_scored_samples(spark: SparkSession, table: str) -> DataFrame:
    rows = read_batches(spark, f"{table}/scored", "run_id string, batch_id bigint, seq bigint, "
                        "prediction array<double>, mse double")
    return rows.select("run_id", "batch_id", "seq", "prediction", "mse")
