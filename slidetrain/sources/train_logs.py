"""Trainer log text -> a table of training events.

Recognised whole-line forms (numbers read as doubles, 'NaN' is NaN):

    Epoch E completed with average loss: L   -> epoch_loss, epoch E, value L
    Score at iteration I is S                -> iteration_score, iteration I, value S
    === Epoch E Start === / === Epoch E End ===  -> epoch_start / epoch_end, epoch E
    Duration: Dms                            -> duration_ms, value D
    Score: S                                 -> epoch_score, value S
    Saving model to: P                       -> saved

An iteration score belongs to the epoch of the run's last 'Epoch E completed'
line before it (by seq); duration and end score to the last End line before
them. Both are found with the blocked carry-forward scan, so a run with
millions of lines never sits in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidetrain.operators.scan import last_before

NUMBER = r"([+-]?(?:NaN|Infinity|[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?))"
EPOCH_LOSS = rf"\AEpoch ([0-9]+) completed with average loss: {NUMBER}\z"
ITERATION_SCORE = rf"\AScore at iteration ([0-9]+) is {NUMBER}\z"
EPOCH_START = r"\A=== Epoch ([0-9]+) Start ===\z"
EPOCH_END = r"\A=== Epoch ([0-9]+) End ===\z"
DURATION = r"\ADuration: ([0-9]+)ms\z"
EPOCH_SCORE = rf"\AScore: {NUMBER}\z"
SAVED = r"\ASaving model to: (.*)\z"

HISTORY_COLUMNS = ["run_id", "seq", "event", "epoch", "iteration", "value", "logged_at"]


def _num(text):
    return (F.when(text.rlike(r"\A[+-]?NaN\z"), F.lit(float("nan")))
            .when(text.rlike(r"\A\+?Infinity\z"), F.lit(float("inf")))
            .when(text == "-Infinity", F.lit(float("-inf")))
            .otherwise(text.try_cast("double")))


def _group(pattern, i):
    return F.regexp_extract(F.col("line"), pattern, i)


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """(run_id, seq, logged_at, event, epoch_here, end_epoch_here, iteration, value)."""
    line = F.col("line")
    event = (F.when(line.rlike(EPOCH_LOSS), "epoch_loss")
             .when(line.rlike(ITERATION_SCORE), "iteration_score")
             .when(line.rlike(EPOCH_START), "epoch_start")
             .when(line.rlike(EPOCH_END), "epoch_end")
             .when(line.rlike(DURATION), "duration_ms")
             .when(line.rlike(EPOCH_SCORE), "epoch_score")
             .when(line.rlike(SAVED), "saved"))
    typed = lines.withColumn("event", event).where(F.col("event").isNotNull())
    e = F.col("event")
    epoch_here = (F.when(e == "epoch_loss", _group(EPOCH_LOSS, 1))
                  .when(e == "epoch_start", _group(EPOCH_START, 1))
                  .when(e == "epoch_end", _group(EPOCH_END, 1))).try_cast("int")
    value = (F.when(e == "epoch_loss", _num(_group(EPOCH_LOSS, 2)))
             .when(e == "iteration_score", _num(_group(ITERATION_SCORE, 2)))
             .when(e == "duration_ms", _group(DURATION, 1).try_cast("double"))
             .when(e == "epoch_score", _num(_group(EPOCH_SCORE, 1))))
    iteration = F.when(e == "iteration_score", _group(ITERATION_SCORE, 1).try_cast("bigint"))
    return typed.select(
        "run_id", "seq", "logged_at", "event",
        epoch_here.alias("epoch_here"),
        F.when(e == "epoch_loss", epoch_here).alias("_loss_epoch"),
        F.when(e == "epoch_end", epoch_here).alias("_end_epoch"),
        iteration.alias("iteration"), value.alias("value"))


def training_history(log_lines: DataFrame) -> DataFrame:
    """One row per distinct (run_id, seq) whose line is a recognised event."""
    lines = log_lines.select("run_id", "seq", "logged_at", "line").distinct()
    typed = classify_log_lines(lines)
    with_loss = last_before(typed, ["run_id"], "seq", "_loss_epoch", "_prev_loss_epoch")
    with_end = last_before(with_loss, ["run_id"], "seq", "_end_epoch", "_prev_end_epoch")
    e = F.col("event")
    epoch = (F.when(e.isin("epoch_loss", "epoch_start", "epoch_end"), F.col("epoch_here"))
             .when(e == "iteration_score", F.col("_prev_loss_epoch"))
             .when(e.isin("duration_ms", "epoch_score"), F.col("_prev_end_epoch")))
    return with_end.select("run_id", "seq", "event", epoch.cast("int").alias("epoch"),
                           "iteration", "value", "logged_at")
