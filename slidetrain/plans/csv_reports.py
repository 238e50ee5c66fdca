"""Numeric CSV training rows: filtering, samples, ordered split and label statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.functions.text import is_blank
from slidetrain.operators.batches import STATS_NAMES
from slidetrain.session import read_table
from slidetrain.sources.csv_rows import (csv_to_samples, filter_numeric_rows, is_numeric_row,
                                         numeric_fields)
from slidetrain.sources.lines import unique_lines


def split_train_validation(samples: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Add split: 'train' for pos < floor(n * fraction) (double precision), else 'validation'.

    n comes from a one-row count broadcast to every task, so the split stays a
    narrow projection over rows already in place.
    """
    n = samples.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(train_fraction)))
    return (samples.crossJoin(F.broadcast(n))
            .withColumn("split", F.when(F.col("pos") < cut, F.lit("train")).otherwise(F.lit("validation")))
            .drop("_n"))


def csv_reject_report(training_rows: DataFrame) -> DataFrame:
    """Per file: distinct lines, kept, dropped, blank drops, modal kept width, off-width kept lines."""
    lines = unique_lines(training_rows)
    marked = lines.select(
        "file", is_numeric_row("line").alias("_kept"), is_blank("line").alias("_blank"),
        (F.size(numeric_fields("line")) - 1).cast("int").alias("_width"))
    per_file = marked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_kept").cast("int")).cast("bigint").alias("kept"),
        F.sum((~F.col("_kept")).cast("int")).cast("bigint").alias("dropped"),
        F.sum((~F.col("_kept") & F.col("_blank")).cast("int")).cast("bigint").alias("blank"))
    widths = (marked.where("_kept").groupBy("file", "_width").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("file").agg(F.max(F.struct("_n", (-F.col("_width")).alias("_negw"))).alias("_top"),
                                   F.sum("_n").alias("_kept_total"))
              .select("file", (-F.col("_top._negw")).cast("int").alias("modal_width"),
                      (F.col("_kept_total") - F.col("_top._n")).cast("bigint").alias("off_width")))
    return (per_file.join(widths, "file", "left")
            .select("file", "lines", "kept", "dropped", "blank", "modal_width",
                    F.when(F.col("kept") > 0, F.coalesce("off_width", F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("off_width")))


def label_quantiles(samples: DataFrame, qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                    accuracy: int = 100_000) -> DataFrame:
    """Approximate label quantiles (Greenwald-Khanna summaries merged across tasks).

    Rank error is at most n / accuracy; every value returned occurs in the data.
    """
    label = F.element_at("label", 1)
    arr = samples.agg(F.percentile_approx(label, [float(q) for q in qs], accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def label_baseline_mse(split: DataFrame) -> DataFrame:
    """Per split: n, its own mean label, the train-split mean and the MSE of predicting it."""
    label = F.element_at("label", 1)
    m = split.where(F.col("split") == "train").agg(F.avg(label).alias("baseline"))
    return (split.crossJoin(F.broadcast(m))
            .groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("label_mean"),
                 F.first("baseline").alias("baseline"),
                 F.avg(F.pow(label - F.col("baseline"), 2)).alias("mse")))


def sample_content_duplicates(split: DataFrame) -> DataFrame:
    """Sample contents (features and label) found at two or more positions, by split."""
    return (split.groupBy("features", "label")
            .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("positions"),
                 F.sum((F.col("split") == "train").cast("int")).cast("bigint").alias("in_train"),
                 F.sum((F.col("split") == "validation").cast("int")).cast("bigint").alias("in_validation"))
            .where(F.col("positions") >= 2)
            .select("first_pos", "positions", "in_train", "in_validation"))


def parse_stats_files(lines: DataFrame, batch_size: int = 1000) -> DataFrame:
    """One row per ``.../stats.txt`` file with the six run statistics and a consistency flag."""
    stats = unique_lines(lines).where(F.col("file").endswith("/stats.txt"))
    pattern = r"\A([^:]*): ([0-9]+)\z"
    parsed = stats.select("file", "line_no",
                          F.regexp_extract("line", pattern, 1).alias("name"),
                          F.when(F.col("line").rlike(pattern),
                                 F.regexp_extract("line", pattern, 2).try_cast("bigint")).alias("value"))
    named = parsed.where(F.col("value").isNotNull())
    aggs = [F.max(F.when(F.col("name") == name, F.struct("line_no", "value"))).alias(col)
            for name, col in STATS_NAMES]
    files = stats.select("file").distinct()
    per_file = named.groupBy("file").agg(*aggs)
    out = files.join(per_file, "file", "left").select(
        "file", *[F.col(f"{col}.value").alias(col) for _, col in STATS_NAMES])
    expect_windows = F.greatest(F.col("num_tokens") - F.col("window_size"), F.lit(0))
    expect_batches = F.floor((F.col("num_windows") + F.lit(batch_size - 1)) / F.lit(batch_size))
    consistent = F.when(F.col("num_windows").isNotNull() & F.col("num_tokens").isNotNull()
                        & F.col("window_size").isNotNull() & F.col("num_batches").isNotNull(),
                        (F.col("num_windows") == expect_windows) & (F.col("num_batches") == expect_batches))
    return out.withColumn("consistent", consistent)


# ---- table-level queries -------------------------------------------------

def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_to_samples(read_table(spark, tables_dir, "training_rows"))


def run_filter_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_numeric_rows(read_table(spark, tables_dir, "training_rows"))


def run_csv_to_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _samples(spark, tables_dir)


def run_csv_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_reject_report(read_table(spark, tables_dir, "training_rows"))


def run_split_train_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_train_validation(_samples(spark, tables_dir)).select("pos", "split")


def run_approx_label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_quantiles(_samples(spark, tables_dir))


def run_label_baseline_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_baseline_mse(split_train_validation(_samples(spark, tables_dir)))


def run_sample_content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_content_duplicates(split_train_validation(_samples(spark, tables_dir)))


def run_parse_stats_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stats_files(read_table(spark, tables_dir, "training_rows"))


# ---- reference SQL (DuckDB), used by the tests -----------------------------

# Kept numeric CSV lines: every field (trailing empty fields dropped) a plain decimal.
FILTER_NUMERIC_ROWS_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM training_rows),
f AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM l)
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS pos, file, line_no, line
FROM f
WHERE list_bool_and(list_transform(fs, lambda x: regexp_matches(x, '^[\x00-\x20]*[-+]?[0-9]*\.?[0-9]+[\x00-\x20]*$')))
"""

CSV_TO_SAMPLES_SQL = "WITH k AS (" + FILTER_NUMERIC_ROWS_SQL + r"""),
v AS (SELECT pos, list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
        lambda x: CAST(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS vs FROM k)
SELECT pos, vs[1:len(vs) - 1] AS features, [vs[len(vs)]] AS label FROM v
"""

SPLIT_TRAIN_VALIDATION_SQL = "WITH s AS (" + CSV_TO_SAMPLES_SQL + """)
SELECT pos, CASE WHEN pos < floor((SELECT count(*) FROM s) * 0.8) THEN 'train' ELSE 'validation' END AS split
FROM s
"""

LABEL_BASELINE_MSE_SQL = "WITH s AS (" + CSV_TO_SAMPLES_SQL + """),
p AS (SELECT pos, label[1] AS y,
             CASE WHEN pos < floor((SELECT count(*) FROM s) * 0.8) THEN 'train' ELSE 'validation' END AS split
      FROM s),
m AS (SELECT avg(y) AS baseline FROM p WHERE split = 'train')
SELECT split, count(*) AS n, avg(y) AS label_mean, any_value(baseline) AS baseline, avg((y - baseline) ^ 2) AS mse
FROM p, m GROUP BY split
"""

CSV_REJECT_REPORT_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM training_rows),
f AS (SELECT file, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fs FROM l),
k AS (
  SELECT file,
         list_bool_and(list_transform(fs, lambda x: regexp_matches(x, '^[\x00-\x20]*[-+]?[0-9]*\.?[0-9]+[\x00-\x20]*$'))) AS kept,
         regexp_matches(line, '^[\x00-\x20]*$') AS blank, len(fs) - 1 AS width
  FROM f
), per AS (
  SELECT file, count(*) AS lines, count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE NOT kept) AS dropped,
         count(*) FILTER (WHERE NOT kept AND blank) AS blank
  FROM k GROUP BY file
), wc AS (SELECT file, width, count(*) AS n FROM k WHERE kept GROUP BY ALL),
top AS (SELECT file, arg_max(width, n * 4294967296 - width) AS modal_width, CAST(sum(n) - max(n) AS BIGINT) AS off_width
        FROM wc GROUP BY file)
SELECT file, lines, kept, dropped, blank, modal_width, coalesce(off_width, 0) AS off_width
FROM per LEFT JOIN top USING (file)
"""

PARSE_STATS_FILES_SQL = """
WITH l AS (SELECT DISTINCT file, line_no, line FROM training_rows WHERE suffix(file, '/stats.txt')),
p AS (
  SELECT file, line_no, regexp_extract(line, '^([^:]*): ([0-9]+)$', 1) AS name,
         TRY_CAST(regexp_extract(line, '^([^:]*): ([0-9]+)$', 2) AS BIGINT) AS value
  FROM l WHERE regexp_matches(line, '^([^:]*): ([0-9]+)$')
), a AS (
  SELECT file,
    arg_max(value, line_no) FILTER (WHERE name = 'numEmbeddings' AND value IS NOT NULL) AS num_embeddings,
    arg_max(value, line_no) FILTER (WHERE name = 'numTokens' AND value IS NOT NULL) AS num_tokens,
    arg_max(value, line_no) FILTER (WHERE name = 'numWindows' AND value IS NOT NULL) AS num_windows,
    arg_max(value, line_no) FILTER (WHERE name = 'windowSize' AND value IS NOT NULL) AS window_size,
    arg_max(value, line_no) FILTER (WHERE name = 'embeddingDim' AND value IS NOT NULL) AS embedding_dim,
    arg_max(value, line_no) FILTER (WHERE name = 'numBatches' AND value IS NOT NULL) AS num_batches
  FROM p GROUP BY file
)
SELECT f.file, num_embeddings, num_tokens, num_windows, window_size, embedding_dim, num_batches,
  CASE WHEN num_windows IS NULL OR num_tokens IS NULL OR window_size IS NULL OR num_batches IS NULL THEN NULL
       ELSE num_windows = greatest(num_tokens - window_size, 0) AND num_batches = (num_windows + 999) // 1000 END
       AS consistent
FROM (SELECT DISTINCT file FROM l) f LEFT JOIN a USING (file)
"""
