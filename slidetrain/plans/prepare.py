"""Sample preparation: token and embedding text in, batched samples and statistics out.

Layout of an output folder::

    <out>/batch_id=N/part-*.parquet   samples (pos, features, label), one folder per batch
    <out>/_stats/                     one statistics row (JSON) and ``stats.txt``-style text
    <out>/_quarantine/                malformed input lines (quarantine mode)

Readers of ``<out>`` see only the samples: Spark skips folders starting with
``_``. Both inputs are parsed and materialised (checkpointed to the shared
checkpoint folder) before anything under ``<out>`` is touched, so a malformed
line in strict mode, or a missing input, leaves earlier output intact. Every
write replaces what was there, so a rerun after a stop leaves exactly one
clean run's batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.functions.binary import pack_doubles
from slidetrain.functions.numfmt import plain_csv_line
from slidetrain.operators.batches import assign_batches, check_batch_size, dataset_stats, stats_lines
from slidetrain.operators.embed import embed_windows
from slidetrain.operators.ordinal import DEFAULT_BLOCK_ROWS
from slidetrain.plans.refresh import refresh_samples, write_index
from slidetrain.plans.samples import make_samples
from slidetrain.session import read_table, run_dir, table_path
from slidetrain.session import materialize as checkpointed
from slidetrain.sources.embeddings import classify_embedding_lines, embedding_lookup, latest_embeddings
from slidetrain.sources.lines import distinct_lines, read_line_table, unique_lines
from slidetrain.sources.tokens import classify_token_lines, parse_token_lines


@dataclass
class ParsedInputs:
    """Both inputs, ready for ordering and lookup."""
    tokens: DataFrame       # pos, file, line_no, token_id of the valid lines
    bad_tokens: DataFrame   # file, line_no, line, reason of the malformed ones
    embeddings: DataFrame   # file, line_no, token_id, embedding, reason, line (idem)

    def valid_embeddings(self) -> DataFrame:
        return self.embeddings.where(F.col("reason") == "ok").select(
            "file", "line_no", "token_id", "embedding")

    def quarantine(self) -> DataFrame:
        tok = self.bad_tokens.select(F.lit("token_lines").alias("input_table"), "file", "line_no", "line", "reason")
        emb = self.embeddings.where(F.col("reason") != "ok").select(
            F.lit("embedding_lines").alias("input_table"), "file", "line_no", "line", "reason")
        return tok.unionByName(emb)


def parse_inputs(token_lines: DataFrame, embedding_lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> ParsedInputs:
    """Parse every distinct line of both inputs and store the result, the many token lines only as numbered ids."""
    bad = classify_token_lines(token_lines).where(~F.col("valid")).select("file", "line_no", "line", "reason").distinct()
    emb = classify_embedding_lines(unique_lines(embedding_lines))
    emb = emb.select("file", "line_no", "token_id", "embedding", "reason",
                     F.when(F.col("reason") != "ok", F.col("line")).alias("line"))
    return ParsedInputs(parse_token_lines(token_lines, block_rows=block_rows), checkpointed(bad), checkpointed(emb))


def first_malformed(parsed: ParsedInputs):
    bad = parsed.quarantine().limit(1).collect()
    return bad[0] if bad else None


def stats_of(parsed: ParsedInputs, window_size: int, embedding_dim: int, batch_size: int) -> DataFrame:
    n_emb = parsed.valid_embeddings().agg(F.count(F.lit(1)).alias("n"))
    n_tok = parsed.tokens.agg(F.count(F.lit(1)).alias("n"))
    return dataset_stats(n_emb, n_tok, window_size, embedding_dim, batch_size)


def write_stats(stats: DataFrame, path: str) -> None:
    stats.coalesce(1).write.mode("overwrite").json(f"{path}/row")
    stats_lines(stats).coalesce(1).write.mode("overwrite").text(f"{path}/text")


def prepare_samples(spark: SparkSession, token_path: str, embedding_path: str, output_path: str,
                    window_size: int = 4, embedding_dim: int = 4, batch_size: int = 1000,
                    quarantine: bool = False, block_rows: int = DEFAULT_BLOCK_ROWS, input_format: str = "parquet",
                    keep_index: bool = False) -> DataFrame:
    """Run sample preparation into ``output_path`` and return the statistics row.

    Strict mode (``quarantine=False``) fails on the first malformed line of either
    input before writing anything. Quarantine mode sets malformed lines aside in
    ``<out>/_quarantine`` and numbers windows over valid tokens only.
    ``input_format="text"`` reads raw TSV files instead of line tables.
    ``keep_index=True`` keeps what ``refresh.refresh_samples`` needs to bring the
    samples up to date when vectors change.
    """
    check_batch_size(batch_size)
    if window_size < 1:
        raise ValueError("window_size must be at least 1")
    token_lines = read_line_table(spark, token_path, input_format)
    embedding_lines = read_line_table(spark, embedding_path, input_format)
    parsed = parse_inputs(token_lines, embedding_lines, block_rows)
    if not quarantine:
        bad = first_malformed(parsed)
        if bad is not None:
            raise ValueError(f"malformed line in {bad['input_table']}: {bad['file']}:{bad['line_no']} "
                             f"({bad['reason']}); no output was written")
    lookup = latest_embeddings(parsed.valid_embeddings())
    samples = make_samples(parsed.tokens, lookup, window_size, embedding_dim, batch_size,
                           block_rows=block_rows)
    out = output_path.rstrip("/")
    _write_batches(samples, out)
    if keep_index:
        write_index(parsed.tokens.select("pos", "token_id"), lookup, out, window_size, batch_size)
    stats = stats_of(parsed, window_size, embedding_dim, batch_size)
    write_stats(stats, f"{out}/_stats")
    if quarantine:
        parsed.quarantine().write.mode("overwrite").parquet(f"{out}/_quarantine")
    return spark.read.json(f"{out}/_stats/row").select(
        "num_embeddings", "num_tokens", "num_windows", "window_size", "embedding_dim", "num_batches")


SAMPLE_ROWS = "pos bigint, features array<double>, label array<double>, batch_id bigint"


def _write_batches(samples: DataFrame, path: str) -> None:
    """One folder per batch_id, written by one task each; all earlier batches go, whatever the session's overwrite mode."""
    (samples.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(path))


def read_samples(spark: SparkSession, output_path: str) -> DataFrame:
    """Samples written by ``prepare_samples``: (pos, batch_id, features, label)."""
    return spark.read.schema(SAMPLE_ROWS).parquet(output_path).select("pos", "batch_id", "features", "label")


def write_sample_batches(samples: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with one folder per batch_id and summarise what reads back."""
    _write_batches(samples, path)
    return (read_samples(samples.sparkSession, path).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pos").alias("min_pos"),
                 F.max("pos").alias("max_pos")))


def packed_samples(samples: DataFrame, batch_size: int = 1000) -> DataFrame:
    """(pos, batch_id, features_bin, label_bin): vectors as big-endian float64 bytes."""
    return assign_batches(samples, batch_size).select(
        "pos", "batch_id", pack_doubles("features").alias("features_bin"),
        pack_doubles("label").alias("label_bin"))


def csv_sample_lines(samples: DataFrame) -> DataFrame:
    """(pos, line): features then the first label value as plain-decimal CSV.

    Rows with any non-finite value are left out, since the CSV reader would drop them.
    """
    finite = lambda c: F.forall(c, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    ok = finite(F.col("features")) & finite(F.col("label")) & (F.size("label") >= 1)
    return samples.where(ok).select("pos", plain_csv_line("features", F.element_at("label", 1)).alias("line"))


def write_csv_in_order(lines: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write (pos, line) as text files whose name order is pos order (range-partitioned)."""
    n_files = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (lines.repartitionByRange(n_files, "pos").sortWithinPartitions("pos")
     .select("line").write.mode("overwrite").text(path))


# ---- table-level queries -------------------------------------------------

def _paths(tables_dir: str):
    return table_path(tables_dir, "token_lines"), table_path(tables_dir, "embedding_lines")


def _embedded(spark: SparkSession, tables_dir: str, with_unknown=False) -> DataFrame:
    token_lines = read_table(spark, tables_dir, "token_lines")
    embedding_lines = read_table(spark, tables_dir, "embedding_lines")
    return embed_windows(parse_token_lines(token_lines).select("pos", "token_id"), embedding_lookup(embedding_lines), 4, 4)


def run_prepare_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok, emb = _paths(tables_dir)
    out = run_dir(spark, "prepare")
    prepare_samples(spark, tok, emb, out, quarantine=False)
    return read_samples(spark, out)


def run_prepare_samples_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok, emb = _paths(tables_dir)
    out = run_dir(spark, "prepare-quarantine")
    prepare_samples(spark, tok, emb, out, quarantine=True)
    return read_samples(spark, out)


def run_refresh_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples made before the newest embedding file landed, brought up to date with it: those that changed."""
    tok, emb = _paths(tables_dir)
    lines = spark.read.parquet(emb)
    newest = lines.agg(F.max("landed_at")).first()[0]
    earlier, out = run_dir(spark, "earlier-vectors"), run_dir(spark, "refreshed")
    lines.where(F.col("landed_at") < F.lit(newest)).write.parquet(earlier)
    prepare_samples(spark, tok, earlier, out, quarantine=True, keep_index=True)
    return refresh_samples(spark, out, embedding_lookup(lines))


def run_dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics row of a preparation run, as written next to its samples."""
    tok, emb = _paths(tables_dir)
    return prepare_samples(spark, tok, emb, run_dir(spark, "stats"), quarantine=True)


def run_embed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _embedded(spark, tables_dir)


def run_write_sample_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = assign_batches(_embedded(spark, tables_dir), 1000).select("pos", "batch_id", "features", "label")
    return write_sample_batches(samples, run_dir(spark, "batches"))


def run_export_packed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    packed = packed_samples(_embedded(spark, tables_dir), 1000)
    out = run_dir(spark, "packed")
    packed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_export_samples_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = csv_sample_lines(_embedded(spark, tables_dir))
    out = run_dir(spark, "csv")
    lines = checkpointed(lines)
    write_csv_in_order(lines, out)
    return lines


def write_deduplicated_lines(spark: SparkSession, token_lines: DataFrame) -> DataFrame:
    """One row per (file, line_no) with its copies count, written and read back."""
    dedup = distinct_lines(token_lines.select("file", "line_no", "line", "written_at", "landed_at"),
                           copies_col="copies")
    out = run_dir(spark, "dedupe")
    dedup.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("file", "line_no", "line", "written_at", "landed_at", "copies")


# ---- reference SQL (DuckDB), used by the tests -----------------------------

def _embedded_sql(with_batch: bool, with_unknown: bool) -> str:
    from slidetrain.plans.embedding_reports import LATEST_EMBEDDINGS_SQL
    from slidetrain.plans.window_reports import SLIDING_WINDOWS_SQL
    zeros = "[0.0, 0.0, 0.0, 0.0]"
    cols = ["w.pos"]
    if with_batch:
        cols.append("w.pos // 1000 AS batch_id")
    cols.append("flatten([" + ", ".join(f"coalesce(e{i}.embedding, {zeros})" for i in range(4)) + "]) AS features")
    cols.append(f"coalesce(e4.embedding, {zeros}) AS label")
    if with_unknown:
        cols.append("CAST(" + " + ".join(f"(e{i}.embedding IS NULL)::INTEGER" for i in range(5)) + " AS INTEGER) AS unknown")
    joins = " ".join(f"LEFT JOIN lk e{i} ON e{i}.token_id = {'w.context[' + str(i + 1) + ']' if i < 4 else 'w.target'}"
                     for i in range(5))
    return (f"WITH w AS ({SLIDING_WINDOWS_SQL}), lk AS ({LATEST_EMBEDDINGS_SQL})\n"
            f"SELECT {', '.join(cols)} FROM w {joins}")


# Windows of 4 with vectors attached (zeros for unknown ids) and the unknown count.
EMBED_WINDOWS_SQL = _embedded_sql(with_batch=False, with_unknown=True)
# The samples a quarantine-mode preparation run writes (batch size 1000).
PREPARE_SAMPLES_QUARANTINE_SQL = _embedded_sql(with_batch=True, with_unknown=False)

# Samples that differ between a run without the embedding lines that landed last and one with all of them. Printed
# values tell -0.0 from 0.0 and hold NaN equal to itself.
REFRESH_SAMPLES_SQL = f"""
WITH new AS ({PREPARE_SAMPLES_QUARANTINE_SQL}),
old AS ({PREPARE_SAMPLES_QUARANTINE_SQL.replace("FROM embedding_lines", "FROM earlier_embedding_lines")})
SELECT new.pos, new.batch_id, new.features, new.label FROM new JOIN old USING (pos)
WHERE CAST(new.features AS VARCHAR) <> CAST(old.features AS VARCHAR) OR CAST(new.label AS VARCHAR) <> CAST(old.label AS VARCHAR)
"""

WRITE_SAMPLE_BATCHES_SQL = "WITH s AS (" + PREPARE_SAMPLES_QUARANTINE_SQL + """)
SELECT batch_id, count(*) AS rows, min(pos) AS min_pos, max(pos) AS max_pos FROM s GROUP BY batch_id
"""


def _dataset_stats_sql() -> str:
    from slidetrain.plans.embedding_reports import PARSE_EMBEDDING_LINES_SQL
    from slidetrain.plans.token_reports import PARSE_TOKEN_LINES_SQL
    return f"""
WITH e AS ({PARSE_EMBEDDING_LINES_SQL}), t AS ({PARSE_TOKEN_LINES_SQL}),
c AS (SELECT (SELECT count(*) FROM e) AS num_embeddings, (SELECT count(*) FROM t) AS num_tokens)
SELECT num_embeddings, num_tokens, greatest(num_tokens - 4, 0) AS num_windows, 4 AS window_size, 4 AS embedding_dim,
       (greatest(num_tokens - 4, 0) + 999) // 1000 AS num_batches
FROM c
"""


DATASET_STATS_SQL = _dataset_stats_sql()
