"""Files that land in parts, empty results and repeated runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from slidetrain.plans.prepare import prepare_samples, read_samples, write_sample_batches
from slidetrain.session import materialize, run_dir
from slidetrain.streaming import jobs

TOKENS = "file string, line_no bigint, line string, written_at timestamp, landed_at timestamp"
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def token_rows(numbers, hours=0):
    return [("a.tsv", n, f"w{n}\t{n}\t1", NOON, NOON + dt.timedelta(hours=hours)) for n in numbers]


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame([(n, [float(n)] * 4) for n in range(6)], "token_id int, embedding array<double>")


def land(spark, rows, landing, start):
    spark.createDataFrame(rows, TOKENS).coalesce(1).write.mode("append").parquet(landing)
    start(spark.readStream.schema(TOKENS).parquet(landing)).awaitTermination()


def test_file_in_two_parts_gives_all_windows(spark, lookup):
    out, landing = run_dir(spark, "parts"), run_dir(spark, "landing")
    for part in (range(6), range(6, 12)):
        land(spark, token_rows(part), landing, lambda s: jobs.start_windows_per_file(s, lookup, out, f"{out}/checkpoint"))
    assert sorted(r.start for r in jobs.read_windows_per_file(spark, out).collect()) == list(range(8))


def test_old_arrivals_count_once(spark, lookup):
    out, landing = run_dir(spark, "rate"), run_dir(spark, "landing")
    for rows in (token_rows(range(4, 8), hours=9), token_rows(range(4)), token_rows(range(2))):
        land(spark, rows, landing, lambda s: jobs.start_unknown_rate(s, lookup, out, f"{out}/checkpoint"))
    found = sorted(tuple(r)[1:] for r in jobs.read_unknown_rate(spark, out).collect())
    assert found == [(4, 0, 0.0), (4, 2, 0.5)]


def test_four_tokens_give_no_samples_and_replace_earlier_ones(spark, tmp_path):
    tokens, vectors, out = (str(tmp_path / n) for n in ("tokens", "vectors", "out"))
    spark.createDataFrame([("v", 0, "1\t[1.0, 2.0, 3.0, 4.0]", NOON)],
                          "file string, line_no bigint, line string, landed_at timestamp").write.parquet(vectors)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for n, rows in ((9, 5), (4, 0)):
            spark.createDataFrame(token_rows(range(n)), TOKENS).write.mode("overwrite").parquet(tokens)
            prepare_samples(spark, tokens, vectors, out)
            assert read_samples(spark, out).count() == rows
        assert write_sample_batches(read_samples(spark, out), str(tmp_path / "batches")).count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_samples_of_files_in_any_order_equal_a_full_run(spark, lookup):
    files = {"b": range(3, 12), "a": range(2), "d": range(6), "c": range(1), "bb": range(2, 5)}  # some shorter than a window
    rows = {f: [(f, n, f"w\t{(3 * n + len(f)) % 7}\t1", NOON, NOON) for n in numbers] for f, numbers in files.items()}
    out, landing = run_dir(spark, "samples"), run_dir(spark, "landing")
    sequence = []
    for f in ("d", "b", "a", "bb", "c"):
        land(spark, rows[f] + rows["d"][:2], landing, lambda s: jobs.start_prepare_samples(s, lookup, out, f"{out}/checkpoint"))
        sequence = [r for g in sorted(rows) if g in sequence or g == f for r in [g]]
        vectors = [[float(i)] * 4 if (i := int(r[2].split("\t")[1])) < 6 else [0.0] * 4 for g in sequence for r in rows[g]]
        found = {r.pos: (r.features, r.label) for r in jobs.read_prepared_samples(spark, out).collect()}
        assert found == {p: (sum(vectors[p:p + 4], []), vectors[p + 4]) for p in range(len(vectors) - 4)}


def test_no_samples_yet(spark, lookup):
    out, landing = run_dir(spark, "samples"), run_dir(spark, "landing")
    land(spark, token_rows(range(3)), landing, lambda s: jobs.start_prepare_samples(s, lookup, out, f"{out}/checkpoint"))
    assert jobs.read_prepared_samples(spark, out).collect() == []


def test_lateness_within_one_batch(spark):
    hours = {"a": (9, 9), "b": (5, 10), "c": (8, 10), "d": (5, 9)}  # hours written and landed; b was written 4 hours before a, which landed earlier
    rows = [(f, 0, "w\t1\t1", NOON + dt.timedelta(hours=w), NOON + dt.timedelta(hours=n)) for f, (w, n) in hours.items()]
    out, landing = run_dir(spark, "hourly"), run_dir(spark, "landing")
    land(spark, rows, landing, lambda s: jobs.start_token_counts_hourly(s, out, f"{out}/checkpoint"))
    assert [r.file for r in jobs.read_dropped_files(spark, out).collect()] == ["b"]


def test_lines_of_many_batches_are_merged_without_keeping_their_keys_in_memory(spark, lookup, tmp_path):
    table, rate, landing = str(tmp_path / "merged"), str(tmp_path / "rate"), run_dir(spark, "landing")
    for rows in (token_rows(range(4)), token_rows(range(2, 6), hours=1), token_rows([3], hours=2)):
        spark.createDataFrame(rows, TOKENS).coalesce(1).write.mode("append").parquet(landing)
        for start in (lambda s: jobs.start_dedupe_token_lines(s, table, f"{table}-checkpoint"),
                      lambda s: jobs.start_unknown_rate(s, lookup, rate, f"{rate}-checkpoint")):
            start(spark.readStream.schema(TOKENS).parquet(landing)).awaitTermination()
    found = {r.line_no: (r.copies, r.landed_at.hour - NOON.hour) for r in jobs.read_dedupe_token_lines(spark, table).select(
        "line_no", "copies", "landed_at").collect()}
    assert {n: copies for n, (copies, _) in found.items()} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 1, 5: 1}
    assert found[3][1] - found[2][1] == found[2][1] - found[0][1] == 1
    assert sum(r.tokens for r in jobs.read_unknown_rate(spark, rate).collect()) == 6
    assert not list(tmp_path.glob("*-checkpoint/state/*"))


def test_tokens_stay_in_the_tasks_that_read_them(spark):
    lines = spark.range(80).selectExpr("'a' file", "id line_no", "concat('w\t', id % 7, '\t1') line", "timestamp'2026-01-01' written_at").repartition(7)
    # One name, which Spark takes for many.
    files = materialize(spark.range(3_000_000).where("id = 0").select(F.lit("a").alias("file")).coalesce(1))
    tokens = jobs._tokens_of(lines, files)
    assert tokens.count() == 80
    assert tokens.rdd.getNumPartitions() == 7


def test_unknown_rate_merges_parsed_lines(spark, lookup, tmp_path, monkeypatch):
    landing, out, merged, new_lines = str(tmp_path / "landing"), str(tmp_path / "out"), [], jobs._new_lines
    monkeypatch.setattr(jobs, "_new_lines", lambda ids, *rest: (merged.append(ids.columns), new_lines(ids, *rest))[1])
    for part in ([4, 5, 6], [4, 4, 7]):
        land(spark, token_rows(part), landing, lambda s: jobs.start_unknown_rate(s, lookup, out, f"{out}/checkpoint"))
    assert merged == [["file", "line_no", "landed_at", "token_id"]] * 2
    assert [tuple(r)[1:] for r in jobs.read_unknown_rate(spark, out).collect()] == [(4, 2, 0.5)]
