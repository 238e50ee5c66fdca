"""Small hand-built inputs, including odd rows, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slidetrain.functions.binary import pack_doubles, unpack_doubles
from slidetrain.operators.embed import embed_windows
from slidetrain.operators.ordinal import dense_positions
from slidetrain.operators.windows import sliding_windows
from slidetrain.plans.csv_reports import split_train_validation
from slidetrain.sources.csv_rows import csv_to_samples, filter_numeric_rows
from slidetrain.sources.embeddings import classify_embedding_lines
from slidetrain.sources.tokens import classify_token_lines, parse_token_lines

T0 = dt.datetime(2026, 1, 1)


def lines_df(spark, lines, file="f.tsv"):
    return spark.createDataFrame([(file, i, l, T0, T0) for i, l in enumerate(lines)],
                                 "file string, line_no bigint, line string, written_at timestamp, landed_at timestamp")


def test_pack_round_trip_and_bytes(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([],)], "a array<double>")
    out = df.select(F.hex(pack_doubles("a")).alias("h"), unpack_doubles(pack_doubles("a")).alias("b")).collect()
    assert out[0]["h"] == "3FF000000000000040000000000000004008000000000000"
    assert out[0]["b"] == [1.0, 2.0, 3.0]
    assert out[1]["h"] == "" and out[1]["b"] == []


def test_unpack_damaged_length_is_null(spark):
    df = spark.createDataFrame([(bytes(7),), (bytes(16),)], "b binary")
    out = df.select(unpack_doubles("b").alias("v")).collect()
    assert out[0]["v"] is None and out[1]["v"] == [0.0, 0.0]


def test_short_sequence_gives_no_windows(spark):
    tokens = spark.createDataFrame([(0, 1), (1, 2)], "pos bigint, token_id int")
    assert sliding_windows(tokens, 3).count() == 0


CSV_CASES = [
    ("1,2,3", [1.0, 2.0], [3.0]),
    ("-.5, +2.0 ,3", [-0.5, 2.0], [3.0]),
    ("1,2,", [1.0], [2.0]),
    ("7", [], [7.0]),
    ("1,,2", None, None), ("1.,2", None, None), ("1e-3,2", None, None), ("NaN,2", None, None),
    ("x,y", None, None), ("numTokens: 4", None, None), ("", None, None), (",", None, None),
]


def test_csv_filter_cases(spark):
    df = spark.createDataFrame([("c.csv", i, c[0]) for i, c in enumerate(CSV_CASES)],
                               "file string, line_no bigint, line string")
    got = {r["pos"]: (r["features"], r["label"]) for r in csv_to_samples(df).collect()}
    kept = [(c[1], c[2]) for c in CSV_CASES if c[1] is not None]
    assert [got[i] for i in range(len(got))] == kept


def test_repeated_lines_count_once(spark):
    df = spark.createDataFrame([("a.csv", 0, "1,2"), ("a.csv", 0, "1,2"), ("a.csv", 1, "3,4")],
                               "file string, line_no bigint, line string")
    assert filter_numeric_rows(df).count() == 2


TOKEN_CASES = [
    ("w\t 7 \tn/a", 7), ("w\t+12\t1", 12), ("w\t-12\t1", -12), ("\t5\t1", 5),
    ("", None), ("w\t7", None), ("w\t7\t", None), ("w\t7\t1\t2", None),
    ("w\t1.5\t1", None), ("w\t2147483648\t1", None), ("w\t12a\t1", None), ("w\t2147483647\t1", 2147483647),
]


def test_token_line_rules(spark):
    got = classify_token_lines(lines_df(spark, [c[0] for c in TOKEN_CASES])).orderBy("line_no").collect()
    assert [r["token_id"] for r in got] == [c[1] for c in TOKEN_CASES]
    assert got[4]["reason"] == "field_count" and got[8]["reason"] == "bad_id"


EMB_CASES = [
    ("1\t[0.5, -1.0E-4]", [0.5, -1.0e-4]), ("2\t0.5,0.25", [0.5, 0.25]), (" 3 \t[1.0,2.0,]", [1.0, 2.0]),
    ("4\t[1.0]\t", [1.0]), ("5\t[]", None), ("6", None), ("7\t[1]\t[2]", None), ("8\t[x]", None),
    ("99999999999\t[1.0]", None), ("9\t[1.0,,2.0]", None), ("", None),
]


def test_embedding_line_rules(spark):
    got = classify_embedding_lines(lines_df(spark, [c[0] for c in EMB_CASES], "e")).orderBy("line_no").collect()
    assert [r["embedding"] for r in got] == [c[1] for c in EMB_CASES]
    reasons = [r["reason"] for r in got]
    assert reasons[4] == "bad_value" and reasons[5] == "field_count" and reasons[8] == "bad_id"


def test_nan_vector_is_valid(spark):
    got = classify_embedding_lines(lines_df(spark, ["1\t[NaN, 1.0]"], "e")).collect()[0]
    assert got["valid"] and got["embedding"][1] == 1.0 and got["embedding"][0] != got["embedding"][0]


@pytest.mark.parametrize("n,train", [(0, 0), (1, 0), (4, 3), (5, 4), (9, 7)])
def test_split_sizes(spark, n, train):
    df = spark.createDataFrame([(i,) for i in range(n)], "pos bigint")
    got = split_train_validation(df).where(F.col("split") == "train").count()
    assert got == train


def test_token_positions_skip_malformed_and_repeats(spark):
    df = lines_df(spark, ["a\t1\t1", "bad", "b\t2\t1", "c\t3\t1"])
    df = df.unionByName(df.where(F.col("line_no") == 0))
    rows = parse_token_lines(df, block_rows=2).orderBy("pos").collect()
    assert [(r["pos"], r["token_id"]) for r in rows] == [(0, 1), (1, 2), (2, 3)]


def test_embed_unknown_count(spark):
    tokens = spark.createDataFrame([(0, 1), (1, 5), (2, 1)], "pos bigint, token_id int")
    lookup = spark.createDataFrame([(1, [1.0, 2.0])], "token_id int, embedding array<double>")
    for rows_per_task in (1, 10):  # at 1 the repeated id is dealt over two tasks
        row = embed_windows(tokens, lookup, 2, 2, rows_per_task=rows_per_task, keep_ids=True).collect()[0]
        assert row["unknown"] == 1 and row["features"] == [1.0, 2.0, 0.0, 0.0]
        assert (row["context"], row["target"], row["label"]) == ([1, 5], 1, [1.0, 2.0])


def test_numbering_many_one_line_files(spark):
    rows = [(f"f{i:05d}", 7 * i % 11) for i in range(5000)] + [("big", n) for n in range(3000)]
    df = spark.createDataFrame(rows, "file string, line_no bigint").repartition(16)
    found = [(r["file"], r["line_no"]) for r in dense_positions(df, ["file"], "line_no").orderBy("pos").collect()]
    assert found == sorted(rows)
    assert [r["pos"] for r in dense_positions(df, ["file"], "line_no").orderBy("pos").collect()] == list(range(8000))
    assert dense_positions(df.where("false"), ["file"], "line_no").count() == 0


def test_text_files_get_exact_line_numbers(spark, tmp_path):
    from slidetrain.sources.lines import read_text_lines
    expected = []
    for k in range(3):
        d = tmp_path / f"part{k}"
        d.mkdir()
        lines = [f"w{k}_{i}\t{i % 17}\t{i}" for i in range(2000 + 500 * k)] + ["", "odd line"]
        (d / "data.tsv").write_text("\n".join(lines) + "\n")
        expected += [(str(d / "data.tsv"), i, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    def local(uri):
        return "/" + uri.split(":", 1)[1].lstrip("/")
    assert sorted((local(r["file"]), r["line_no"], r["line"]) for r in got) == sorted(expected)


def test_csv_export_composes_with_text_training_reader(spark, tmp_path):
    from slidetrain.plans.prepare import csv_sample_lines, write_csv_in_order
    from slidetrain.sources.csv_rows import csv_to_samples
    from slidetrain.sources.lines import read_text_lines
    samples = spark.createDataFrame(
        [(i, [0.5 * i, -1e-5, 1e20, -0.0], [float(i), 2.0]) for i in range(30)] +
        [(30, [float("nan"), 1.0, 1.0, 1.0], [1.0, 1.0])],  # a non-finite row is left out
        "pos bigint, features array<double>, label array<double>")
    lines = csv_sample_lines(samples)
    write_csv_in_order(lines, str(tmp_path / "csv"))
    back = csv_to_samples(read_text_lines(spark, str(tmp_path / "csv"))).orderBy("pos").collect()
    assert len(back) == 30
    assert [r["label"][0] for r in back] == [float(i) for i in range(30)]
    assert back[3]["features"] == [1.5, -1e-5, 1e20, 0.0]
