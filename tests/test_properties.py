"""Property tests: distributed ordering and windows agree with plain Python lists."""

from hypothesis import given, settings
from hypothesis import strategies as st

from slidetrain.operators.ordinal import dense_positions
from slidetrain.operators.windows import sliding_windows
from slidetrain.sources.tokens import classify_token_lines, valid_token_id


@settings(max_examples=12, deadline=None)
@given(tokens=st.lists(st.integers(-5, 5), max_size=40), w=st.integers(1, 5), block=st.integers(1, 7))
def test_sliding_windows_match_lists(spark, tokens, w, block):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "pos bigint, token_id int")
    got = sorted((r["pos"], tuple(r["context"]), r["target"])
                 for r in sliding_windows(df, w, block_rows=block).collect())
    expected = [(p, tuple(tokens[p:p + w]), tokens[p + w]) for p in range(max(len(tokens) - w, 0))]
    assert got == expected


@settings(max_examples=12, deadline=None)
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "b", "é", "B"]), st.integers(0, 50)), unique=True,
                     max_size=40), block=st.integers(1, 9))
def test_dense_positions_match_sorted_order(spark, keys, block):
    df = spark.createDataFrame(keys or [("x", 0)], "file string, line_no bigint")
    if not keys:
        df = df.limit(0)
    got = sorted((r["pos"], r["file"], r["line_no"])
                 for r in dense_positions(df, ["file"], "line_no", block_rows=block).collect())
    order = sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
    assert got == [(i, f, l) for i, (f, l) in enumerate(order)]


def test_stored_rows_are_numbered_without_a_copy(spark):
    from slidetrain.operators.ordinal import dense_positions
    rows = spark.range(50).where("id % 3 > 0").withColumnRenamed("id", "at")
    found = dense_positions(rows, [], "at", block_rows=8, stored=True).orderBy("at").collect()
    assert [tuple(r) for r in found] == [(at, n) for n, at in enumerate(i for i in range(50) if i % 3)]


def test_copies_are_numbered_once(spark):
    rows = spark.range(60).selectExpr("id % 30 AS line_no", "'a' AS file").union(spark.range(5).selectExpr("id AS line_no", "'b' AS file"))
    found = dense_positions(rows, ["file"], "line_no", block_rows=8, copies=True).orderBy("pos").collect()
    assert [(r.pos, r.file, r.line_no) for r in found] == [(n, *(("a", n) if n < 30 else ("b", n - 30))) for n in range(35)]


@settings(max_examples=25, deadline=None)
@given(lines=st.lists(st.text(st.sampled_from("\t\t\t 127+-x\n\x00\x1fé ٣"), max_size=14), min_size=30, max_size=60))
def test_ids_are_those_of_valid_lines(spark, lines):
    lines += ["w\t2147483647\t1", "w\t2147483648\t1", "\t-7\tx\t\t", "w\t 7 \t \t", "w\t7", "w\t7\t\t", "w\t7\t1\t1", "", "w\t7\n\t1\n", "w\t7\t1\n"]
    rows = classify_token_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select(
        "line", "token_id", valid_token_id("line").alias("found")).collect()
    assert [r for r in rows if r.token_id != r.found] == []
    assert any(r.found is not None for r in rows)
