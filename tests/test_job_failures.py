"""Failure modes of the jobs: they fail early and leave earlier output untouched."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from slidetrain.plans.prepare import prepare_samples, read_samples

T0 = dt.datetime(2026, 1, 1)


def write_lines(spark, path, lines):
    spark.createDataFrame([("f", i, l, T0, T0) for i, l in enumerate(lines)],
                          "file string, line_no bigint, line string, written_at timestamp, landed_at timestamp"
                          ).write.mode("overwrite").parquet(path)


@pytest.fixture()
def inputs(spark, tmp_path):
    tok = str(tmp_path / "tokens")
    emb = str(tmp_path / "embeddings")
    write_lines(spark, tok, [f"w\t{i % 3}\t1" for i in range(12)])
    write_lines(spark, emb, ["0\t[0.5, 0.5]", "1\t[1.0, 1.0]"])
    return tok, emb


def test_missing_input_leaves_output(spark, tmp_path, inputs):
    tok, emb = inputs
    out = str(tmp_path / "out")
    prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=4)
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        prepare_samples(spark, str(tmp_path / "nowhere"), emb, out)
    assert sorted(os.listdir(out)) == before
    assert read_samples(spark, out).count() == 10


def test_strict_mode_fails_before_writing(spark, tmp_path, inputs):
    tok, emb = inputs
    out = str(tmp_path / "out")
    prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=4)
    # a deliberately malformed token line (two fields)
    write_lines(spark, tok, [f"w\t{i % 3}\t1" for i in range(12)] + ["broken\t1"])
    with pytest.raises(ValueError, match="malformed"):
        prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=4)
    assert read_samples(spark, out).count() == 10
    stats = prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=4,
                            quarantine=True).collect()[0]
    assert (stats["num_tokens"], stats["num_windows"], stats["num_batches"]) == (12, 10, 3)
    assert spark.read.parquet(f"{out}/_quarantine").count() == 1


def test_rerun_with_smaller_output_removes_stale_batches(spark, tmp_path, inputs):
    tok, emb = inputs
    out = str(tmp_path / "out")
    prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=1)
    assert read_samples(spark, out).select("batch_id").distinct().count() == 10
    prepare_samples(spark, tok, emb, out, window_size=2, embedding_dim=2, batch_size=4)
    assert sorted(r["batch_id"] for r in read_samples(spark, out).select("batch_id").distinct().collect()) == [0, 1, 2]
