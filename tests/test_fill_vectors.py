"""Filled vectors against a walk over the token sequence."""

import os

import numpy as np
import pytest
from slidetrain.plans.embedding_reports import LATEST_EMBEDDINGS_SQL
from slidetrain.plans.fill_vectors import fill_missing_vectors, run_fill_missing_vectors, write_embedding_lines
from slidetrain.sources.embeddings import embedding_lookup


def test_written_lines_are_read_as_vectors(spark, tmp_path):
    tokens = spark.createDataFrame(list(enumerate([1, 7, 2])), "pos bigint, token_id int")
    lookup = spark.createDataFrame([(1, [1e-9, 1.0]), (2, [0.0, 2.0])], "token_id int, embedding array<double>")
    filled = fill_missing_vectors(tokens, lookup, embedding_dim=2)
    assert [tuple(r) for r in filled.collect()] == [(7, 1, 2, [5e-10, 1.5])]
    write_embedding_lines(filled, str(tmp_path / "lines"))
    assert embedding_lookup(spark.read.parquet(str(tmp_path / "lines"))).first().embedding == [5e-10, 1.5]
