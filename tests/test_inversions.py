"""Counts of rows out of order against a comparison of all pairs."""

import random

import pytest

from slidetrain.operators.inversions import count_inversions


@pytest.mark.parametrize("n", [0, 1, 2, 90, 401])
def test_count_inversions(spark, n):
    other = random.Random(n).sample(range(n), n)
    table = spark.createDataFrame(list(enumerate(other)), "by_name long, by_time long").repartition(3)
    found = {r.by_name: r.overtaken for r in count_inversions(table, "by_name", "by_time", "overtaken").collect()}
    assert found == {i: sum(other[j] < other[i] for j in range(i + 1, n)) for i in range(n)}
