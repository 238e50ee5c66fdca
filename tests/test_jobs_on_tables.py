"""Jobs without reference SQL, on the given tables: what their results must hold."""

import os
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir, duck_for
from slidetrain.plans import csv_reports, window_reports
from slidetrain.plans.csv_reports import CSV_TO_SAMPLES_SQL
from slidetrain.plans.window_reports import SLIDING_WINDOWS_SQL


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def samples(tables):
    return [(r[0], r[1], r[2]) for r in duck_for(tables).execute(f"SELECT pos, features, label FROM ({CSV_TO_SAMPLES_SQL}) ORDER BY pos").fetchall()]


def label_variance(samples):
    return np.var([y[0] for _, x, y in samples[int(len(samples) * 0.8):] if len(x) == 16])


def test_approximate_and_repeated_counts(spark, tables, samples):
    exact = duck_for(tables).execute(f"SELECT count(*) FROM (SELECT DISTINCT context, target FROM ({SLIDING_WINDOWS_SQL}))").fetchone()[0]
    assert window_reports.run_approx_distinct_windows(spark, tables).first().distinct_windows == pytest.approx(exact, rel=0.05)
    places = defaultdict(list)
    for pos, x, y in samples:
        places[tuple(x), tuple(y)].append(pos < int(len(samples) * 0.8))
    firsts = sorted((len(trains), sum(trains), len(trains) - sum(trains)) for trains in places.values() if len(trains) > 1)
    found = csv_reports.run_sample_content_duplicates(spark, tables).collect()
    assert firsts and sorted(tuple(r)[1:] for r in found) == firsts
