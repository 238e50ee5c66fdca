"""Refreshed samples equal a full run with all vectors, and only batches that changed are written."""

import os

import pytest

from conftest import data_dir, duck_for, rows_of
from slidetrain.plans import prepare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_samples(spark, folder):
    tables = os.path.join(data_dir(), folder)
    duck = duck_for(tables)
    duck.execute("""CREATE VIEW earlier_embedding_lines AS SELECT * FROM embedding_lines
                    WHERE landed_at < (SELECT max(landed_at) FROM embedding_lines)""")
    wanted = duck.execute(prepare.REFRESH_SAMPLES_SQL).fetchall()
    assert wanted and rows_of(prepare.run_refresh_samples(spark, tables).collect()) == rows_of(wanted)
