"""Queries checked against plain Python versions of their rules, on the given tables."""

import math
import os
import re
import struct

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from slidetrain.operators.mlp import load_model
from slidetrain.plans import csv_reports, log_reports, models, prepare, window_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_dir(), request.param)


def _pdf(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").toPandas()


def _unpack(b):
    if b is None or len(b) % 8:
        return None
    return list(struct.unpack(f">{len(b) // 8}d", b))


NUM = r"([+-]?(?:NaN|Infinity|[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?))"


def history_by_hand(lines: pd.DataFrame) -> list[tuple]:
    lines = lines.drop_duplicates(["run_id", "seq"]).sort_values(["run_id", "seq"])
    out = []
    for run, g in lines.groupby("run_id"):
        last_loss_epoch = last_end_epoch = None
        for _, r in g.iterrows():
            line = r["line"]
            row = None
            if m := re.fullmatch(rf"Epoch ([0-9]+) completed with average loss: {NUM}", line):
                row = ("epoch_loss", int(m[1]), None, float(m[2]))
                last_loss_epoch_next = int(m[1])
            elif m := re.fullmatch(rf"Score at iteration ([0-9]+) is {NUM}", line):
                row = ("iteration_score", last_loss_epoch, int(m[1]), float(m[2]))
            elif m := re.fullmatch(r"=== Epoch ([0-9]+) Start ===", line):
                row = ("epoch_start", int(m[1]), None, None)
            elif m := re.fullmatch(r"=== Epoch ([0-9]+) End ===", line):
                row = ("epoch_end", int(m[1]), None, None)
            elif m := re.fullmatch(r"Duration: ([0-9]+)ms", line):
                row = ("duration_ms", last_end_epoch, None, float(m[1]))
            elif m := re.fullmatch(rf"Score: {NUM}", line):
                row = ("epoch_score", last_end_epoch, None, float(m[1]))
            elif re.fullmatch(r"Saving model to: (.*)", line):
                row = ("saved", None, None, None)
            if row:
                out.append((run, r["seq"], row[0], row[1], row[2], row[3], r["logged_at"]))
                if row[0] == "epoch_loss":
                    last_loss_epoch = row[1]
                if row[0] == "epoch_end":
                    last_end_epoch = row[1]
    return out


def test_training_history_and_reports(spark, tables):
    lines = _pdf(spark, tables, "train_log_lines")
    expected = history_by_hand(lines)
    got = log_reports.run_training_history(spark, tables).collect()
    assert rows_of(got) == rows_of(expected)
    h = pd.DataFrame(expected, columns=["run_id", "seq", "event", "epoch", "iteration", "value", "logged_at"])
    loss = h[h.event == "epoch_loss"].sort_values("seq").groupby(["run_id", "epoch"]).last().reset_index()
    # best epoch per run
    best = []
    for run, g in h.groupby("run_id"):
        lg = loss[loss.run_id == run]
        finite = lg[np.isfinite(lg.value.astype(float))]
        b = finite.sort_values(["value", "epoch"]).head(1)
        last = lg.sort_values("epoch").tail(1)
        best.append((run, int((g.event == "epoch_loss").sum()),
                     None if b.empty else int(b.epoch.iloc[0]), None if b.empty else float(b.value.iloc[0]),
                     None if last.empty else int(last.epoch.iloc[0]), None if last.empty else float(last.value.iloc[0]),
                     bool((g.event == "saved").any())))
    assert rows_of(log_reports.run_best_epoch_per_run(spark, tables).collect()) == rows_of(best)
    # diverging runs
    div = []
    for run, lg in loss.groupby("run_id"):
        lg = lg.sort_values("epoch")
        for i, (e, v) in enumerate(zip(lg.epoch, lg.value.astype(float))):
            prev = [x for x in lg.value.astype(float).iloc[:i] if math.isfinite(x)]
            b = min(prev) if prev else None
            if math.isnan(v) or (b is not None and v > 2 * b):
                div.append((run, int(e), v, b))
                break
    assert rows_of(log_reports.run_diverging_runs(spark, tables).collect()) == rows_of(div)


def test_sample_windows_are_true_windows(spark, tables):
    full = {r["pos"]: (tuple(r["context"]), r["target"]) for r in window_reports.run_sliding_windows(spark, tables).collect()}
    sample = window_reports.run_sample_windows(spark, tables).collect()
    n = len(full)
    assert abs(len(sample) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert all(full[r["pos"]] == (tuple(r["context"]), r["target"]) for r in sample)


def test_model_scoring_matches_numpy(spark, tables):
    params = spark.read.parquet(f"{tables}/model_params.parquet")
    samples = csv_reports.run_csv_to_samples(spark, tables).toPandas()
    samples = samples[samples.features.map(len) == 16]
    x = np.array(samples.features.tolist())
    y = np.array(samples.label.tolist())
    for mid in ("csv-16-8-1", "csv-16-32-1"):
        m = load_model(params, mid)
        mse = float(((m.predict(x) - y) ** 2).mean())
        got = {r["model_id"]: r for r in models.run_model_mse(spark, tables).collect()}[mid]
        assert got["n"] == len(x) and abs(got["mse"] - mse) <= 1e-9 * max(1.0, mse)
    worst = models.run_worst_residuals(spark, tables).collect()
    m = load_model(params, "csv-16-8-1")
    se = (m.predict(x)[:, 0] - y[:, 0]) ** 2
    order = sorted(range(len(se)), key=lambda i: (-se[i], samples.pos.iloc[i]))[:100]
    assert [r["pos"] for r in worst] == [int(samples.pos.iloc[i]) for i in order]


def test_csv_export_reads_back(spark, tables):
    from slidetrain.sources.csv_rows import is_numeric_row, to_features_label
    lines = prepare.run_export_samples_csv(spark, tables)
    assert lines.where(~is_numeric_row("line")).count() == 0
    back = to_features_label(lines).select("pos", F.concat("features", "label").alias("read_back"))
    emb = prepare.run_embed_windows(spark, tables)
    finite = F.forall(F.concat("features", "label"), lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    source = emb.where(finite).select("pos", F.concat("features", F.slice("label", 1, 1)).alias("written"))
    joined = source.join(back, "pos", "full_outer")
    assert joined.where(F.col("written").isNull() | F.col("read_back").isNull()).count() == 0
    assert joined.where(F.col("written") != F.col("read_back")).count() == 0


def test_packed_export_round_trips(spark, tables):
    from slidetrain.functions.binary import unpack_doubles
    packed_rows = prepare.run_export_packed_samples(spark, tables)
    back = packed_rows.select("pos", "batch_id", unpack_doubles("features_bin").alias("f"),
                              unpack_doubles("label_bin").alias("l"))
    emb = prepare.run_embed_windows(spark, tables)
    joined = emb.join(back, "pos")
    assert joined.count() == emb.count()
    same_bits = (F.hex(F.col("features").cast("string")) == F.hex(F.col("f").cast("string")))
    assert joined.where(~same_bits | (F.col("batch_id") != F.floor(F.col("pos") / 1000))).count() == 0


def test_loss_curve_and_throughput(spark, tables):
    h = pd.DataFrame(history_by_hand(_pdf(spark, tables, "train_log_lines")),
                     columns=["run_id", "seq", "event", "epoch", "iteration", "value", "logged_at"])
    loss = h[h.event == "epoch_loss"].sort_values("seq").groupby(["run_id", "epoch"]).last().reset_index()
    sc = h[(h.event == "iteration_score") & h.epoch.notna()]
    expected = []
    for _, r in loss.iterrows():
        g = sc[(sc.run_id == r.run_id) & (sc.epoch == r.epoch)]
        fin = g.value[np.isfinite(g.value.astype(float))]
        expected.append((r.run_id, int(r.epoch), float(r.value), len(g),
                         float(fin.mean()) if len(fin) else None,
                         int(g.iteration.max()) if len(g) else None))
    assert rows_of(log_reports.run_loss_curve_per_run(spark, tables).collect()) == rows_of(expected)
    thr = []
    for run, g in h[h.event == "iteration_score"].groupby("run_id"):
        first = g.sort_values("iteration").iloc[0]
        last = g.sort_values("iteration").iloc[-1]
        secs = (last.logged_at - first.logged_at).total_seconds()
        thr.append((run, len(g), int(first.iteration), int(last.iteration), secs,
                    (last.iteration - first.iteration) / secs if secs else None))
    assert rows_of(log_reports.run_training_throughput(spark, tables).collect(), 6) == rows_of(thr, 6)


def test_embedding_reports(spark, tables):
    from slidetrain.plans import embedding_reports as er
    parsed = er.run_parse_embedding_lines(spark, tables).toPandas()
    bits = parsed.embedding.map(lambda v: struct.pack(f">{len(v)}d", *v))
    parsed = parsed.assign(bits=bits)
    expected = []
    for tid, g in parsed.groupby("token_id"):
        if g.bits.nunique() >= 2:
            kept = g.sort_values("pos").embedding.iloc[-1]
            expected.append((tid, len(g), g.bits.nunique(), list(kept)))
    assert rows_of(er.run_embedding_conflicts(spark, tables).collect()) == rows_of(expected)
    latest = parsed.sort_values("pos").groupby("token_id").last().reset_index()
    finite = latest.embedding.map(lambda v: all(math.isfinite(x) for x in v))
    width = latest.embedding.map(len)
    checks = [(int(w), bool(f), int(((width == w) & (finite == f)).sum()),
               int(latest.token_id[(width == w) & (finite == f)].min()))
              for w, f in sorted(set(zip(width, finite)))]
    assert rows_of(er.run_embedding_width_check(spark, tables).collect()) == rows_of(checks)
    good = np.array([v for v, f, w in zip(latest.embedding, finite, width) if f and w == 4])
    dims = [(k, len(good), good[:, k].mean(), good[:, k].std(ddof=1), good[:, k].min(), good[:, k].max())
            for k in range(4)]
    assert rows_of(er.run_embedding_dim_stats(spark, tables).collect(), 8) == rows_of(dims, 8)


def test_window_model_scoring(spark, tables):
    params = spark.read.parquet(f"{tables}/model_params.parquet")
    m = load_model(params, "win-16-8-4")
    emb = prepare.run_embed_windows(spark, tables).toPandas()
    emb = emb[emb.features.map(len) == 16]
    x = np.array(emb.features.tolist())
    pred = m.predict(x)
    got = {r["pos"]: r for r in models.run_predict_next_vectors(spark, tables).collect()}
    assert set(got) == set(emb.pos)
    for i, (pos, lab) in enumerate(zip(emb.pos, emb.label)):
        r = got[pos]
        assert np.allclose(r["prediction"], pred[i], atol=1e-12, equal_nan=True)
        if len(lab) == 4:
            se = float(((np.array(lab) - pred[i]) ** 2).mean())
            assert (math.isnan(se) and math.isnan(r["se"])) or abs(r["se"] - se) <= 1e-12
        else:
            assert r["se"] is None
    ok = emb[emb.label.map(len) == 4]
    ok = ok.assign(batch=ok.pos // 1000,
                   se=[float(((np.array(lab) - m.predict(np.array([f]))[0]) ** 2).mean())
                       for f, lab in zip(ok.features, ok.label)])
    expected = [(int(b), len(g), float(np.mean(g.se.values)), float(np.max(g.se.values))) for b, g in ok.groupby("batch")]
    assert rows_of(models.run_mse_by_batch(spark, tables).collect(), 8) == rows_of(expected, 8)


def test_mse_by_split(spark, tables):
    params = spark.read.parquet(f"{tables}/model_params.parquet")
    s = csv_reports.run_csv_to_samples(spark, tables).toPandas().sort_values("pos")
    cut = math.floor(len(s) * 0.8)
    s = s.assign(split=np.where(s.pos < cut, "train", "validation"))
    s = s[s.features.map(len) == 16]
    expected = []
    for mid in ("csv-16-8-1", "csv-16-32-1"):
        m = load_model(params, mid)
        for split, g in s.groupby("split"):
            err = (m.predict(np.array(g.features.tolist()))[:, 0] - np.array(g.label.tolist())[:, 0]) ** 2
            expected.append((mid, split, len(g), float(err.mean())))
    assert rows_of(models.run_mse_by_split(spark, tables).collect(), 8) == rows_of(expected, 8)


def test_window_sizes_compare_neighbouring_runs_once(spark):
    from slidetrain.plans.window_reports import window_size_sweep
    ids = [1, 2, 1, 2, 3, 1, 2, 1, 2, 3, 3, 3, 3, 1, 1, 2, 1]
    tokens = spark.createDataFrame(list(enumerate(ids)), "pos bigint, token_id int")
    sizes = (1, 2, 3, 5)
    swept = window_size_sweep(tokens, sizes)
    expected = []
    for w in sizes:
        pairs = [tuple(ids[p:p + w + 1]) for p in range(len(ids) - w)]
        expected.append((w, len(pairs), len({p[:-1] for p in pairs}), len(set(pairs)), sum(pairs.count(p) == 1 for p in pairs)))
    assert sorted(map(tuple, swept.collect())) == expected
    # Rows aren't copied for each size before they are counted.
    assert swept._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [ids")[0].count("Generate explode") == 0
