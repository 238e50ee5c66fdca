"""The factorisation machine against a sum over all pairs, and its accuracy on held-out texts. All texts are made up."""

import numpy as np
import pytest

from slidetrain.llm import quality

WORDS = "the of and river stone light seven about under green paper winter".split()


def text(rng, good):
    words = rng.choice(WORDS, rng.integers(20, 200))
    if good:
        return "\n".join(" ".join(words[i:i + 9]) + "." for i in range(0, len(words), 9))
    return [" ".join(f"{w}!!".upper() for w in words), " ".join(np.repeat(words[:4], 30)), " | ".join(words)][rng.integers(3)]


def test_score_counts_every_pair():
    rng = np.random.default_rng(1)
    size = quality.WORD_SLOTS + quality.STATS + quality.META_SLOTS
    model = {"bias": 0.1, "weights": rng.normal(0, 0.1, size), "vectors": rng.normal(0, 0.1, (size, 3)),
             "center": np.zeros(size), "scale": np.ones(size)}
    slots, values = quality.features("Seven green stones | seven", ["source=web"])
    values = values.clip(-5, 5)
    raw = 0.1 + sum(model["weights"][i] * v for i, v in zip(slots, values))
    raw += sum(values[a] * values[b] * (model["vectors"][slots[a]] @ model["vectors"][slots[b]])
               for a in range(len(slots)) for b in range(a))
    assert quality.score_text("Seven green stones | seven", ["source=web"], model) == pytest.approx(1 / (1 + np.exp(-raw)))


def test_held_out_texts(spark):
    rng = np.random.default_rng(2)
    rows = [(i, text(rng, i % 4 > 0), "web" if i % 2 else None, i, 0.5) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, slots double").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (9999, 1)], "doc_id long, good int")
    model = quality.fit_quality(docs, labels, ("source", "n_chars"))
    found = quality.quality_scores(docs, model, ("source", "n_chars")).where("doc_id >= 400").collect()
    assert len(found) == 200 and found[0].slots == 0.5
    assert np.mean([(r.quality >= quality.GOOD) == (r.doc_id % 4 > 0) for r in found]) > 0.95


def test_odd_rows(spark):
    odd = [(1, None), (1, None), (None, ""), (2, " \t\n"), (3, "퟿😀"), (4, "word " * 500_000), (4, "x" * 2_000_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, good int")
    for labels in (none, spark.createDataFrame([(3, 1), (3, 0), (4, 0), (None, 1)], "doc_id long, good int")):
        found = quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()
        assert len(found) == len(odd) and all(0 <= r.quality <= 1 for r in found)
    assert quality.quality_scores(docs.limit(0), quality.fit_quality(docs.limit(0), none)).count() == 0
