"""The corpus stages keep one row of each group of copies, whatever the ids."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_repeated_and_missing_ids(spark):
    # Texts are made up for the test.
    words = [f"w{i}" for i in range(500)]
    a, b, c, d, e = (" ".join(np.random.default_rng(k).choice(words, 300)) for k in range(5))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (3, d), (3, e), (4, e), (5, d.upper()), (None, c.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.without_copies(spark, docs, "")
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert found.columns == docs.columns
    assert order(found.collect()) == order([(1, a), (None, b), (None, c), (3, d), (3, e), (5, d.upper()), (None, c.upper())])
    near = corpus_pipeline.without_near_copies(spark, found, "").collect()
    assert order((r.doc_id, r.text.lower()) for r in near) == order([(1, a), (None, b), (None, c), (3, d), (3, e)])
    again = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert order((r.doc_id, r.text.lower()) for r in again) == order([(1, a), (None, b), (None, c), (3, d), (3, e)])
    mixed = corpus_pipeline.mixed(spark, found.selectExpr("*", "'web' AS source"), "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == set(map(tuple, found.collect()))


def test_documents_without_language_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, none, "").count() == docs.where(r"text rlike '\\p{L}'").count() > 0
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, some, "").collect()}
    given = {r.doc_id: r.lang for r in docs.where(r"text rlike '\\p{L}'").collect()}
    assert found.keys() == given.keys()
    assert all(found[i] == given[i] for i in given if i % 3)
    filled = [i for i in given if i % 3 == 0 and found[i]]
    assert sum(found[i] == given[i] for i in filled) > 0.95 * len(filled) > 0
