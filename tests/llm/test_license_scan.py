"""Licence notices are found and named; look-alikes are left alone."""

import pytest

from slidetrain.llm.license_scan import documents_licenses, fit_notices, scan_licenses

LINES = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
         "Licensed under the Apache License, Version 2.0.": "apache-2.0",
         "This work is licensed under the GNU General Public License, version 3.": "gpl"}


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in documents_licenses(spark, sf001).collect():
        lines = texts[row.doc_id].split("\n")
        assert [(n.line, n.family) for n in row.notices] == [(i, LINES[t]) for i, t in enumerate(lines) if t in LINES]


@pytest.fixture(scope="module")
def model(spark, sf001):
    return fit_notices(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_odd_rows(spark, model):
    # Made up for the test.
    texts = [None, "", "\n\n", "You can rent a car without a license.\nThe general public met.",
             "x\nThis project is licensed under the terms of the MIT license.", "Licensed under the Frobnicate License, edition 7."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    found = {r.doc_id: [(n.line, n.family) for n in r.notices] for r in scan_licenses(docs, model).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: [(1, "mit")], 5: [(0, "unknown")]}
    assert scan_licenses(docs.where("false"), fit_notices(docs.where("false"))).count() == 0


def families(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [n.family for n in r.notices] for r in scan_licenses(docs, model).collect()}


def test_notices_of_many_families(spark, model):
    texts = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights": "cc0",
        "This program is made available under the terms of the Eclipse Public License 2.0": "epl",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications": "zlib",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "This program is available under the terms of the Common Development and Distribution License.": "unknown",
        "This software is licensed under the European Union Public Licence 1.2.": "unknown"}
    assert families(spark, model, texts) == {i: [family] for i, family in enumerate(texts.values())}


def test_several_notices_in_a_line(spark, model):
    # Made up for the test.
    found = families(spark, model, [
        "Licensed under Apache 2.0 or MIT", "Released under the MIT License. The river was blue. Licensed under the Frobnicate License, edition 7.",
        " ".join(["river stone light"] * 30 + ["Released under the MIT License"] + ["green paper"] * 40
                 + ["this work is licensed under the GNU General Public License version 3"] + ["seven winter"] * 30)])
    assert found == {0: ["apache-2.0", "mit"], 1: ["mit", "unknown"], 2: ["mit", "gpl"]}
