"""Token id files are read back as they were written."""

import numpy as np

from slidetrain.llm.token_files import decode_values, encode_values, read_token_files, write_token_files
from slidetrain.llm.tokenizing import token_ids, tokenizer_path


def test_values_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1, 7]):
        control, data = encode_values(np.array(values, dtype="<u4"))
        assert decode_values(control, data, len(values)).tolist() == values


def test_files_round_trip(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    texts = {None: "A row without an id", 2 ** 60 + 1: "Far off", 7: None, 3: "", 5: "river stone " * 2000, 1: "Under the green paper", 9: "é😀 <|endoftext|>"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "files"), path, end_id=2)
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for doc_id in sorted(texts, key=lambda i: (i is not None, i)):
        ids = next(token_ids([texts[doc_id]], path, 2))
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    again = docs.union(docs).withColumn("ids", docs.doc_id)  # repeated rows, and a column named like one of the result
    write_token_files(again, str(tmp_path / "twice"), path, end_id=2)
    assert sorted(r.start for r in read_token_files(spark, str(tmp_path / "twice")).collect())[::2] == [2 * found[i].start for i in sorted(
        texts, key=lambda i: (i is not None, i))]
    write_token_files(docs.where("false"), str(tmp_path / "none"), path, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
