"""Token counts agree with the tokenizers library."""

import random

from slidetrain.llm.token_counts import count_tokens, word_counts
from slidetrain.llm.tokenizing import load_tokenizer, tokenizer_path

# Made up for the test: odd spacing, scripts, marks and special tokens.
ODD = [None, "", " ", "a", "It's the dog's; they'll see 12345!!", "É é é ΣΑΣ İ ﬁ K", "x<|endoftext|>y <|startoftext|>",
       "\x1c a\x85b c​d", "😀😀👩‍👩‍👧 ½ ²", "<|EndOfText|>", "a" * 3000, "=-" * 700, "日本語のテキスト", "\x00\x07"]


def test_counts_match_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    drawn = random.Random(4)
    texts = ODD + ["".join(drawn.choices(letters, k=drawn.randrange(1, 200))) for letters in
                   ("abcdefghijklmnopqrstuvwxyz", "aeinrst ", "ABCabc012/+=", "theinga", "éàü'sñ.") for _ in range(60)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = {r.doc_id: r for r in count_tokens(docs, path, limit=100).collect()}
    for i, text in enumerate(texts):
        wanted = len(load_tokenizer(path).encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), wanted, wanted > 100)
    assert count_tokens(docs.where("false"), path).count() == 0


def test_counts_of_documents(spark, sf001):
    path = tokenizer_path("word_bpe_49k.json")
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        assert word_counts(path).text(row.text or "") == len(load_tokenizer(path).encode(row.text or "", add_special_tokens=False).ids)
