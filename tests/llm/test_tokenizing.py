"""Encoding texts run by run gives the library's ids."""

import random

import pytest

from slidetrain.llm.tokenizing import load_tokenizer, token_ids, tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_the_library(name):
    path, drawn = tokenizer_path(name), random.Random(8)
    # Made up for the test: white space of all kinds between letters, marks and special tokens.
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "a", "the", "It's", "é", "é", "!", "12", "<|endoftext|>", "日本", "×", "İ", "'", "'s", "ß", "²", "..", "_"]
    texts = [None, "", *["".join(drawn.choices(parts, k=drawn.randrange(1, 30))) for _ in range(3000)]]
    for text, ids in zip(texts, token_ids(texts, path, end_id=7), strict=True):
        assert ids.tolist() == [*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 7], repr(text)


def test_long_texts():
    # Made up for the test: one long word, long white space, and many short words.
    for text in ("x" * 300_000, "a" + " " * 2_000_000 + "b", "ab cd!\n" * 50_000):
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
            path = tokenizer_path(name)
            assert next(token_ids([text], path)).tolist() == load_tokenizer(path).encode(text, add_special_tokens=False).ids
