"""Token ids of whole texts with a tokenizer file, inside Spark tasks.

Tokenizer files of two common kinds are run by tiktoken, which is several times
faster than the library that the files are made for; the ids are the same. All
others, and texts with rare characters where the libraries could differ, are
encoded by that library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

# White space and what follows it, up to the next white space; the separators 1C to 1F are none to tokenizers.
RUN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
MOST_RUNS = 300_000

# How byte-level tokenizers split a text, and how those that mark word ends do after lower-casing it.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, MARK, RARE = range(5)
SHORT_FORMS = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
# tiktoken can't take as much white space at once as some texts hold.
LONG_SPACE = re.compile(r"\s{100000}")
LATIN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def _byte_kinds() -> np.ndarray:
    """The kind of each UTF-8 byte in lower-cased Latin text; RARE where one byte can't tell."""
    kinds = np.full(256, MARK)
    kinds[list(b" \t\n\x0b\x0c\r")] = SPACE
    kinds[0x1C:0x20] = RARE
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[ord("a"):ord("z") + 1] = LETTER
    kinds[0x80:0xCA] = LETTER  # letters from U+00C0 to U+024F
    kinds[0xC2] = RARE
    kinds[0xCA:] = RARE
    return kinds


KINDS = _byte_kinds()


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _vocabulary(model: dict, word_end: str) -> dict[bytes, int]:
    """Tokens as bytes, a space for the word end. In files, printable bytes stand for themselves, others for U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found = {}
    for token, number in model["vocab"].items():
        ends = bool(word_end) and token.endswith(word_end)
        found[bytes(byte_of[c] for c in token.removesuffix(word_end if ends else "")) + b" " * ends] = number
    return found


def _latin_words(text: str) -> str | None:
    """The lower-cased text with a space behind each word, or None if it holds other than Latin letters and ASCII."""
    text = text.lower()
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kinds = KINDS[data]
    if (kinds == RARE).any() or "×" in text or "÷" in text:
        return None
    if "'" in text and SHORT_FORMS.search(text):
        return " ".join(LATIN_WORDS.findall(text)) + " "
    before, after = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero((before != SPACE) & (after != SPACE) & ((before != after) | (after == DIGIT))) + 1
    return np.insert(np.where(kinds == SPACE, np.uint8(32), data), cuts, 32).tobytes().decode() + " "


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> Callable[[str], list[int] | None]:
    """A function that gives a text's ids, or None where only the tokenizer's own library is sure to."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    model, splits = parts["model"], parts["pre_tokenizer"] or {}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
    end = model.get("end_of_word_suffix") or ""

    def encoding(pattern: str, special_tokens: dict[str, int]):
        import tiktoken

        return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=_vocabulary(model, end), special_tokens=special_tokens)

    whole_words = splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]
    if plain and not end and whole_words and not parts["normalizer"]:
        whole = encoding(BYTE_LEVEL_PARTS, special)

        def encode_bytes(text: str) -> list[int] | None:
            if len(text) >= 100_000 and LONG_SPACE.search(text):
                return None
            return whole.encode(text, allowed_special="all") if any(s in text for s in special) else whole.encode_ordinary(text)

        return encode_bytes
    steps = [s.get("pattern", {}).get("Regex") for s in splits.get("pretokenizers", [])]
    normal = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    if plain and end and steps == [WORD_PARTS, None] and normal == ["NFC", "Replace", "Lowercase"]:
        words = encoding("[^ ]+ ", {})

        def encode_words(text: str) -> list[int] | None:
            latin = None if any(s in text for s in special) else _latin_words(text)
            return None if latin is None else words.encode_ordinary(latin)

        return encode_words
    return lambda text: None


@lru_cache(maxsize=2)
def known_runs(path: str) -> dict[str, bytes]:
    """Ids of runs that this process has encoded before."""
    return {}


def _by_runs(text: str, path: str) -> bytes:
    """Ids by the tokenizer's own library, each distinct run of the text encoded once.

    No token may go on from a letter or mark into white space behind it, which
    holds for tokenizers that first split texts into words.
    """
    tokenizer, known = load_tokenizer(path), known_runs(path)
    runs = RUN.findall(text)
    if len(known) > MOST_RUNS:
        known.clear()
    new = list({run for run in runs if run not in known})
    for run, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
        known[run] = np.array(found.ids, dtype="<u4").tobytes()
    return b"".join(map(known.__getitem__, runs))


def token_ids(texts, path: str, end_id: int | None = None) -> Iterator[np.ndarray]:
    """Ids of each text (null: empty), with ``end_id`` behind them if given."""
    encode, tail = fast_encoder(path), [] if end_id is None else [end_id]
    for text in texts:
        ids = encode(text or "")
        if ids is None:
            yield np.append(np.frombuffer(_by_runs(text, path), dtype="<u4"), np.array(tail, dtype="<u4"))
        else:
            yield np.array(ids + tail, dtype="<u4")
