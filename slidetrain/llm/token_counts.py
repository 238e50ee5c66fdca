"""Token counts of whole texts by a finite-state transducer compiled from a BPE tokenizer file.

The last token of a word's encoding is fixed for each of its prefixes, so a
deterministic machine can read a word symbol by symbol: its state holds the last
tokens of the recent prefixes, and each transition is annotated with the change
of the token count. States are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.llm.tokenizing import load_tokenizer, tokenizer_path
from slidetrain.session import read_table, ship_package

TOKEN_LIMIT = 2048
MOST_STATES = 200_000
MOST_WORDS = 500_000


class CountTransducer:
    """Counts the tokens that a merge list makes of a word, given as symbols."""

    def __init__(self, vocabulary, merges):
        self.vocabulary = set(vocabulary)
        self.beginnings = {token[:n] for token in self.vocabulary for n in range(1, len(token))}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.fits = lru_cache(MOST_STATES)(self._fits)
        self._restart()

    def _restart(self) -> None:
        self.states, self.numbers, self.steps = [], {}, []
        self._number((("", "", 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def merged(self, parts: list[str]) -> list[str]:
        """The tokens of a short run of symbols: always merge the leftmost pair of the lowest rank."""
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, begun: str, symbol: str) -> bool:
        """Whether ``begun`` and ``symbol`` become one token behind the token ``before`` (empty at the start)."""
        return self.merged([*before, *begun, symbol]) == [t for t in (before, begun + symbol) if t]

    def step(self, state: tuple, symbol: str) -> tuple[tuple, int]:
        """The next state and the change of the count.

        A state lists the places where a token may have begun: the token before
        it, the symbols since then, and the count up to it less the count now.
        """
        token, change = next((begun + symbol, count + 1) for before, begun, count in state
                             if begun + symbol in self.vocabulary and self.fits(before, begun, symbol))
        open_still = [(before, begun + symbol, count - change) for before, begun, count in state
                      if begun + symbol in self.beginnings]
        return (*open_still, (token, "", 0)), change

    def count(self, symbols: list[str]) -> int:
        """Number of tokens of a word."""
        if len(self.states) > MOST_STATES:
            self._restart()
        state = total = 0
        for symbol in symbols:
            found = self.steps[state].get(symbol)
            if found is None:
                moved, change = self.step(self.states[state], symbol)
                found = self.steps[state][symbol] = self._number(moved), change
            state, change = found
            total += change
        return total


class WordCounts(dict):
    """Tokens of each word (UTF-8) without ASCII white space, counted when first asked for; a full table starts anew."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.machine, self.ending = CountTransducer(model["vocab"], merges), model["end_of_word_suffix"] or ""
        self.tokenizer = load_tokenizer(path)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        plain = self.special.split(word.decode())
        pieces = [piece for part in plain if part for piece, _ in
                  self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))]
        self[word] = len(plain) - 1 + sum(self.machine.count([*p[:-1], p[-1] + self.ending]) for p in pieces)
        return self[word]

    def text(self, text: str) -> int:
        """Tokens of a text. White space returns the machine to its start, so the words' counts add up."""
        return sum(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text by the tokenizer file at ``tokenizer``, without begin and end tokens.

    The file must be a BPE model none of whose tokens holds white space. Special tokens written out in a text count as one. Null
    and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = word_counts(tokenizer)
        return pd.Series([counts.text(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row; an empty table gives no rows.

    Only doc_id and text are read, and rows that repeat a doc_id are counted each.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), tokenizer).alias("n_tokens")).withColumn(
                           "over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with the lower-case word tokenizer."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
