"""Secret scans: a trigram index picks the texts that each rule's regex must then verify."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.session import read_table

# Kind, pattern, the group whose length counts, and its least length.
RULES = (
    ("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
    ("github", "gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)
MOST_STRINGS = 64
SLICE_MATCHES = 200


def _strings(items) -> set[str] | None:
    """All lower-case strings that a parsed pattern matches, if they are few."""
    found = {""}
    for op, arg in items:
        name, some = str(op), None
        if name == "LITERAL":
            some = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            some = {chr(a).lower() for _, a in arg}
        elif name == "SUBPATTERN":
            some = _strings(arg[3])
        elif name == "BRANCH":
            parts = [_strings(p) for p in arg[1]]
            some = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            some = _strings(arg[2])
            some = some and some | ({""} if arg[0] == 0 else set())
        if some is None or len(found) * len(some) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, some)}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams that a matching text must hold: all of some inner list. Empty: the pattern demands none."""
    items = list(re._parser.parse(pattern))
    best: set[str] = set()
    for start in range(len(items)):
        for end in range(start + 1, len(items) + 1):
            found = _strings(items[start:end])
            if found is None:
                break
            if min(map(len, found)) > min(map(len, best), default=2):
                best = found
    least = sorted(s for s in best if not any(o != s and o in s for o in best))
    return [sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in least]


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """(start, kind, end) of the pattern's matches, from the lengths of the matches and of the text between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add_match(state, piece):
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["all"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def add_slice(state, some):
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        found = F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("spans")), add_match)
        return F.struct(found["at"].alias("at"), F.concat(state["spans"], F.array(found["spans"])).alias("spans"))

    def all_spans(found):
        # Appending copies an array, so texts with very many matches are taken slice by slice.
        slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / SLICE_MATCHES).cast("int")),
                             lambda i: F.slice(found, i * SLICE_MATCHES + 1, SLICE_MATCHES))
        none = F.array().cast("array<array<struct<start:int,kind:int,end:int>>>")
        return F.aggregate(slices, F.struct(F.lit(0).alias("at"), none.alias("spans")), add_slice, lambda s: F.flatten(s["spans"]))

    return F.transform(F.array(pieces), all_spans)[0]  # a lambda's argument is computed once


def scan_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """(doc_id, spans) of every document; spans are (start, kind, end) in order, kind being the rule's number.

    Each text gets its postings: which of the trigrams that the rules demand it
    holds. A rule's pattern runs only over texts whose postings satisfy its
    Boolean query, or over all texts if it demands no trigram. Offsets count code
    points. Null and empty texts have no spans; columns other than doc_id and
    text are not read.
    """
    queries = [trigram_query(pattern) for _, pattern, _, _ in rules]
    wanted = sorted({t for query in queries for some in query for t in some})
    indexed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_low", F.lower("text"))
    indexed = indexed.select("doc_id", "text", *[F.contains("_low", F.lit(t)).alias(f"_t{i}") for i, t in enumerate(wanted)])
    found = []
    for number, ((_, pattern, group, least), query) in enumerate(zip(rules, queries, strict=True)):
        spans = _spans(F.col("text"), number, pattern, group, least)
        if query:
            holds = " OR ".join("(" + " AND ".join(f"_t{wanted.index(t)}" for t in some) + ")" for some in query)
            spans = F.when(F.expr(holds), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))
        found.append(spans)
    return indexed.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    names = F.array(*[F.lit(rule[0]) for rule in RULES])

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = {k}))").cast("long").alias(f"n_{RULES[k][0]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(text(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
