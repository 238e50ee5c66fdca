"""Licence notices in texts: a trained classifier finds them; names and known notices tell their family.

The classifier is a sparse logistic regression over one- and two-word runs. It
is small enough to write out as column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidetrain.llm.license_texts import NAMES, NOTICES, OTHER
from slidetrain.session import read_table

WORD = "[a-z0-9]+"
# Words that tell nothing by themselves.
COMMON = set("""0 1 2 3 4 a about all along also an and any are as at be been but by can do each for from had has have he her his how if in
    into is it its made may more must no not of on one only or other our own said shall she should so some such than that the their
    them then there these they this those to under up was we were what when which who will with would you your""".split())
SAMPLE_DOCS = 200
LEAST_CHANCE = 0.5
LEAST_OVERLAP = 0.6
PIECE_WORDS = 40
NAME_WORDS = 8
SENTENCE_END = r"(?<=[.!?])\s+|\n"


@dataclass
class NoticeModel:
    """Weights of word runs by family against plain text, and the words that every notice holds one of."""
    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    keys: list[str]


def runs_of(text: str) -> set[str]:
    """The one- and two-word runs of a paragraph."""
    words = re.findall(WORD, text.lower())
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def names_family(text: str, family: str) -> bool:
    """Whether the text gives the family's name."""
    return family in NAMES and bool(re.search(NAMES[family], " ".join(re.findall(WORD, text.lower()))))


def _fit(x: np.ndarray, y: np.ndarray, rounds: int, sparsity: float) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression with an L1 penalty by proximal steps; class 0 keeps the weight zero.

    Class 0 counts as much as all others together.
    """
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    share = np.full(y.shape[1], 1 / (y[:, 1:].sum() + 1), np.float32)
    share[0] = 1 / (y[:, 0].sum() + 1)
    each = (y @ share)[:, None] / (y @ share).sum()
    rate = 4 / max(1.0, float((each * (x ** 2).sum(axis=1, keepdims=True)).sum()))
    for _ in range(rounds):
        logits = x @ weights + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        pull = each * (y - chance / chance.sum(axis=1, keepdims=True))
        weights += rate * (x.T @ pull)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        bias += rate * pull.sum(axis=0)
        weights[:, 0] = bias[0] = 0
    return weights, bias


def fit_notices(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, rounds: int = 1500, sparsity: float = 2e-4) -> NoticeModel:
    """Fit on the known notices, and on the sentences of at most ``sample_docs`` documents as plain text.

    The sample is drawn by a hash of doc_id. Sentences in it that overlap with a
    known notice are left out, and those with the same known word runs count once. The scale of the weights is calibrated on every
    fourth example, which a first fit did not see.
    """
    rows = (docs.where("text IS NOT NULL").select("text", F.xxhash64("doc_id").alias("turn")).orderBy("turn", "text")
            .limit(sample_docs).select(F.explode(F.array_distinct(F.split("text", SENTENCE_END))).alias("line")).distinct().collect())
    known = [runs_of(text) for texts in NOTICES.values() for text in texts]
    plain = [runs_of(text) for text in [*OTHER, *sorted(r.line for r in rows)]]
    plain = [p for p in plain if p and all(len(p & k) < LEAST_OVERLAP * min(len(p), len(k)) for k in known)]
    families = list(NOTICES)
    examples = []
    for number, texts in enumerate(NOTICES.values(), 1):
        for text in texts:
            words = text.split()
            parts = [" ".join(words[i:i + 12]) for i in range(0, max(1, len(words) - 6), 6)]
            examples += [(runs_of(part), number) for part in [text, text, *parts]]
    runs = sorted(run for run in set().union(*known) if not COMMON.issuperset(run.split()) and "nnn" not in run.split())
    place = {run: i for i, run in enumerate(runs)}
    examples += [(set(p), 0) for p in sorted({tuple(sorted(run for run in p if run in place)) for p in plain})]
    x, y = (np.zeros((len(examples), n), dtype=np.float32) for n in (len(runs), len(families) + 1))
    for row, (found, number) in enumerate(examples):
        x[row, [place[run] for run in found if run in place]] = 1
        y[row, number] = 1
    held = np.arange(len(examples)) % 4 == 3
    weights, bias = _fit(x[~held], y[~held], rounds, sparsity)
    logits = x[held] @ weights + bias
    loss = {scale: (np.log(np.exp(scale * logits).sum(axis=1)) - scale * (logits * y[held]).sum(axis=1)).mean()
            for scale in (0.5, 0.7, 1.0, 1.4, 2.0)}
    scale = min(loss, key=loss.get)
    weights, bias = (scale * part for part in _fit(x, y, rounds, sparsity))
    return NoticeModel(families, {run: weights[i, 1:].tolist() for run, i in place.items() if weights[i].any()},
                       bias[1:].tolist(), key_words(runs, weights[:, 1:], bias[1:]))


def key_words(runs: list[str], weights: np.ndarray, bias: np.ndarray) -> list[str]:
    """Words without which no paragraph can be a notice: all other runs together leave plain text more likely."""
    gains, keys = np.maximum(weights, 0), []
    left = np.ones(len(runs), dtype=bool)
    while np.exp(bias + gains[left].sum(axis=0)).sum() > 1 and gains[left].any():
        worth: dict[str, float] = {}
        for i in np.flatnonzero(left):
            for word in set(runs[i].split()) - COMMON:
                worth[word] = worth.get(word, 0) + float(gains[i].max())
        keys.append(max(sorted(worth), key=lambda w: worth[w]))
        left &= np.array([keys[-1] not in run.split() for run in runs])
    return keys


def _literal(value, kind: str) -> Column:
    """A constant array or map, read once when the query is planned."""
    import json
    return F.from_json(F.lit(json.dumps(value)), kind)


def scan_licenses(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """(doc_id, notices) of every document: line, family, chance and overlap of each licence notice, in order.

    A line is scored by sentence, and a sentence of over PIECE_WORDS words by
    windows of that length that overlap by half. Such a piece is a notice if plain
    text is less likely than all families together; ``chance`` is theirs. It is of
    every family that it names, in NAME_WORDS words around a window too, as a window
    can end within a notice. If it names none, it is of the likeliest family,
    provided that this one's chance is LEAST_CHANCE and a known notice of it that
    gives no name shares LEAST_OVERLAP of the shorter one's word runs; any other
    notice is ``unknown``. ``overlap`` is with all known notices of the likeliest.
    A line has one notice for each family found in it, with the surest piece's
    figures. Null and empty texts have no notices; only doc_id and text are read,
    and repeated rows are scanned each.
    """
    weights = _literal(model.weights, "map<string,array<double>>")
    none = F.array(*[F.lit(0.0)] * len(model.families))
    start = F.array(*[F.lit(float(b)) for b in model.bias])
    known, nameless = (_literal([[sorted(runs_of(t)) for t in NOTICES[f] if every or not names_family(t, f)] for f in model.families],
                                "array<array<array<string>>>") for every in (True, False))
    names = F.array(*map(F.lit, model.families))

    def pieces(line: Column) -> Column:
        sentences = F.filter(F.split(line, SENTENCE_END), lambda s: s.rlike(key))
        return F.flatten(F.transform(sentences, lambda s: windows(F.regexp_extract_all(F.lower(s), F.lit(WORD), F.lit(0)))))

    def windows(words: Column) -> Column:
        half = PIECE_WORDS // 2
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - half - 1), F.lit(half))
        return F.transform(starts, lambda at: F.struct(
            F.slice(words, at + 1, F.lit(PIECE_WORDS)).alias("words"),
            F.array_join(F.slice(words, F.greatest(F.lit(1), at + 1 - NAME_WORDS),
                                 PIECE_WORDS + NAME_WORDS + F.least(at, F.lit(NAME_WORDS))), " ").alias("text")))

    def runs(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.array_compact(F.concat(words, pairs)))

    def each(do) -> Column:
        """Apply ``do`` to every piece of every line."""
        return F.transform("p", lambda p: F.struct(p["line"].alias("line"), F.transform(p["pieces"], do).alias("pieces"))).alias("p")

    def closest(piece: Column, notices: Column) -> Column:
        """The largest overlap with the given notices of the likeliest family; 0 without any."""
        return F.coalesce(F.array_max(F.transform(F.element_at(notices, piece["best"]), lambda t: F.size(
            F.array_intersect(piece["runs"], t)) / F.least(F.size(piece["runs"]), F.size(t)))), F.lit(0.0))

    def families(piece: Column) -> Column:
        named = F.array_compact(F.array(*[F.when(piece["text"].rlike(NAMES[f]), F.lit(f)) for f in model.families if f in NAMES]))
        likeliest = F.when((piece["most"] / (piece["all"] + 1) >= LEAST_CHANCE) & (closest(piece, nameless) >= LEAST_OVERLAP),
                           F.element_at(names, piece["best"])).otherwise("unknown")
        found = F.when(F.size(named) > 0, named).otherwise(F.array(likeliest))
        return F.transform(found, lambda f: F.struct(f.alias("family"), (piece["all"] / (piece["all"] + 1)).alias("chance"),
                                                     piece["overlap"].alias("overlap")))

    def merged(line: Column, found: Column) -> Column:
        def surest(family: Column) -> Column:
            own = F.filter(found, lambda x: x["family"] == family)
            return F.array_max(F.transform(own, lambda x: F.struct(x["chance"].alias("chance"), x["overlap"].alias("overlap"))))
        return F.transform(F.array_distinct(found["family"]), lambda f: F.struct(
            line.alias("line"), f.alias("family"), surest(f)["chance"].alias("chance"), surest(f)["overlap"].alias("overlap")))

    key = r"(?i)\b(" + "|".join(model.keys or ["(?!)"]) + r")\b"
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, n: F.struct(n.alias("line"), line.alias("text")))
    picked = docs.select("doc_id", F.filter(lines, lambda p: p["text"].rlike(key)).alias("p"))
    cut = picked.select("doc_id", F.transform("p", lambda p: F.struct(p["line"].alias("line"), pieces(p["text"]).alias("pieces"))).alias("p"))
    worded = cut.select("doc_id", each(lambda x: F.struct(x["text"].alias("text"), runs(x["words"]).alias("runs"))))
    scored = worded.select("doc_id", each(lambda x: F.struct(x["text"].alias("text"), x["runs"].alias("runs"), F.aggregate(
        x["runs"], start, lambda sums, run: F.zip_with(sums, F.coalesce(weights[run], none), lambda a, b: a + b),
        lambda sums: F.transform(sums, lambda s: F.exp(s))).alias("odds"))))
    summed = scored.select("doc_id", each(lambda x: F.struct(
        x["text"].alias("text"), x["runs"].alias("runs"), F.aggregate(x["odds"], F.lit(0.0), lambda a, b: a + b).alias("all"),
        F.array_max(x["odds"]).alias("most"), F.array_position(x["odds"], F.array_max(x["odds"])).cast("int").alias("best"))))
    sure = summed.select("doc_id", F.filter(F.transform("p", lambda p: F.struct(
        p["line"].alias("line"), F.filter(p["pieces"], lambda x: x["all"] > 1).alias("pieces"))), lambda p: F.size(p["pieces"]) > 0).alias("p"))
    compared = sure.select("doc_id", each(lambda x: F.struct(
        x["text"].alias("text"), x["all"].alias("all"), x["most"].alias("most"), x["best"].alias("best"),
        x["runs"].alias("runs"), closest(x, known).alias("overlap"))))
    found = compared.select("doc_id", F.transform("p", lambda p: F.struct(
        p["line"].alias("line"), F.flatten(F.transform(p["pieces"], families)).alias("found"))).alias("p"))
    return found.select("doc_id", F.flatten(F.transform("p", lambda p: merged(p["line"], p["found"]))).alias("notices"))


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in every document, with the number of notices and the least sure one's chance."""
    docs = read_table(spark, tables_dir, "documents")
    return scan_licenses(docs, fit_notices(docs)).select(
        "doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"), F.array_min("notices.chance").alias("least_chance"), "notices")
