"""Conversation repair against an exhaustive search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from slidetrain.llm.conversation_repair import repair_conversations, summarize_repairs

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def cheapest(rows, most_inserts=4):
    """(cost, edits, repaired lines) by trying every edit of every row."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.rstrip(SPACES)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def search(at, initials, inserts):
        found = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((0, "", ()))
        if not re.fullmatch("s?(ua)*u?", initials):
            return None
        if inserts:
            for role in ("user", "assistant"):
                rest = search(at, initials + role[0], inserts - 1)
                if rest:
                    found.append((rest[0] + 2, "I" + rest[1], (f"{role}:", *rest[2])))
        if at < len(rows):
            (role, text), late = rows[at], faults[at] == "truncated"
            rest = search(at + 1, initials, inserts)
            if rest:
                found.append((rest[0] + 3, "D" + rest[1], rest[2]))
            if faults[at] not in ("blank", "duplicate"):
                for edit, new, cost in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    rest = search(at + 1, initials + (new[:1] or "?"), inserts)
                    if rest:
                        found.append((rest[0] + cost + late, edit + rest[1], (f"{new}:{text}", *rest[2])))
        return min(found) if found else None

    return search(0, "", most_inserts), [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!\n", "Why", "", " \t", "So what?", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    conversations = {c: [(rng.choice([None, t, t, t, t + 1]), rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 6))]
                     for c in range(150)}
    conversations[2 ** 60 + 1] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(c, *row, "clash") for c, some in conversations.items() for row in some]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    found = {r.conv_id: r for r in summarize_repairs(repair_conversations(table)).collect()}
    assert len(found) == len(conversations)
    for c, some in conversations.items():
        ordered = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in some))
        (cost, edits, lines), faults = cheapest(tuple(row[2:] for row in ordered))
        initials = [row[2][:1] for row in ordered]
        turns = [t for t, _, _ in some if t is not None]
        got = found[c]
        assert (got.cost, got.audit) == (cost, edits)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got.blank, got.duplicate, got.truncated] == faults
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)


def test_long_conversation_is_repaired_in_parts(spark):
    rows = [(7, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(3001) if t not in (0, 1500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(table).orderBy("step").collect()
    kept = [r for r in edits if r.edit != "D"]
    assert [r.role for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert [r.step for r in edits] == list(range(len(edits)))
    assert [r.text for r in edits if r.edit != "I"] == [r[3] for r in rows]
    assert sum(r.cost for r in edits) == 6


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_repairs(repair_conversations(empty)).collect() == []
