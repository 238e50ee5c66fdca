"""The conversation trie against one built from dicts. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from slidetrain.llm.conversation_trie import conversation_trie, digest_ends

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def by_dicts(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes = {}
    for path, some in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        nodes[min(some), len(path)] = (
            min(members[path[:-1]]) if path else None, len(some), sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            sha256(",".join(map(str, sorted(c for c in some if len(conversations[c]) == len(path)))).encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("shard_turns", [7, 60, 10 ** 6])
def test_trie(spark, shard_turns):
    rng = random.Random(3)
    texts = ["a", "bb", "é😀", ""]
    conversations = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))] for c in range(60)}
    conversations |= {c: [("user", "Hello there."), ("assistant", "Hi.")] for c in range(100, 140)}
    conversations |= {200 + k: [("u", "long")] * (40 + 30 * k) for k in range(3)} | {2 ** 60 + 1: []}
    rows = [(c, t, role, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 0) for c in conversations] + [(None, 1, "user", "in no conversation", 0)]
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_turns)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in digest_ends(ends).collect()}
    found = [((r.conv_id, r.depth), (*r[2:7], digests.get((r.conv_id, r.depth), sha256().hexdigest()))) for r in nodes.collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == by_dicts(conversations)


def test_no_conversations(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []
