"""The prefix trie against one built from whole texts; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from incidentlake.llm import conversation_trie
from incidentlake.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def head(conv_id: int) -> int:
    return zlib.crc32(str(conv_id).encode()) % 9


def trie(spark, rows, **options):
    conv_id = F.col("conv_id")
    found = prefix_trie(spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA), conv_id - conv_id % 5,
                        F.crc32(conv_id.cast("string").cast("binary")) % 9, **options)
    return sorted(map(tuple, found.collect()))


def plain(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            own[conv_id].append((role or "", text or ""))
    built = {c: tuple(own.get(c - c % 5, [])[:head(c)] + turns[head(c):]) for c, turns in list(own.items())}
    members = defaultdict(list)
    for c, turns in sorted(built.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return sorted((cs[0], len(node), members[node[:-1]][0] if node else None, len(cs), len(children[node]),
                   sum(not children[n] for n in below(node)),
                   sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
                   hashlib.sha256(",".join(str(c) for c in cs if built[c] == node).encode()).hexdigest())
                  for node, cs in list(members.items()))


def chats(seed: int, convs: int, turns: int):
    draw = random.Random(seed)
    return [(c, draw.choice((None, t, t, t, 2)), draw.choice(("user", "user", None)), draw.choice(("hi", "hí", "", None, "ok")))
            for c in draw.sample(range(convs * 2), convs) for t in range(draw.randrange(turns))]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_trie_of_whole_texts(spark, seed):
    rows = [*chats(seed, 60, 14), (None, 0, "user", "hi"), (3, 5, "user", "ok"), (3, 5, "user", "ok")]
    assert trie(spark, rows) == plain(rows)


def test_long_conversations_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE", 7)
    rows = [(0, t, "user", f"turn {t % 11}") for t in range(600)]
    rows += [(c, t, "user", f"turn {t}") for c in range(10, 900, 5) for t in range(9)]
    assert trie(spark, rows) == plain(rows)


def test_colliding_fingerprints_are_noticed(spark):
    rows = chats(5, 40, 12)
    weak = (1, 1)  # blind to the order of turns
    assert trie(spark, rows, bases=[weak, *conversation_trie.BASES]) == plain(rows)
    with pytest.raises(RuntimeError):
        trie(spark, rows, bases=[weak])


def test_no_conversations_give_no_nodes(spark):
    assert trie(spark, []) == []
