import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinerank.llm import conversation_trie as T
from cinerank.llm import ordering

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def reference(role, text):
    digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()
    return int(digest[:15], 16), int(digest[15:30], 16)


def expected_nodes(rows):
    """All nodes, from the rebuilt texts themselves."""
    own, length, members, children = defaultdict(list), {}, defaultdict(list), defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn is not None, turn or 0, reference(role or "", text or ""), (role or "", text or "")))
    own = {c: [t[-1] for t in sorted(turns)] for c, turns in own.items()}
    for conv, turns in own.items():
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt = tuple(own.get(conv - conv % 20, [])[:head] + turns[head:])
        length[conv] = len(rebuilt)
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if length[c] == len(node))
    return Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, convs in members.items()
    )


def nodes(spark, rows):
    conv = F.col("conv_id")
    found = T.prefix_trie(spark.createDataFrame(rows, SCHEMA), conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3)
    return Counter(map(tuple, found.collect()))


# Made-up chat turns.
TALK = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 3}", "x") for c in range(0, 90) for t in range(c % 7)]


def test_nodes_match_rebuilt_texts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 1)
    monkeypatch.setattr(T, "IDS_PER_CHUNK", 4)
    odd = [(101, None, None, None, None), (101, None, "user", "", None), (101, 5, "user", "a b", None), (101, 5, "user", "a b", None)]
    copies = [(c, t, "user", f"copy {t}", None) for c in range(200, 1_000, 20) for t in range(5)]
    assert nodes(spark, TALK + odd + copies) == expected_nodes(TALK + odd + copies)


def test_empty_table_has_no_node(spark):
    assert not nodes(spark, [])
    assert not nodes(spark, [(None, 1, "user", "lost", None)])


def test_equal_fingerprints_of_different_turns_are_found(spark, monkeypatch):
    monkeypatch.setattr(T, "BASES", ((0, 0), T.BASES[0]))
    assert nodes(spark, TALK) == expected_nodes(TALK)
    monkeypatch.setattr(T, "BASES", ((0, 0),))
    with pytest.raises(RuntimeError):
        nodes(spark, TALK)
