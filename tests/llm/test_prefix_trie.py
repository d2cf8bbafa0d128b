"""The tree of shared beginnings against brute force. All conversations are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from rankfolio.llm.prefix_trie import prefix_trie, radix_tree, with_member_digests

SCHEMA = "conv_id long, turn long, role string, text string, node_id int, depth string"


def made_up_turns():
    rng = np.random.default_rng(8)
    said = ["", "yes", "no", "é" * 40, None, "a long answer " * 50]
    rows = []
    for conv in range(120):
        if conv % 3 == 0:
            steps = [0, 1, 2]  # a third are copies
        else:
            steps = rng.integers(0, rng.integers(1, 7), rng.integers(1, 9))
        rows += [(conv, t or None, ["user", "assistant", None][t % 3], said[s]) for t, s in enumerate(steps)]
    rows += [(500, t, "user", f"turn {t}") for t in range(300)] + [(501, t, "user", f"turn {t}") for t in range(299)]
    return rows + [(600 + i, 1, "user", f"one of many {i}") for i in range(400)] + [(None, 1, "user", "no id")]


def brute_force(rows, silent):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members = defaultdict(list)
    for conv, steps in talks.items():
        steps = [s[1:] for s in sorted(steps)]
        for d in range(len(steps) + 1):
            members[tuple(steps[:d])].append((conv, len(steps)))
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    parents = defaultdict(int)
    for node in members:
        if node:
            parents[node[:-1]] += 1
    out = []
    for node, convs in members.items():
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below[node] if x)
        ends = ",".join(str(c) for c, n in sorted(convs) if n == len(node))
        out.append((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs), parents[node],
                    sum(not parents[x] for x in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("range_turns", [400_000, 300, 40])
def test_equals_brute_force(spark, range_turns):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    silent = spark.createDataFrame([(7,), (900,), (901,), (None,)], "conv_id long")
    nodes = with_member_digests(*prefix_trie(table, silent, range_turns)).select(COLUMNS).collect()
    assert sorted(map(tuple, nodes), key=str) == brute_force(rows, [900, 901])


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert with_member_digests(nodes, ends).collect() == [] and ends.collect() == []


def test_radix_nodes_grow_and_keep_every_string():
    rng = np.random.default_rng(2)
    strings = sorted({rng.bytes(rng.integers(0, 4)) for _ in range(5000)})
    root = radix_tree(strings)
    assert root.keys is None
    for i, string in enumerate(strings):
        node = root
        while node.stop < len(string):
            node = node.child(string[node.stop])
        assert (node.low, node.stop) == (i, len(string))
