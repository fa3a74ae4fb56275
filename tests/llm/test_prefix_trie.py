"""Prefix trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from panelkit.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, place int, depth string"


def expected(rows, more=()):
    """Nodes as (conv_id, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends)."""
    by_id = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            by_id[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((r, t) for _, r, t in sorted(v, key=lambda x: x[0])) for c, v in by_id.items()}
    members, children, leaves, saved, out = defaultdict(list), defaultdict(list), {}, {}, set()
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(c for c in members[node] if len(paths[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows, more=None):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), more)
    digests = {(r.node_conv_id, r.depth): r.ends_sha256 for r in prefix_trie.digest_ends(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get((r.conv_id, r.depth), none)) for r in nodes.collect()}


def test_random_tries(spark, monkeypatch):
    # small stretches and lists, so that conversations cross their borders
    monkeypatch.setattr(prefix_trie, "STRETCH", 2)
    monkeypatch.setattr(prefix_trie, "LISTED", 3)
    draw = random.Random(4)
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["a b", "a  c d"]), 0, "x") for c in range(-20, 40) for t in range(draw.randint(1, 6))]
    opening = [(t, "user", f"said {t}") for t in range(70)]  # made-up turns that two long conversations share
    rows += [(c, *turn, 0, "x") for c in (50, 51) for turn in opening[: c + 10]] + [(52, *turn, 0, "x") for turn in opening[:33]]
    rows += [(c, t, "user", "copy", 0, "x") for c in range(100, 130) for t in range(40)]
    draw.shuffle(rows)
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (1, 0, "user", "a\tb", None, None), (2, None, "", "", None, None), (2, 5, "user", "a\tb", None, None),
            (3, 1, "user", "twice", None, None), (3, 1, "user", "twice", None, None), (None, 1, "user", "of nobody", None, None)]
    more = spark.createDataFrame([(3,), (9,)], "conv_id long")
    assert found(spark, rows, more) == expected(rows, more=[3, 9])


def test_without_turns(spark):
    assert found(spark, []) == set()
    assert found(spark, [], spark.createDataFrame([(4,), (7,)], "conv_id long")) == expected([], more=[4, 7])
