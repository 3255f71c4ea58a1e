"""The conversation tree against a plain walk over all beginnings of all conversations."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from routewatch.llm import conversation_tree as ct

SCHEMA = "conv_id long, turn int, role string, text string, path string, words int"


def _brute_force(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            mark = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
            own.setdefault(conv, []).append((turn is not None, turn or 0, mark, (role, text)))
    own = {c: [t[-1] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append((c, len(whole) == d))
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [b for b in below if not any(len(o) == len(b) + 1 and o[:-1] == b for o in members)]
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        ends = ",".join(map(str, sorted(c for c, ended in convs if ended)))
        out.append((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
                    sum(len(o) == len(node) + 1 for o in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows():
    """Made-up turns: shared beginnings, copies, a long conversation, and odd rows."""
    rows = []
    for c in range(1, 64):
        for turn in range(c % 5):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", f"hello  there\t{turn * (c % 3)}", "x", 1))
    rows += [(c, t, "user", f"same {t}", None, None) for c in range(100, 120) for t in range(6)]
    rows += [(200, t, "user", f"long {t}", None, None) for t in range(40)]
    return rows + [
        (201, None, None, None, None, None), (201, 3, "user", None, None, None), (201, None, "user", "null turn", None, None),
        (202, 1, "user", "twice", None, None), (202, 1, "user", "twice", None, None), (202, 1, "", "usertwice", None, None),
        (None, 1, "user", "no conversation", None, None), (-7, 0, "user", "", None, None), (-20, 0, "user", "   ", None, None)]


@pytest.mark.parametrize("ranges", [1, 2, 7, 40])
def test_equals_brute_force(spark, ranges):
    found = ct.prefix_tree(ct.rebuilt(spark.createDataFrame(_rows(), SCHEMA)), ranges)
    assert sorted(map(tuple, found.collect()), key=str) == _brute_force(_rows())


def test_one_node_for_a_conversation_without_turns_left(spark):
    c = next(c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 == 3)
    found = ct.prefix_tree(ct.rebuilt(spark.createDataFrame([(c, 0, "user", "gone", None, None)], SCHEMA))).collect()
    assert [tuple(r) for r in found] == [(c, 0, None, 1, 0, 1, 0, hashlib.sha256(str(c).encode()).hexdigest())]


def test_empty_table(spark):
    assert ct.prefix_tree(ct.rebuilt(spark.createDataFrame([], SCHEMA))).collect() == []


def test_median_first_covers_all_and_balances():
    order = list(ct.median_first(1000))
    assert sorted(order) == list(range(1000))
    tree = ct.TernaryTree()
    for i in order:
        tree.add([i])
    deepest = 0
    for i in range(1000):
        node, steps = tree.equal[0], 1
        while tree.turn[node] != i:
            node, steps = (tree.lower if i < tree.turn[node] else tree.higher)[node], steps + 1
        deepest = max(deepest, steps)
    assert deepest <= 10
