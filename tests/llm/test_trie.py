"""The conversation trie against a plain walk over all prefixes of small made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from funnelkit.llm.conversation_trie import branch_off, build_trie, numbered_turns
from funnelkit.llm.subtree_sums import piece_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def made_up_turns() -> list[tuple]:
    """Invented conversations with shared starts, equal turn numbers, missing fields, repeated rows, and a long one."""
    rng = random.Random(2)
    texts = ["", None, "one", "two  words", "a b\tc\n", "é x"]
    rows = []
    for conv in [*range(0, 45), *range(63, 70), 200]:
        for turn in range(rng.choice([1, 2, 4, 7])):
            row = (conv, rng.choice([None, turn, turn, turn]), rng.choice(["user", None]), rng.choice(texts[: 2 + turn % 5]), "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [(300 + 20 * (i % 2), i, "user", f"turn {i // 9}", "x") for i in range(300)]


def expected_nodes(rows: list[tuple]) -> dict:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, saved, leaves = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        words = len([w for w in node[-1][1].decode().translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * words
            leaves[node[:d]] += not children[node]
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if rebuilt[c] == node)
        parent = members[node[:-1]][0] if node else None
        key = convs[0], len(node)
        found[key] = (parent, len(convs), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("piece_nodes", [1 << 16, 40, 1])
def test_trie_matches_all_prefixes(spark, piece_nodes):
    rows = made_up_turns()
    if piece_nodes == 1:
        rows = [r for r in rows if r[0] < 30]
    turns = branch_off(numbered_turns(spark.createDataFrame(rows, SCHEMA)))
    found = build_trie(turns, piece_nodes).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected_nodes(rows)
    assert len(found) == len(expected_nodes(rows))


def test_trie_of_no_conversations(spark):
    assert build_trie(branch_off(numbered_turns(spark.createDataFrame([], SCHEMA)))).count() == 0


def test_sums_of_random_trees():
    rng = random.Random(1)
    for size in range(1, 60):
        parent = [None] + [rng.randint(max(0, i - rng.choice([1, 9])), i - 1) for i in range(1, size)]
        own = [(rng.randint(0, 9),) for _ in range(size)]
        weight, sums = [1] * size, [v for (v,) in own]
        for i in range(size - 1, 0, -1):
            weight[parent[i]] += weight[i]
            sums[parent[i]] += sums[i]
        assert piece_sums(list(range(size)), parent, [0] * size, weight, own) == [[s] for s in sums]
