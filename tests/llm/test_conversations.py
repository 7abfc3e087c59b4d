import hashlib
import re
from collections import defaultdict

import pytest

from tillroll.llm import conversations
from tillroll.llm.running import stretch_rows, totals_before

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
TURNS = "conv_id long, turn long, role string, text string"


def by_walking(turns, ids=()):
    """The trie's nodes from a plain walk through every prefix."""
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(rows)) for conv, rows in talks.items()}
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
        ends = ",".join(str(c) for c in members[node] if talks[c] == node)
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


# made-up chat turns: shared openings, copies, ties, nulls, one long talk and one that goes on from another's end
CHATS = [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "good day to you"), (1, 2, "user", "bye"),
    (2, 0, "user", "hello there"), (2, 1, "assistant", "good day to you"), (2, 2, "user", "bye"),
    (3, 0, "user", "hello there"), (3, 1, "assistant", "good day to you"),
    (4, 5, "user", "hello there"), (4, 9, "assistant", "good day to you"), (4, 12, "user", "one more thing"),
    (5, 0, "user", "something else"), (6, None, "user", "hello there"), (6, 0, None, None), (6, 0, "user", "x"),
    (7, 0, "user", "again"), (7, 0, "user", "again"), (7, 0, "user", "again"), (8, 0, "user", "again"),
    (-3, 0, "user", "again"), (None, 0, "user", "nobody's"),
    *((9, k, "user", f"word {k % 7} of many") for k in range(1200)),
    *((10, k, "user", f"word {k % 7} of many") for k in range(1000)), (10, 1000, "user", "a turn of its own"),
    *((c, k, "user", f"copied {k}") for c in range(100, 160) for k in range(3)),
]


@pytest.fixture
def many_tasks(spark):
    """Keep small tables spread over all shuffle partitions."""
    spark.conf.set(COALESCE, "false")
    yield
    spark.conf.unset(COALESCE)


@pytest.mark.parametrize("counters", [conversations.COUNTERS, 4])
def test_nodes_equal_those_of_a_plain_walk(spark, many_tasks, counters):
    turns = spark.createDataFrame(CHATS, TURNS).repartition(5)
    ids = spark.createDataFrame([(1,), (500,), (501,), (None,)], "conv_id long")
    found = conversations.build_trie(turns, ids, counters=counters).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == by_walking(CHATS, (500, 501))


def test_without_rows_there_is_no_node(spark):
    assert conversations.build_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_totals_of_a_key_spread_over_stretches(spark, many_tasks):
    rows = spark.range(4000).selectExpr("if(id < 3500, 1, id % 3 + 2) as k", "id as at", "id * 7 as n")
    ordered = stretch_rows(rows.repartition(6), "k", ["at"])
    found = totals_before(ordered, "k", ["at"], {"total": ("sum", "n"), "mark": ("xor", "n")}).collect()
    total, mark = defaultdict(int), defaultdict(int)
    assert len({r["__stretch"] for r in found if r["k"] == 1}) > 1
    for row in sorted(found, key=lambda r: (r["k"], r["at"])):
        assert (row["total"], row["mark"]) == (total[row["k"]], mark[row["k"]])
        total[row["k"]] += row["n"]
        mark[row["k"]] ^= row["n"]
