"""The conversation trie against one built in plain Python.  All turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from revcast.llm import conversation_trie
from revcast.llm.conversation_trie import build_trie
from revcast.llm.queries import conversation_nodes
from tests.conftest import tables_dir

SCHEMA = "conv_id long, turn long, role string, text string, depth string, high double"


def plain_trie(rows, group):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(turns.get(c - c % group, [])[:h] + turns[c][h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].encode().split()) if path else 0
        below = [totals[child] for child in children[path]]
        totals[path] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[path]) - 1) * words)
    return sorted(
        (
            members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), len(children[p]), *totals[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p in members
    )


def found(nodes):
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


def made_up_turns():
    choose = random.Random(3)
    rows = [(c, t, choose.choice(["user", "assistant", None]), choose.choice(["hello", "yes  please", " ", None, "é 漢字"])) for c in range(1, 90) for t in range(c % 12)]
    rows += [(200, None, "user", "first"), (200, None, "user", "first"), (200, 0, "a", "b"), (None, 1, "user", "no id")]
    rows += [(240 + c, t, "user", "same words each time") for c in range(5) for t in range(30)]
    return rows


@pytest.mark.parametrize("height, part", [(8, 1000), (2, 7), (3, 1)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, height, part):
    monkeypatch.setattr(conversation_trie, "PART", part)
    rows = made_up_turns()
    conversations = spark.createDataFrame([(*row, "x", 1.0) for row in rows], SCHEMA)
    assert found(build_trie(conversations, height=height)) == plain_trie(rows, 20)


def test_no_conversations_give_no_nodes(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir(folder)}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    nodes = conversation_nodes(spark, tables_dir(folder))
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert found(nodes) == plain_trie(rows, 20)
