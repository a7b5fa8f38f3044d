"""The prefix trie against a plain one built from dictionaries."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest

from menuscope.llm import prefix_trie as trie
from tests.conftest import TEST_DATA_DIR

COLUMNS = "conv_id long, turn long, role string, text string, path string"


def expected(rows):
    """Nodes of the trie of the rebuilt conversations, by walking every one of them."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        below = [sums[x] for x in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        sums[path] = (sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below))
    return {(m[0], len(path), members[path[:-1]][0] if path else None, len(m), len(children[path]), *sums[path],
             hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()) for path, m in members.items()}


def check(spark, folder, rows):
    found = [tuple(r) for r in trie.conversation_prefixes(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_small_tables_with_odd_rows(spark, tmp_path):
    draw = random.Random(2)
    # Chat turns made up for the test.
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(["hi", "hello", "Grüße", "", None])) for c in range(0, 180)
            for t in range(draw.randrange(7)) if c % 11]
    rows += [(3, None, "user", "first"), (3, 1, "user", "hi"), (3, 1, "user", "hi"), (None, 1, "user", "lost"), (-7, 1, "a", "b")]
    rows += [(c, t, "user", "the same long talk") for c in range(1000, 1040) for t in range(30)]
    spark.createDataFrame([(*r, "x") for r in rows], COLUMNS).repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    check(spark, str(tmp_path), rows)


def test_shards_are_added_up(spark, monkeypatch):
    conversations = [(c, [(b"%d" % (c % k), 3) for k in (1, 2, 3, 7)]) for c in range(50)]
    turns = [(c, p, t, n) for c, held in conversations for p, (t, n) in enumerate([(None, None), *held])]
    table = spark.createDataFrame(turns, trie.TURNS)
    whole = set(map(tuple, trie.prefix_trie(table).collect()))
    small = lambda batches: (trie.shard_trie([c], [held]) for c, held in trie._conversations(batches))
    monkeypatch.setattr(trie, "_shards", small)
    assert set(map(tuple, trie.prefix_trie(table).collect())) == whole
    assert trie.prefix_trie(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_tables(spark, name):
    folder = os.path.join(TEST_DATA_DIR, name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    check(spark, folder, rows)
