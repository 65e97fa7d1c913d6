from hashlib import sha256

import numpy as np
import pytest

from tablelens.llm import prefixtrie


def brute_force(turns, conversations):
    """Nodes by (smallest member, depth), from every start of every conversation."""
    paths = {c: [] for c in conversations}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1])):
        paths.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [a for a in below if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in below)]
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in below), len(childless),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_nodes_match_brute_force(spark, partitions):
    # Made-up turns with few different texts, so that many conversations start alike.
    random = np.random.default_rng(partitions)
    turns = []
    for conv_id in range(150):
        common = conv_id % 3 == 0
        for turn in range(6 if common else random.integers(0, 7)):
            turns.append((conv_id, turn, "user", "same" if common and turn < 5 else "xyz"[: random.integers(0, 4)]))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.range(150).withColumnRenamed("id", "conv_id")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = [tuple(r) for r in prefixtrie.trie_with_digests(df, ids).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(turns, range(150))


def test_odd_rows(spark):
    long = [(7, i, "user", f"turn {i}") for i in range(3000)]
    rows = [(1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (2, 0, "", ""), (None, 1, "user", "lost"), *long, *((8, *r[1:]) for r in long)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as path")
    found = {(r.conv_id, r.depth): r for r in prefixtrie.trie_with_digests(df).collect()}
    assert len(found) == 1 + 3 + 3000
    root = found[1, 0]
    assert (root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (None, 4, 2, 2)
    assert root.saved_tokens == sum(len(text) for *_, text in long)
    assert (found[1, 1].n_convs, found[1, 3].n_children, found[7, 3000].n_convs) == (2, 0, 2)
    assert found[7, 3000].ends_sha256 == sha256(b"7,8").hexdigest()
    assert prefixtrie.trie_with_digests(df.where("false")).count() == 0
