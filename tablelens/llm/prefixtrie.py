"""The trie of all conversations: every distinct start of a conversation is a node.

A conversation becomes a path, 16 bytes of hash per turn, so that sorted paths put conversations with the
same start side by side. Equal paths are merged first; the others are range-partitioned and sorted. The
paths at which the partitions are split form a trie of their own, the skeleton. It is broadcast as two
numbers per partition: how many turns its first path shares with the path before, and how many with its last
one. Each partition then finishes all nodes that it holds alone. Only the nodes of the skeleton have members
in several partitions; their partial counts are added up by a reduction.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.session import shared_dir

_WIDTH = 16
_NODE = (
    "shard long, origin long, depth long, conv_id long, parent_origin long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, path_id binary"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, chars, path_id)``: the hashes and lengths of each conversation's turns, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null turn comes first, a null role or
    text counts as empty, and turns of the same number are put in order of their hash. Rows without a
    conv_id are left out. ``conversations(conv_id)`` names conversations that may have no turns. A
    conversation's hashes, 28 bytes a turn, are held by one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", key.alias("key"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    found = found.select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars"))
    return found.withColumn("path_id", F.unhex(F.md5("path")))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at the start."""
    size = min(len(a), len(b)) // _WIDTH
    x, y = (np.frombuffer(path, np.uint64, 2 * size).reshape(size, 2) for path in (a, b))
    return int(np.append((x != y).any(axis=1), True).argmax())


@F.pandas_udf(T.LongType())
def _shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if y is None else _shared(x, y) for x, y in zip(a, b)], dtype="int64")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1).to_pylist()[0]
            last = batch.slice(batch.num_rows - 1).to_pylist()[0]
    if first:
        yield pa.RecordBatch.from_pylist([{"shard": first["shard"], "first": first["path"], "last": last["path"]}])


def _neighbours(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of turns that each sorted path shares with the one before; -1 for the first."""
    begins = np.cumsum(sizes) - sizes
    most = np.minimum(sizes[1:], sizes[:-1])
    starts = np.cumsum(most + 1) - most - 1
    turn = np.arange((most + 1).sum()) - np.repeat(starts, most + 1)
    limit = np.repeat(most, most + 1)
    inside = np.minimum(turn, limit - 1)
    a, b = np.repeat(begins[:-1], most + 1) + inside, np.repeat(begins[1:], most + 1) + inside
    apart = turn == limit
    apart[~apart] = (keys[a[~apart]] != keys[b[~apart]]).any(axis=1)
    shared = np.minimum.reduceat(np.where(apart, turn, limit), starts) if starts.size else starts
    return np.append(-1, shared)


def _origins(depths: list[int], through: list[int], place: int) -> list[int]:
    """For each depth that a partition shares with the one before, the partition in which that node begins."""
    found, origin = [], place - 1
    for depth in range(depths[place], -1, -1):
        while min(depths[origin], through[origin]) >= depth:
            origin -= 1
        found.append(origin)
    return found[::-1]


def shard_nodes(
    paths: list[bytes], chars: np.ndarray, low: np.ndarray, n: np.ndarray, depths: list[int], through: list[int], place: int
) -> dict[str, np.ndarray]:
    """Columns of the nodes of one partition's sorted distinct paths, in the order of a walk from the root.

    ``low`` and ``n`` are the smallest conversation and the number of conversations of each path. ``depths``
    has for every partition the turns shared with the one before, -1 for the first, and a last -1; ``through``
    has the turns that all paths of a partition share. Nodes that other partitions have too get the partition
    in which they begin as ``origin``; the others have -1. All counts of such a node may be added up.
    """
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.array([len(path) // _WIDTH for path in paths], dtype=np.int64)
    shared = _neighbours(keys, sizes)
    made = sizes - shared
    ends = np.cumsum(made) - 1
    path = np.repeat(np.arange(sizes.size), made)
    depth = sizes[path] - ends[path] + np.arange(path.size)
    last_turn = (np.cumsum(sizes) - sizes)[path] + depth - 1
    tokens = np.where(depth > 0, np.append(chars, 0)[last_turn], 0).astype(np.int64)
    columns = {name: np.zeros(path.size, dtype=np.int64) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    convs, children, leaves, saved = columns.values()
    convs[ends], leaves[ends] = n, np.append(shared[1:], depths[place + 1]) < sizes
    lowest = np.full(path.size, np.iinfo(np.int64).max)
    lowest[ends] = low
    begins_here = np.ones(path.size, dtype=np.int64)
    begins_here[: depths[place] + 1] = 0
    origin = np.full(path.size, -1)

    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    for level in levels[: depths[place + 1] + 1]:
        origin[level[-1]] = place
    origin[: depths[place] + 1] = _origins(depths, through, place)
    parent = np.full(path.size, -1)
    for above, level in zip(levels[-2::-1], levels[:0:-1]):
        saved[level] += tokens[level] * (convs[level] - begins_here[level])
        parent[level] = above[np.searchsorted(above, level) - 1]
        first = np.flatnonzero(np.diff(parent[level], prepend=-1))
        to = parent[level][first]
        for total, part in ((convs, convs), (children, begins_here), (leaves, leaves), (saved, saved)):
            total[to] += np.add.reduceat(part[level], first)
        lowest[to] = np.minimum(lowest[to], np.minimum.reduceat(lowest[level], first))
    return columns | {"depth": depth, "conv_id": lowest, "origin": origin, "parent": parent, "ends": ends}


def _nodes(batches: Iterator[pa.RecordBatch], places: dict[int, int], depths: list[int], through: list[int]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    place = places[table["shard"][0].as_py()]
    chars = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table["chars"].chunks])
    low, n = table["low"].to_numpy(), table["n"].to_numpy()
    found = shard_nodes(table["path"].to_pylist(), chars, low, n, depths, through, place)
    parent, ends, conv_id = found.pop("parent"), found.pop("ends"), found["conv_id"]
    # The root's parent is written as origin -2, which no node has.
    above = np.where(parent < 0, -2, found["origin"][parent])
    path_of = np.full(parent.size, -1)
    path_of[ends] = np.arange(ends.size)
    columns = {name: pa.array(values) for name, values in found.items()} | {
        "shard": pa.array(np.full(parent.size, place)),
        "parent_origin": pa.array(above),
        "parent_conv_id": pa.array(conv_id[parent], mask=above != -1),
        "path_id": table["path_id"].combine_chunks().take(pa.array(path_of, mask=path_of < 0)),
    }
    names = [part.split()[0] for part in _NODE.split(", ")]
    yield from pa.table({name: columns[name] for name in names}).to_batches(max_chunksize=1 << 16)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths``, as :func:`conversation_paths` returns them.

    ``conv_id`` is the smallest conversation that starts with the node's turns and names the node together
    with its ``depth``; ``parent_conv_id`` is its parent's, null for the root. ``n_convs`` counts the
    conversations that start so, ``n_children`` its children and ``n_leaves`` the childless nodes in its
    subtree, itself included. ``saved_tokens`` is what storing each turn of the subtree once saves, in
    characters. ``path_id`` is that of the conversations that end at the node, null without any. Without
    conversations there are no nodes.
    """
    shared_dir(paths.sparkSession)
    distinct = paths.groupBy("path").agg(
        F.first("chars").alias("chars"), F.first("path_id").alias("path_id"), F.min("conv_id").alias("low"), F.count(F.lit(1)).alias("n")
    )
    shards = distinct.repartitionByRange("path").sortWithinPartitions("path")
    shards = shards.withColumn("shard", F.spark_partition_id().cast("long")).checkpoint()
    ends = shards.select("shard", "path").mapInArrow(_ends, "shard long, first binary, last binary")
    before = F.lag("last").over(Window.orderBy("shard"))  # one row per partition
    split = ends.select("*", before.alias("before")).select("shard", _shared_turns("first", "before"), _shared_turns("first", "last"))
    split = sorted(map(tuple, split.collect()))
    places = {shard: place for place, (shard, _, _) in enumerate(split)}
    depths, through = [depth for _, depth, _ in split] + [-1], [depth for _, _, depth in split]
    nodes = shards.mapInArrow(lambda batches: _nodes(batches, places, depths, through), _NODE).checkpoint()

    skeleton = nodes.where("origin >= 0")
    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    whole = skeleton.groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"), *sums, F.max("path_id").alias("path_id")
    )
    whole = whole.checkpoint()
    names = whole.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("named"))
    # A node of the skeleton may have very many children, so they look up its name within their own partition.
    local = skeleton.select("shard", F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"))
    local = local.join(names, ["parent_origin", "depth"])
    finished = nodes.where("origin = -1").join(local, ["shard", "parent_origin", "depth"], "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    whole = whole.join(names, ["parent_origin", "depth"], "left").withColumnRenamed("named", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path_id"]
    return finished.select(columns).union(whole.select(columns))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each path's conversations, which come sorted; of a path with very many only the state is held."""
    path, state = None, sha256()
    for batch in batches:
        done = []
        for path_id, ids in batch.groupby("path_id", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if path_id == path:
                state.update(b"," + text)
                continue
            if path is not None:
                done.append((path, state.hexdigest()))
            path, state = path_id, sha256(text)
        yield pd.DataFrame(done, columns=["path_id", "ends_sha256"])
    if path is not None:
        yield pd.DataFrame({"path_id": [path], "ends_sha256": [state.hexdigest()]})


def trie_with_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with ``ends_sha256``, which tells whether the same conversations end there.

    It is the SHA-256 of their ids, ascending and joined by commas; that of an empty text without any.
    The parameters are those of :func:`conversation_paths`.
    """
    shared_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = prefix_trie(paths)
    sorted_ids = paths.select("path_id", "conv_id").repartition("path_id").sortWithinPartitions("path_id", "conv_id")
    digests = sorted_ids.mapInPandas(_digests, "path_id binary, ends_sha256 string")
    inner = nodes.where("path_id is null").withColumn("ends_sha256", F.lit(sha256().hexdigest()))
    return inner.unionByName(nodes.where("path_id is not null").join(digests, "path_id")).drop("path_id")
