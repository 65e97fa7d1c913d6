"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them differ. Equal
fingerprints are grouped first. Two different ones within reach agree on at least one of
``max_bits + 1`` equal blocks, so each fingerprint goes to that many groups, one per block. Inside a
group the fingerprints are sorted by Gray rank, which places shared leading bits together: these
patterns are the upper nodes of a tree. Pairs of nodes are followed downwards with the differences
summed up so far, and a pair of nodes over the bound is pruned with everything below it.

A group returns one link per fingerprint to the smallest document of its local component, never all
pairs, and the components of these links are found with joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablelens.llm.components import components
from tablelens.llm.text import utf8
from tablelens.session import shared_dir

SEED = 42
_PIECE = 1 << 16
#: Larger groups of fingerprints that share a block are divided by a further block.
GROUP = 100_000
#: Pairs of nodes compared at a time.
_PAIRS = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is set when more than half of the shingles' XXH64 hashes set it.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle, len(words))
    pieces = map(joined.__getitem__, map(slice, (ends - lengths).tolist(), ends[width - 1 :].tolist()))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _PIECE):
        octets = hashes[i : i + _PIECE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row's whole text, the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": codes})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a`` and ``b``; a label is the component's first position."""
    while a.size:
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
    return labels


def link_groups(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Position of the first member of each code's component, within groups, for codes sorted by group and Gray rank."""
    n = codes.size
    labels = np.arange(n)
    shifts = range(56, -1, -8)
    new_group = np.diff(groups, prepend=groups[:1] - 1) != 0
    # Nodes of a level: the runs of codes in a group that share their leading bits.
    levels = [np.flatnonzero(new_group)]
    for shift in shifts:
        lead = codes >> np.uint64(shift)
        levels.append(np.flatnonzero(new_group | (np.diff(lead, prepend=lead[:1]) != 0)))
    child = [np.append(np.searchsorted(low, high), low.size) for high, low in zip(levels, levels[1:])]
    roots = np.arange(levels[0].size)
    roots = roots[np.diff(np.append(levels[0], n)) > 1]
    stack = [(0, roots, roots, np.zeros(roots.size, dtype=np.uint8))]
    while stack:
        level, a, b, apart = stack.pop()
        if level == len(shifts):
            labels = _join(labels, levels[level][a], levels[level][b])
            continue
        first, below = child[level], levels[level + 1]
        wide = first[b + 1] - first[b]
        sizes = (first[a + 1] - first[a]) * wide
        ends = np.cumsum(sizes)
        if a.size > 1 and ends[-1] > _PAIRS:
            half = min(max(1, int(np.searchsorted(ends, ends[-1] // 2))), a.size - 1)
            stack += [(level, a[half:], b[half:], apart[half:]), (level, a[:half], b[:half], apart[:half])]
            continue
        source = np.repeat(np.arange(a.size), sizes)
        place = np.arange(source.size) - np.repeat(ends - sizes, sizes)
        left, right = first[a][source] + place // wide[source], first[b][source] + place % wide[source]
        bits = np.uint64(shifts[level])
        differ = np.bitwise_count(((codes[below[left]] ^ codes[below[right]]) >> bits) & np.uint64(255)) + apart[source]
        # A node meets itself only while it has different codes below it.
        last = np.append(below[1:], n)[left] - below[left] == 1
        kept = (differ <= max_bits) & ((left < right) | ((left == right) & ~last))
        if kept.any():
            stack.append((level + 1, left[kept], right[kept], differ[kept].astype(np.uint8)))
    return labels


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of every complete group in rows that arrive sorted by group."""

    def close(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy().view(np.uint64)
        order = np.lexsort((_gray_rank(codes), rows["block"].to_numpy()))
        nodes = rows["node"].to_numpy()[order]
        first = link_groups(rows["block"].to_numpy()[order], codes[order], max_bits)
        linked = first != np.arange(first.size)
        return pd.DataFrame({"a": nodes[linked], "b": nodes[first[linked]]})

    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["block"].iloc[-1]
        if held and held[-1]["block"].iloc[-1] != last or batch["block"].iloc[0] != last:
            done = batch["block"] != last
            yield close(pd.concat([*held, batch[done]]))
            held, batch = [], batch[~done]
        held.append(batch)
    if held:
        yield close(pd.concat(held))


def _masks(bits: list[int], count: int) -> list[int]:
    """Signed 64-bit masks that share out ``bits`` evenly."""
    masks = [sum(1 << int(bit) for bit in part) for part in np.array_split(bits, count)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, group: int = GROUP) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, a document's own included. Null and empty texts share fingerprint 0 and are linked like any
    others; repeated rows are kept. Rows with a null doc_id have the component of their fingerprint.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    blocks = _masks(list(range(64)), max_bits + 1)
    keyed = nodes.where("node is not null").select("node", F.col("fingerprint").alias("code"))
    patterns = F.array(*[F.col("code").bitwiseAND(F.lit(mask)) for mask in blocks])
    keyed = keyed.select("*", F.posexplode(patterns).alias("turn", "part")).withColumn("block", F.xxhash64("turn", "part"))
    # Codes that share a block differ in its other bits only, so they also share one of as many parts of those.
    others = [_masks([bit for bit in range(64) if not mask >> bit & 1], max_bits + 1) for mask in blocks]
    finer = [F.get(F.array(*map(F.lit, masks)), F.col("turn")).bitwiseAND(F.col("code")) for masks in zip(*others)]
    sizes = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > group)
    parts = F.when(F.col("size").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array(*finer))
    divided = keyed.join(sizes, "block", "left").select("node", "code", "block", F.posexplode(parts).alias("place", "part"))
    grouped = divided.select("node", "code", F.xxhash64("block", "place", "part").alias("block"))
    grouped = grouped.repartition("block").sortWithinPartitions("block")
    links = grouped.mapInPandas(lambda batches: _links(batches, max_bits), "a long, b long")
    found = components(links)
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their near-duplicate component, columns unchanged.

    Rows with a null doc_id are kept.
    """
    found = near_duplicates(docs, shingle, max_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
