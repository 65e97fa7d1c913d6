"""Pack tokenised documents into as few fixed-length sequences as possible, by bin completion.

There are only as many piece lengths as a sequence has tokens, so the whole packing is planned from
the number of pieces of each length. The plan is a branch-and-bound search: it takes the longest piece
left and tries undominated fillings of the room beside it, those that waste least first. A filling serves as
many sequences as the counts allow. A branch is given up when its waste already needs as many
sequences as the best plan found. The search is bounded: it compares fillings that begin with the 64
longest pieces that fit, follows the best three and ends after a number of steps, so it may miss a better
plan, but is never worse than best fit. Pieces then find their places by their rank among those of their
length, wherever they are stored.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.prefix import hash_bucket, running_total
from tablelens.session import shared_dir

END_OF_DOCUMENT = 2
#: How a text is split before its parts are encoded: the rule of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 400_000
#: A text that holds this mark gets the vocabulary's id for it there.
SPECIAL = ("<|endoftext|>", 50256)


class Encoder(dict):
    """Token ids as little-endian bytes, remembered for each part of a text between two spaces.

    A part's ids do not depend on its neighbours as long as no white space touches the spaces around
    it. Other texts are encoded in one go.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _bytes(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, part: str) -> bytes | None:
        if not part or part != part.strip():
            return None
        if part[-1] in ".," and part[-2:-1].isalpha():  # a word and the sign after it are always apart
            ids = self[part[:-1]] + self._bytes(part[-1])
        else:
            ids = self._bytes(" " + part)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", SPECIAL[1:]).tobytes().join(map(self._ordinary, text.split(SPECIAL[0])))

    def _ordinary(self, text: str) -> bytes:
        first, *parts = text.split(" ")
        found = list(map(self.__getitem__, parts))
        if None in found or first != first.rstrip():
            return self._bytes(text)
        return self._bytes(first) + b"".join(found)


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for every piece of ``docs(doc_id, text)``.

    A document is its text's token ids and an end mark; a null text counts as empty. Only documents
    over ``length`` tokens are cut. All their pieces have that length but the first, which takes the rest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder(tokenizer_dir), array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                rows += [(doc_id, i, a, b - a, crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: np.ndarray, length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings and how many sequences use each, when every piece, longest first, goes where it leaves least room."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {length: [(int(counts.sum()), ())]}
    for n in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[n])
        for free in sorted(free for free in room if free >= n):
            # A sequence that takes one piece has less room than before, so it takes as many as fit.
            most = free // n
            while left and room[free]:
                times, filling = room[free].pop()
                full = min(times, left // most)
                used, rest = full, 0
                if full:
                    room.setdefault(free - most * n, []).append((full, filling + (n,) * most))
                if full < times and (rest := left - full * most):
                    room.setdefault(free - rest * n, []).append((1, filling + (n,) * rest))
                    used += 1
                if used < times:
                    room[free].append((times - used, filling))
                left -= full * most + rest
            if not left:
                break
    return [group for groups in room.values() for group in groups if group[1]]


def _fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, those that waste least first.

    Exchanging pieces for one longer piece that fits never hurts. So each filling begins with another
    length and goes on with the longest piece that fits, and of equal ones that with fewer pieces leads.
    """
    found = []
    for first in np.flatnonzero(counts[: room + 1])[::-1][:64].tolist():
        filling, left = [first], room - first
        while left:
            fits = np.flatnonzero(counts[: min(filling[-1], left) + 1])[::-1]
            n = next((n for n in fits.tolist() if counts[n] > filling.count(n)), 0)
            if not n:
                break
            filling.append(n)
            left -= n
        found.append((left, len(filling), tuple(filling)))
    return [filling for _, _, filling in sorted(found)] or [()]


def plan(counts: np.ndarray, length: int, nodes: int = 3_000) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings and how many sequences use each, for ``counts[n]`` pieces of ``n`` tokens.

    The best-fit packing is the first solution; the search tries ``nodes`` steps to find a better one.
    """
    counts = counts.astype(np.int64).copy()
    tokens = int(counts @ np.arange(counts.size))
    least = -(-tokens // length)
    best = best_fit(counts, length)
    fewest = sum(times for times, _ in best)
    path: list[tuple[int, tuple[int, ...]]] = []
    choices: list[Iterator[tuple[int, ...]]] = []
    used = waste = 0
    while fewest > least and nodes > 0:
        nodes -= 1
        remaining = np.flatnonzero(counts)
        if not remaining.size and used < fewest:
            best, fewest = list(path), used
        options: list[tuple[int, ...]] = []
        if remaining.size and -(-(tokens + waste) // length) < fewest:
            longest = int(remaining[-1])
            counts[longest] -= 1
            options = [(longest, *filling) for filling in _fillings(counts, length - longest)[:3]]
            counts[longest] += 1
        choices.append(iter(options))
        while choices and (filling := next(choices[-1], None)) is None:
            choices.pop()
            if path:
                times, undone = path.pop()
                used -= times
                waste -= times * (length - sum(undone))
                np.add.at(counts, list(undone), times)
        if not choices:
            break
        times = min(int(counts[n]) // filling.count(n) for n in filling)
        np.subtract.at(counts, list(filling), times)
        path.append((times, filling))
        used += times
        waste += times * (length - sum(filling))
    return best


def pack(docs: DataFrame, tokenizer_dir: str, length: int = 1024) -> DataFrame:
    """The pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``, their place in a sequence.

    Every sequence is filled from offset 0 without gaps. Repeated documents are packed as often as
    they occur; an empty document is its end mark.
    """
    shared_dir(docs.sparkSession)
    row = F.monotonically_increasing_id().alias("row")
    pieces = token_pieces(docs, tokenizer_dir, length).select(row, "*").checkpoint()
    found = pieces.groupBy("length").count().toPandas()  # at most ``length`` rows
    counts = np.zeros(length + 1, dtype=np.int64)
    counts[found["length"]] = found["count"]
    # Places of each piece length: the first rank they serve, the first sequence, how many, and the offset.
    places: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    ranks, sequence = np.zeros(length + 1, dtype=np.int64), 0
    for times, filling in plan(counts, length):
        offset = 0
        for n in filling:
            places[n].append((int(ranks[n]), sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    tables = [np.array(rows, dtype=np.int64).reshape(-1, 3) for rows in places]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        for n in lengths.unique():
            rows, table = (lengths == n).to_numpy(), tables[n]
            rank = ranks[rows].to_numpy()
            at = np.searchsorted(table[:, 0], rank, side="right") - 1
            out[rows] = np.stack([table[at, 1] + rank - table[at, 0], table[at, 2]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    keyed = pieces.withColumn("order", F.xxhash64("doc_id", "piece")).withColumn("one", F.lit(1))
    ranked = running_total(keyed, ["length"], hash_bucket(F.col("order"), 8), ["order", "row"], "one", "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", place("length", "rank").alias("at")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )
