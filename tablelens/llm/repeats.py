"""Find byte strings that an earlier document has too, with families of suffix arrays.

A string of ``LENGTH`` bytes is called a window. Each window is sent to the bucket of the smallest hash
among its runs of 16 bytes, so equal windows meet, and neighbouring windows mostly share a bucket and travel
as one piece of text. Pieces without any like them in their bucket, most of a corpus, are left out by their
hashes alone. Of equal texts and of equal pieces only the first is looked at, since the others repeat it whole.

Each task takes its pieces in order of document, in batches. A new batch gets a suffix array, a sorted list
of its windows. It is scanned against the sorted levels kept from earlier batches, and what it has in common
with them is repeated. Its new windows become a level, and levels of about equal size are merged, so there
are only as many levels as the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.text import mix, utf8

LENGTH = 50
_GRAM = 16
#: Windows per piece at most, a bit of a mask each. Only text that repeats itself has more with the same smallest hash.
_MOST = 60
#: Bytes cut into pieces at a time, so that the working arrays stay small for a very long text.
_BLOCK = 1 << 17
#: The hash of a piece leaves two bits for what is known of it.
_KIND, _COMPARE, _DIVIDED, _WHOLE = 3, 0, 1, 2
#: Buckets with more different pieces are divided by the hash of each window.
GROUP = 100_000
#: A task divides its buckets among so many families, a power of two, one after another, which bounds its memory.
_FAMILIES = 16
_ODD = np.random.default_rng(50).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _block_pieces(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, bucket and hash of the pieces of texts that lie end to end."""
    words = np.ndarray((data.size - 7,), np.uint64, data, strides=(1,))
    grams = mix(words[:-8] * _ODD[0] + words[8:] * _ODD[1])
    least, width = grams, 1
    while width < (span := LENGTH - _GRAM + 1):
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = np.cumsum(sizes)
    begins, stops = ends - sizes, ends - LENGTH + 1
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    run = np.unique(np.concatenate([change, begins, stops[stops < least.size]]))
    length, text = np.diff(run, append=least.size), np.searchsorted(begins, run, "right") - 1
    inside = run < stops[text]
    run, length, text = run[inside], length[inside], text[inside]
    cuts = -(-length // _MOST)
    part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(run, cuts) + part * _MOST
    count = np.minimum(np.repeat(run + length, cuts) - start, _MOST)
    last, piece = start + count + LENGTH - 1 - _GRAM, count.astype(np.uint64)
    for at, odd in zip(range(0, LENGTH + _MOST - 1, _GRAM), _ODD):
        piece += grams[np.minimum(start + at, last)] * odd
    text = np.repeat(text, cuts)
    return text, start - begins[text], count, least[start].view(np.int64), mix(piece).view(np.int64) & ~_KIND


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Place of the text, start, number of windows, bucket and hash of pieces, in order.

    Together the pieces of a text have each of its windows once. They depend on the text alone.
    """
    found, held, room = [(np.empty(0, np.int64),) * 5], [], 0
    blocks = (
        (i, low, text[low : low + _BLOCK + LENGTH - 1])
        for i, text in enumerate(texts)
        for low in range(0, len(text) - LENGTH + 1, _BLOCK)
    )
    for block in chain(blocks, [None]):
        if held and (block is None or room + len(block[2]) > 2 * _BLOCK):
            place, low, data = zip(*held)
            columns = _block_pieces(np.frombuffer(b"".join(data), np.uint8), np.array(list(map(len, data))))
            found.append((np.array(place)[columns[0]], columns[1] + np.array(low)[columns[0]], *columns[2:]))
            held, room = [], 0
        if block:
            held.append(block)
            room += len(block[2])
    return tuple(map(np.concatenate, zip(*found)))


def _is_copy(text: bytes, copies: np.ndarray | None) -> bool:
    """Whether a text's digest is among those that its document has in common with an earlier one."""
    return copies is not None and md5(text).hexdigest() in copies.tolist()


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket and hash of the pieces of every document that is no copy."""
    for batch in batches:
        batch = batch[[named and not _is_copy(utf8(t), c) for named, t, c in zip(batch["named"], batch["text"], batch["copies"])]]
        place, _, _, bucket, piece = pieces([utf8(text) for text in batch["text"]])
        yield pd.DataFrame({"bucket": bucket, "piece": piece, "doc_id": batch["doc_id"].to_numpy()[place]})


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces that repeat an earlier document's as a whole, and first ones with others in their bucket.

    Rows come sorted by bucket, piece and document. What lies beyond the ends of a batch is not known, so the
    first pieces there are passed on, to be compared by their text.
    """
    for batch in batches:
        bucket, piece, doc = (batch[c].to_numpy() for c in ("bucket", "piece", "doc_id"))
        begins = np.append(True, (bucket[1:] != bucket[:-1]) | (piece[1:] != piece[:-1]))
        first, shared = np.flatnonzero(begins), np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
        whole = doc > np.repeat(doc[first], np.diff(first, append=doc.size))
        several = np.minimum.reduceat(doc, shared) < np.maximum.reduceat(doc, shared)
        several &= np.add.reduceat(begins, shared, dtype=int) > 1
        several[[0, -1]] = True
        kept = whole | begins & np.repeat(several, np.diff(shared, append=doc.size))
        yield pd.DataFrame({"doc_id": doc, "piece": piece, "bucket": bucket, "whole": whole})[kept]


def _by_text(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, bucket and hash of the pieces, for one text after another."""
    place, *columns = pieces(texts)
    bounds = np.searchsorted(place, np.arange(len(texts) + 1)).tolist()
    for low, high in zip(bounds, bounds[1:]):
        yield tuple(column[low:high] for column in columns)


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of the pieces of each document to compare; those of divided buckets come as single windows."""
    for batch in batches:
        batch, rows = batch[[k is not None and bool((k & _KIND != _WHOLE).any()) for k in batch["known"]]], []
        texts = [utf8(text) for text in batch["text"]]
        for doc, data, known, columns in zip(batch["doc_id"], texts, batch["known"], _by_text(texts)):
            wanted = np.flatnonzero(np.isin(columns[-1], known[known & _KIND != _WHOLE] & ~_KIND))
            wanted = wanted[np.unique(columns[-1][wanted], return_index=True)[1]]
            single = set((known[known & _KIND == _DIVIDED] & ~_KIND).tolist())
            for at, n, key, name in zip(*(column[wanted].tolist() for column in columns)):
                if name in single:
                    rows += [(None, doc, name, i, data[at + i : at + i + LENGTH]) for i in range(n)]
                else:
                    rows.append((key, doc, name, 0, data[at : at + n + LENGTH - 1]))
        yield pd.DataFrame(rows, columns=["bucket", "doc_id", "piece", "first", "text"])


class Family:
    """Sorted levels of different windows, each with the first document that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether an earlier document has each window; documents must not come before those added earlier."""
        order = np.argsort(windows, kind="stable")
        windows, docs = windows[order], docs[order]
        begins = np.append(True, windows[1:] != windows[:-1])
        new, first = windows[begins], docs[begins]
        known = np.zeros(new.size, dtype=bool)
        for level, owners in self.levels:
            place = np.minimum(np.searchsorted(level, new), level.size - 1)
            same = level[place] == new
            first[same] = owners[place[same]]
            known |= same
        repeated = np.empty(windows.size, dtype=bool)
        repeated[order] = docs > first[np.cumsum(begins) - 1]
        if not known.all():
            self.levels.append((new[~known], first[~known]))
        while len(self.levels) > 1 and self.levels[-2][0].size < 2 * self.levels[-1][0].size:
            both = [np.concatenate(pair) for pair in zip(self.levels.pop(-2), self.levels.pop())]
            merged = np.argsort(both[0], kind="stable")  # two sorted runs
            self.levels.append((both[0][merged], both[1][merged]))
        return repeated


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A mask per piece of its windows that an earlier document has; pieces come in order of slice and document."""
    family, current = Family(), None
    for batch in (part for whole in batches for _, part in whole.groupby("slice")):
        if current != batch["slice"].iloc[0]:
            family, current = Family(), batch["slice"].iloc[0]
        sizes = batch["text"].str.len().to_numpy()
        counts = sizes - LENGTH + 1
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        text = np.frombuffer(b"".join(batch["text"]), dtype=np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts].view(f"S{LENGTH}").ravel()
        seen = family.add(windows, np.repeat(batch["doc_id"].to_numpy(), counts))
        bits = seen.astype(np.int64) << (inside + np.repeat(batch["first"].to_numpy(), counts))
        mask = np.add.reduceat(bits, np.cumsum(counts) - counts)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "piece": batch["piece"], "mask": mask})[mask != 0]


def _spans(pieces_of: tuple[np.ndarray, ...], names: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs of bytes that repeated windows cover, given masks for sorted piece names."""
    start, count, _, piece = pieces_of
    place = np.minimum(np.searchsorted(names, piece), names.size - 1)
    hit = names[place] == piece
    start, count, mask = start[hit], count[hit], masks[place[hit]]
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    window = (np.repeat(start, count) + inside)[np.repeat(mask, count) >> inside & 1 == 1]
    gap = np.flatnonzero(np.diff(window) > LENGTH)
    return window[np.append(0, gap + 1)[: window.size]], window[np.append(gap, -1)[: window.size]] + LENGTH


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, none = [utf8(text) for text in batch["text"]], np.empty(0, np.int64)
        found = {
            i: (np.array([0]), np.array([len(text)]))
            for i, (text, copies) in enumerate(zip(texts, batch["copies"]))
            if _is_copy(text, copies)
        }
        marks = [
            (np.append(none if known is None else known[known & _KIND == _WHOLE] & ~_KIND, none if piece is None else piece), none if mask is None else mask)
            for known, piece, mask in zip(batch["known"], batch["piece"], batch["mask"])
        ]
        marked = [i for i, (names, _) in enumerate(marks) if names.size and i not in found]
        for i, columns in zip(marked, _by_text([texts[i] for i in marked])):
            names, masks = marks[i]
            masks = np.append(np.full(names.size - masks.size, -1), masks)
            order = np.argsort(names, kind="stable")
            first = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]) != 0)
            found[i] = _spans(columns, names[order][first], np.bitwise_or.reduceat(masks[order], first))
        rows = []
        for i, (doc, data) in enumerate(zip(batch["doc_id"], texts)):
            spans = list(zip(*(edge.tolist() for edge in found[i]))) if i in found else []
            edges = [0, *chain(*spans), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc, len(data), [{"start": a, "end": b} for a, b in spans], kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})


def cut_repeats(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs(doc_id, text)``.

    ``spans`` are the runs of bytes covered by strings of ``LENGTH`` bytes that also start in a document with
    a smaller doc_id; ``kept`` has the other bytes, which may end inside a character. All documents are judged
    by their whole texts, not by what is left of them. A null text is empty. Rows with the same doc_id don't
    repeat each other, and those without one neither repeat nor are repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    digests = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    digests = digests.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    copies = digests.join(firsts, "digest").where("doc_id > low").groupBy("doc_id").agg(F.collect_set("digest").alias("copies"))
    # Texts are shuffled once: every join below is by document and keeps all of them.
    docs = docs.join(copies, "doc_id", "left")

    order = ["bucket", "piece", "doc_id"]
    named = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text", "copies")
    hashes = named.mapInPandas(_hashes, "bucket long, piece long, doc_id long")
    hashes = hashes.repartitionByRange(*order).sortWithinPartitions(*order)
    alike = hashes.mapInPandas(_alike, "doc_id long, piece long, bucket long, whole boolean")

    # A row stands for over ``group`` different pieces of text, so the table is tiny beside the documents.
    large = alike.where("not whole").groupBy("bucket").count().where(F.col("count") > group)
    large = F.broadcast(large.select("bucket", F.lit(_DIVIDED).alias("large")))
    kind = F.when(F.col("whole"), _WHOLE).otherwise(F.coalesce("large", F.lit(_COMPARE)))
    known = alike.join(large, "bucket", "left").select("doc_id", (F.col("piece") + kind).alias("known"))
    known = docs.join(known.groupBy("doc_id").agg(F.collect_list("known").alias("known")), "doc_id", "left")
    texts = known.mapInPandas(_texts, "bucket long, doc_id long, piece long, first long, text binary")
    bucket = F.hash(F.coalesce("bucket", F.xxhash64("text"))).alias("bucket")
    texts = texts.select(bucket, "doc_id", "piece", "first", "text").repartition("bucket")
    texts = texts.withColumn("slice", F.col("bucket").bitwiseAND(_FAMILIES - 1)).sortWithinPartitions("slice", "doc_id")
    masks = texts.mapInPandas(_repeated, "doc_id long, piece long, mask long")
    masks = masks.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "mask")).alias("found"))
    found = known.join(masks, "doc_id", "left").select(
        "doc_id", "text", "copies", "known", F.col("found.piece").alias("piece"), F.col("found.mask").alias("mask")
    )
    return found.mapInPandas(_cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
