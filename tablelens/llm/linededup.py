"""Drop lines that repeat across documents, found with a log-template tree of fixed depth.

The tree's first level is a line's number of words and the next are its leading words, where words
with digits count as variable fields. Lines in the same leaf share a template when at least four fifths
of their words are fixed words that agree, some of them after the leading ones. Lines with too few fixed
words for that, such as rows of numbers, are repeated only when all their words are equal. Of a template
that recurs in several documents, only the first document keeps its lines. Lines of a few words recur by
chance too, so they count as repeated only when a good share of all documents has them, and never when they
are shorter still, like "Yes." or a closing bracket.

Lines that differ in at most d words agree in one of any d + 1 blocks of words. A leaf's templates are
indexed by these blocks, so a line meets only those that have one with it, however large the leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.llm.text import mix, utf8, word_hashes, word_spans
from tablelens.session import shared_dir

#: Leading words that lead to a leaf.
DEPTH = 4
#: Lines of fewer words than ``SHORT`` are repeated when at least ``MANY`` documents and this share of all have them.
SHORT, MANY, SHARE = 5, 10, 0.005
#: Lines with fewer words that have letters are never repeated.
LEAST = 3
SIMILAR = 0.8
#: Fixed words that lines of a template share after the leading ones, which the leaf has in common anyway.
BEYOND = 4
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_ORDER = np.random.default_rng(9).integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def parse(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes | None]]:
    """Number, size, leaf, hash and words of the lines of a text that can be repeated.

    Words are a byte each, 0 for variable fields. Lines that can only be compared as a whole have None.
    """
    data = np.frombuffer(utf8(text), dtype=np.uint8)
    starts, ends = word_spans(data)
    if not starts.size:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64), []
    words = word_hashes(data, starts, ends)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    fixed = digits[ends] == digits[starts]
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=line.size)
    place = np.arange(line.size) - np.repeat(first, sizes)
    whole = mix(np.add.reduceat(words * _ORDER[place & 1023], first) + sizes.astype(np.uint64))
    enough = np.add.reduceat(fixed.astype(int), first) / sizes >= SIMILAR
    enough &= np.add.reduceat((fixed & (place >= DEPTH)).astype(int), first) >= BEYOND
    leaf = sizes.astype(np.uint64)
    for i in range(DEPTH):
        at = np.minimum(first + i, words.size - 1)
        leaf = mix(leaf + np.where(fixed[at], words[at], np.uint64(0)))
    letters = np.append(0, np.cumsum(_LETTER[data]))
    long = (sizes >= SHORT) | (np.add.reduceat((letters[ends] > letters[starts]).astype(int), first) >= LEAST)
    low = np.where(fixed, words % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)
    compared = [
        low[a : a + n].tobytes() if several else None
        for a, n, several in zip(first[long].tolist(), sizes[long].tolist(), enough[long].tolist())
    ]
    columns = line[first].astype(np.int32), sizes.astype(np.int32), leaf.view(np.int64), whole.view(np.int64)
    return *(column[long] for column in columns), compared


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [parse(text) for text in batch["text"]]
        sizes = [len(p[4]) for p in parsed]
        yield pd.DataFrame(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                "line_no": np.concatenate([p[0] for p in parsed]),
                "size": np.concatenate([p[1] for p in parsed]),
                "leaf": np.concatenate([p[2] for p in parsed]),
                "line": np.concatenate([p[3] for p in parsed]),
                "words": [w for p in parsed for w in p[4]],
            }
        )


class Leaf:
    """The templates of one leaf, in order, with the first document of each."""

    def __init__(self, size: int):
        blocks = size // 5 + 1  # one more than the words in which similar lines may differ
        self._bounds = [i * size // blocks for i in range(blocks + 1)]
        self._places: dict[tuple[int, bytes], list[int]] = {}
        self._templates: list[bytes] = []
        self._documents: list[int] = []

    def document(self, words: bytes, low: int) -> int:
        """The first document of the first template that is like a line; the line's own ``low`` if it begins one."""
        keys = [(a, part) for a, b in zip(self._bounds, self._bounds[1:]) if 0 not in (part := words[a:b])]
        near = sorted({place for key in keys for place in self._places.get(key, ())})
        if near:
            signs = np.frombuffer(b"".join([self._templates[i] for i in near]), np.uint8).reshape(len(near), -1)
            line = np.frombuffer(words, np.uint8)
            agree = (signs == line) & (line != 0)
            same = (agree.mean(axis=1) >= SIMILAR) & (agree[:, DEPTH:].sum(axis=1) >= BEYOND)
            if same.any():
                return self._documents[near[int(same.argmax())]]
        for key in keys:
            self._places.setdefault(key, []).append(len(self._templates))
        self._templates.append(words)
        self._documents.append(low)
        return low


def _recurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines that a later document than their template's first has, and this first document.

    Lines come sorted by leaf and first document. Only the templates of the current leaf are held, however
    many lines follow them.
    """
    leaf, current = None, None
    for batch in batches:
        leaves, words, low = batch["leaf"].to_numpy(), batch["words"].to_numpy(), batch["low"].to_numpy(copy=True)
        bounds = np.flatnonzero(np.append(np.diff(leaves, prepend=~leaves[:1]) != 0, True)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            if leaves[start] != current:
                leaf, current = None, leaves[start]
                if end - start == 1 and end < len(batch):
                    continue
            for i in range(start, end):
                leaf = leaf or Leaf(len(words[i]))
                low[i] = leaf.document(words[i], int(low[i]))
        yield pd.DataFrame({"line": batch["line"], "low": low})[batch["high"].to_numpy() > low]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no)`` of every repeated line that an earlier document has too, lines counted from 0."""
    shared_dir(docs.sparkSession)
    lines = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        _lines, "doc_id long, line_no int, size int, leaf long, line long, words binary"
    )
    lines = lines.checkpoint()
    distinct = lines.where("words is not null").groupBy("leaf", "line").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.first("words").alias("words")
    )
    by_leaf = distinct.repartition("leaf").sortWithinPartitions("leaf", "low", "line")
    recurring = by_leaf.mapInPandas(_recurring, "line long, low long")
    equal = lines.where("words is null").select("line", "size", "doc_id").distinct()
    equal = equal.groupBy("line", "size").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("documents"))
    many = max(MANY, SHARE * docs.count())
    repeated = F.col("documents") >= F.when(F.col("size") < SHORT, many).otherwise(2)
    recurring = recurring.union(equal.where(repeated).select("line", "low"))
    return lines.select("doc_id", "line_no", "line").join(recurring, "line").where("doc_id > low").select("doc_id", "line_no")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""
    return pd.Series(
        [
            text if lines is None else "\n".join(kept for i, kept in enumerate(text.split("\n")) if i not in out)
            for text, lines in zip(texts, dropped)
            for out in [set() if lines is None else set(lines.tolist())]
        ],
        dtype=object,
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, other columns and all rows unchanged.

    Documents are ordered by doc_id, and rows that share one should be equal. Rows with a null doc_id
    are left as they are. A null or empty text stays as it is; a document of which every
    line is repeated keeps an empty text.
    """
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    found = rows.join(dropped, "doc_id", "left")
    text = _without("row.text", "lines").alias("text")
    return found.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
