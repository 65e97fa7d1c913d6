"""Word and shingle hashes of whole texts, computed with numpy inside Spark tasks.

Words are runs of anything but ASCII white space. Hashes are 64-bit, the same in every process.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240101)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes hashed at a time, so that the working arrays stay small for a very long text.
BLOCK = 1 << 20


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; nothing for a null, and lone surrogates pass."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    space = np.ones(data.size + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word, given the words' spans."""
    hashes = np.empty(starts.size, dtype=np.uint64)
    first = 0
    while first < starts.size:
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK)))
        low, lengths = starts[first], ends[first:last] - starts[first:last]
        begins = starts[first:last] - low
        place = np.arange(ends[last - 1] - low) - np.repeat(begins, np.diff(begins, append=ends[last - 1] - low))
        weighted = _BYTE[data[low : ends[last - 1]]] * _PLACE[place & 1023]
        weighted[place >= np.repeat(lengths, np.diff(begins, append=ends[last - 1] - low))] = 0
        hashes[first:last] = np.add.reduceat(weighted, begins)
        first = last
    return mix(hashes)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text, even an empty one, is a single shingle."""
    data = np.frombuffer(utf8(text), dtype=np.uint8)
    words = word_hashes(data, *word_spans(data))
    width = min(size, words.size)
    total = np.full(max(1, words.size - size + 1), width, dtype=np.uint64)
    for i in range(width):
        total += words[i : i + total.size] * _PLACE[i]
    return mix(total)
