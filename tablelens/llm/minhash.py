"""Document fingerprints by one-permutation MinHash with optimal densification and b-bit packing.

Every run of five words is hashed once. The hash's leading bits name a bin, and each bin keeps its
smallest hash. An empty bin copies another one, found by a sequence of hashed probes that is the same
for every document, so two documents agree on a bin with the probability of their likeness. Only the
low bits of each bin are stored; the estimate corrects for the bins that then agree by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.llm.text import mix, shingle_hashes

SHINGLE = 5
BINS = 256
BITS = 4
_BIN = np.arange(BINS, dtype=np.uint64)
_SHIFT = np.uint64(64 - (BINS - 1).bit_length())


def pack(text: str | None) -> bytes:
    """Fingerprint of a whole text: ``BINS`` values of ``BITS`` bits. A null text counts as empty."""
    hashes = np.sort(shingle_hashes(text, SHINGLE))
    first = np.minimum(np.searchsorted(hashes, _BIN << _SHIFT), hashes.size - 1)
    values = hashes[first]
    full = values >> _SHIFT == _BIN
    missing, attempt = np.flatnonzero(~full), 0
    while missing.size:
        attempt += 1
        probe = (mix(_BIN[missing] + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = full[probe]
        values[missing[found]] = values[probe[found]]
        missing = missing[~found]
    low = (values & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


@F.pandas_udf(T.BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(pack)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    apart = np.frombuffer(b"".join(a), np.uint8) ^ np.frombuffer(b"".join(b), np.uint8)
    same = ((apart >> BITS == 0).astype(int) + (apart & (2**BITS - 1) == 0)).reshape(len(a), -1).sum(axis=1)
    chance = 1 / 2**BITS
    return pd.Series(np.clip((same / BINS - chance) / (1 - chance), 0, 1))


def fingerprint(text: str | Column) -> Column:
    """The packed fingerprint of a text column; equal texts have equal fingerprints."""
    return _fingerprint(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of five-word runs that two texts have in common, from 0 to 1, by their fingerprints."""
    return _likeness(a, b)
