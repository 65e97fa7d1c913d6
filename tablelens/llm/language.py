"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text's subwords are the runs of three and four bytes inside its words, word ends included. Each is
hashed to an embedding; their mean goes through a linear layer and a softmax. Both layers are fitted
with stochastic gradient descent. Because the mean and the linear layer are linear, prediction adds
up one precomputed row of class values per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.sampling import per_class
from tablelens.llm.text import utf8

UNKNOWN = "und"
BUCKETS = 1 << 16
_PIECE = 1 << 20
#: Lower-cases A-Z and turns every other ASCII byte that is not a letter into a space.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Hashed subwords of a whole text, a bounded piece at a time."""
    data = _FOLD[np.frombuffer(b" " + utf8(text) + b"  ", dtype=np.uint8)]
    for start in range(0, data.size - 3, _PIECE):
        d = data[start : start + _PIECE + 3]
        inner, ends = d[1:-2] != 32, d[2:-1] != 32
        three = d[:-3] | d[1:-2] << 8 | d[2:-1] << 16
        four = three | d[3:] << 24
        codes = np.concatenate([three[inner], four[inner & ends] ^ np.uint32(0x5BD1E995)])
        yield (codes * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Class values of every subword bucket, and what turns a softmax into a trusted answer."""

    classes: list[str]
    table: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def values(self, text: str | None) -> np.ndarray:
        total, n = np.zeros(len(self.classes)), 0
        for codes in subwords(text):
            total += self.table[codes].sum(axis=0, dtype=np.float64)
            n += codes.size
        return total / max(n, 1)

    def shares(self, values: np.ndarray) -> np.ndarray:
        powers = np.exp(self.sharpness * (values - values.max(axis=-1, keepdims=True)))
        return powers / powers.sum(axis=-1, keepdims=True)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subword counts of each text: at most one entry per bucket, however long the text is."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            counts = sum((np.bincount(codes, minlength=BUCKETS) for codes in subwords(text)), np.zeros(BUCKETS, int))
            codes = np.flatnonzero(counts)
            rows.append((codes.astype(np.int32), (counts[codes] / max(1, counts.sum())).astype(np.float32)))
        yield pd.DataFrame({"lang": batch["lang"], "codes": [r[0] for r in rows], "shares": [r[1] for r in rows]})


def fit(
    labelled: DataFrame, *, rows_per_class: int = 600, width: int = 8, epochs: int = 6, precision: float = 0.99
) -> LanguageModel:
    """Fit on about ``rows_per_class`` documents of every language in ``labelled(doc_id, text, lang)``.

    A fifth of the sample is kept from the fit. It sets the sharpness of the softmax, and the
    threshold: the lowest score from which on answers reach ``precision``.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    chosen = per_class(usable.select("doc_id", "lang"), "doc_id", "lang", rows_per_class).select("doc_id").distinct()
    sample = usable.join(F.broadcast(chosen), "doc_id").select("text", "lang")
    bags = sample.mapInPandas(_bags, "lang string, codes array<int>, shares array<float>").toPandas()
    for column, kind in (("codes", np.int32), ("shares", np.float32)):
        bags[column] = [np.asarray(values, dtype=kind) for values in bags[column]]
    classes = sorted(bags["lang"].unique()) or [UNKNOWN]
    target = np.searchsorted(classes, bags["lang"]) if len(bags) else np.empty(0, int)
    order = sorted(range(len(bags)), key=lambda i: (bags["codes"][i].tobytes(), target[i]))
    random = np.random.default_rng(3)
    random.shuffle(order)
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = random.normal(0, 0.1, (BUCKETS, width))
    layer = random.normal(0, 0.1, (width, len(classes)))
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in random.permutation(train):
            codes, shares = bags["codes"][i], bags["shares"][i]
            mean = shares @ embedding[codes]
            values = mean @ layer
            error = np.exp(values - values.max())
            error /= error.sum()
            error[target[i]] -= 1
            embedding[codes] -= rate * shares[:, None] * (layer @ error)
            layer -= 0.02 * rate * np.outer(mean, error)
    model = LanguageModel(classes, (embedding @ layer).astype(np.float32))
    if held:
        values = np.array([bags["shares"][i] @ model.table[bags["codes"][i]] for i in held])
        truth = target[held]

        def loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(model.shares(values)[np.arange(len(held)), truth] + 1e-12).mean()

        model.sharpness = min(np.geomspace(0.1, 30, 25), key=loss)
        shares = model.shares(values)
        score, right = shares.max(axis=1), shares.argmax(axis=1) == truth
        down = np.argsort(-score, kind="stable")
        reached = np.flatnonzero(right[down].cumsum() / np.arange(1, len(held) + 1) >= precision)
        model.threshold = float(score[down][reached[-1]]) if reached.size else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``docs(doc_id, text)``, from the whole text alone.

    ``score`` is the calibrated probability of the prediction and ``accepted`` tells whether it reaches
    the model's threshold. A null text or one without letters gets ``und`` with score 0.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(model.classes, dtype=object)
        for batch in batches:
            values = np.array([model.values(t) if ok else np.zeros(len(names)) for t, ok in zip(batch["text"], batch["letters"])])
            shares = model.shares(values)
            known = batch["letters"].to_numpy(dtype=bool)
            score = np.where(known, shares.max(axis=1), 0.0)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(known, names[shares.argmax(axis=1)], UNKNOWN),
                    "score": score,
                    "accepted": known & (score >= model.threshold),
                }
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInPandas(
        run, "doc_id long, lang_pred string, score double, accepted boolean"
    )
