"""Document quality by Bradley-Terry ranking: scores learned from pairs of preferred and other texts.

The chance that one document is preferred over another is the logistic function of the difference of
their scores, and a score is a weighted sum of the text's features. The cut between good and poor is
a quantile of the scores of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.sampling import per_class
from tablelens.llm.text import utf8, word_hashes, word_spans
from tablelens.session import shared_dir

#: Score of a document that lies exactly at the cut.
CUT_SCORE = 0.3


def features(text: str | None) -> np.ndarray:
    """Shares of every byte value, and how varied, long and repetitive the words are, over the whole text."""
    data = np.frombuffer(utf8(text), dtype=np.uint8)
    bytes_ = np.sqrt(np.bincount(data, minlength=256) / max(1, data.size))
    starts, ends = word_spans(data)
    if not starts.size:
        return np.append(bytes_, np.zeros(6))
    words = np.sort(word_hashes(data, starts, ends))
    runs = np.diff(np.flatnonzero(np.append(np.diff(words, prepend=words[:1] + np.uint64(1)) != 0, True)))
    shares, lengths = runs / words.size, ends - starts
    return np.append(
        bytes_,
        [
            np.log1p(words.size) / 10,
            np.log1p(runs.size) / np.log1p(words.size),
            np.sqrt(shares.max()),
            np.sqrt((shares**2).sum()),
            np.log1p(lengths.mean()),
            np.log1p(lengths.std()),
        ],
    )


@dataclass
class QualityModel:
    """Weights of the standardised features, and the cut between good and poor."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Values from 0 to 1 that reach :data:`CUT_SCORE` at the cut."""
        shifted = np.clip(self.raw(rows) - self.cut, -30, 30)
        return 1 / (1 + np.exp(-shifted) * (1 - CUT_SCORE) / CUT_SCORE)


def fit(
    docs: DataFrame, labels: DataFrame, *, rows_per_class: int = 2500, pairs: int = 400_000, poor: float | None = None
) -> QualityModel:
    """Fit on pairs drawn from about ``rows_per_class`` documents of each label.

    ``labels(doc_id, quality)`` marks preferred documents 1 and others 0; null labels are left out.
    ``poor`` is the quantile of the scores of all ``docs`` below which a document counts as poor; without
    it, the share of label 0 among all given labels.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = labels.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    chosen = per_class(labels, "doc_id", "quality", rows_per_class).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(text).astype(np.float32) for text in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"], "features": rows})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    found = sample.mapInPandas(run, "quality int, features array<float>").toPandas()
    width = features(None).size
    rows = np.array(found["features"].tolist(), dtype=float).reshape(-1, width)
    quality = found["quality"].to_numpy(dtype=int)
    order = np.lexsort((*rows.T[-6:], quality))
    rows, quality = rows[order], quality[order]
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -10.0)
    good, bad = np.flatnonzero(quality == 1), np.flatnonzero(quality == 0)
    if not good.size or not bad.size:
        return model
    model.mean, model.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    z = np.clip((rows - model.mean) / model.scale, -8, 8)
    random = np.random.default_rng(5)
    speed = np.full(width, 1e-8)
    for first, second in zip(*(np.array_split(random.choice(side, pairs), pairs // 256) for side in (good, bad))):
        difference = z[first] - z[second]
        doubt = 1 / (1 + np.exp(np.clip(difference @ model.weights, -30, 30)))
        slope = 1e-3 * model.weights - doubt @ difference / doubt.size
        speed += slope**2
        model.weights -= 0.1 * slope / np.sqrt(speed)
    model.cut = _cut(docs, model, share if poor is None else poor)
    return model


def _cut(docs: DataFrame, model: QualityModel, poor: float) -> float:
    """The middle between the last of the ``poor`` share of documents, in order of raw score, and the next score."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([features(text) for text in batch["text"]]).reshape(len(batch), -1)
            yield pd.DataFrame({"raw": model.raw(rows)})

    shared_dir(docs.sparkSession)
    raw = docs.select("text").mapInPandas(run, "raw double").checkpoint()
    near = raw.agg(F.percentile_approx("raw", float(poor), 10_000)).first()[0]
    value = F.col("raw")
    upto, below, above = raw.agg(
        F.avg((value <= near).cast("int")), F.max(F.when(value < near, value)), F.min(F.when(value > near, value))
    ).first()
    other = above if upto <= poor + 1e-9 else below
    return near if other is None else (near + other) / 2


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([features(text) for text in batch["text"]]).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(rows)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at or above the cut, columns unchanged."""

    @F.pandas_udf("double")
    def value(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(text) for text in texts]).reshape(len(texts), -1)))

    return docs.where(value("text") >= CUT_SCORE)
