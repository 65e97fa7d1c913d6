"""URL filtering: rules decide the hosts they name, and two character models decide the rest.

The URLs that rules accept and reject train one variable-order Markov model each. A character's
probability after the characters before it mixes the counts of all shorter contexts. A URL's value is
the difference of the two log-likelihoods per character, cut where a held-out part of the labelled
URLs is told apart best.

Runs of characters are counted exactly, in a table keyed by the run. URLs are scored in blocks of rows,
each with the counts of its own runs, so the models may outgrow any single machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import shared_dir

ALLOW, BLOCK = "allow", "block"
#: Longest run of characters that is counted: five of context and the next one.
ORDER = 6
#: Weight of the shorter contexts' prediction, in observations.
PRIOR = 2.0
#: Rows scored together are at most two to this power.
_BLOCK_BITS = 12
_BINS = 2000
#: The byte that stands for the end of a URL.
_END = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits columns ``host`` and ``path``, or null.

    A rule such as ``example.com/en/`` fits the host and its subdomains when the path starts alike.
    """

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return same & F.col("path").startswith(slash + path)

    choices = (F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _runs(text: str) -> np.ndarray:
    """For each length, the run that ends at each character, as a number of its own; the end of the text is one too."""
    codes = np.frombuffer(b"\x02" * (ORDER - 1) + text.encode("utf-8", "surrogatepass") + bytes([_END]), dtype=np.uint8)
    n = codes.size - ORDER + 1
    runs = np.zeros((ORDER + 1, n), dtype=np.int64)
    for length in range(ORDER):
        runs[length + 1] = runs[length] * 257 + codes[ORDER - 1 - length : ORDER - 1 - length + n] + 1
    return runs[1:]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for accepted, texts in batch.groupby("accepted")["text"]:
            run, n = np.unique(np.concatenate([_runs(t).ravel() for t in texts]), return_counts=True)
            yield pd.DataFrame({"run": run, "allowed": n * int(accepted), "blocked": n * int(not accepted)})


def _runs_by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block, texts in batch.groupby("block")["text"]:
            yield pd.DataFrame({"block": block, "run": np.unique(np.concatenate([_runs(t).ravel() for t in texts]))})


def _difference(text: str, known: np.ndarray, counts: np.ndarray, totals: np.ndarray, urls: np.ndarray) -> float:
    """Log-likelihood per character as an accepted URL, less that as a rejected one.

    ``counts`` has a column for each of the sorted runs ``known`` and a last one of zeros for all others.
    ``totals`` and ``urls`` are the numbers of characters and URLs learned from.
    """
    runs = _runs(text)
    place = np.searchsorted(known, runs)
    place[np.append(known, -1)[place] != runs] = known.size
    chance = np.full((2, runs.shape[1]), 1 / 256)
    context = np.repeat(totals[:, None], runs.shape[1], axis=1)
    for length in range(ORDER):
        seen = counts[:, place[length]]
        chance = (seen + PRIOR * chance) / (np.maximum(context, seen) + PRIOR)
        # The context of the next longer run is the run of this length that ends one character earlier;
        # that of the first character is the start, which every URL has once.
        context = np.concatenate([urls[:, None], seen[:, :-1]], axis=1)
    return float((np.log(chance[1]) - np.log(chance[0])).mean())


def _scores(texts: DataFrame, counts: DataFrame, totals: np.ndarray, urls: np.ndarray) -> DataFrame:
    """``(row, score)`` for every row of ``texts(row, block, text)``, from ``counts(run, blocked, allowed)``."""

    def score(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.drop_duplicates("run").sort_values("run")
        seen = np.append(found[["blocked", "allowed"]].to_numpy(dtype=float), np.zeros((1, 2)), axis=0).T
        known = found["run"].to_numpy(dtype=np.int64)
        values = [_difference(text, known, seen, totals, urls) for text in rows["text"]]
        return pd.DataFrame({"row": rows["row"], "score": values})

    needed = texts.select("block", "text").mapInPandas(_runs_by_block, "block long, run long")
    found = needed.join(counts, "run").groupBy("block")
    return texts.groupBy("block").cogroup(found).applyInPandas(score, "row long, score double")


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages(page_id, url)``.

    ``verdict`` is the rule's, or else ``allow`` when ``score`` reaches the fitted cut. A null URL or
    one without ``://`` has an empty host and path. The models read whole URLs, queries too; a null one is
    empty text. Without URLs of
    both kinds to learn from, all others are allowed.
    """
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    shared_dir(pages.sparkSession)
    judged = (
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("text"), host_of("url").alias("host"), path_of("url").alias("path"))
        .withColumn("rule", rule_for(rules))
        .withColumn("given", verdict)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    labelled = judged.where("given is not null").select("row", "text", (F.col("given") == ALLOW).alias("accepted"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = labelled.where(~held_out).select("text", "accepted").mapInPandas(_count, "run long, allowed long, blocked long")
    counts = counts.groupBy("run").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).checkpoint()
    # Runs of one character have the numbers up to 256; the end of a URL is one of them.
    single, ends = F.col("run") <= 256, F.col("run") == _END + 1
    sums = counts.agg(*(F.sum(F.when(kind, F.col(c))) for kind in (single, ends) for c in ("blocked", "allowed"))).first()
    totals, urls = np.array([n or 0 for n in sums], dtype=float).reshape(2, 2)
    block = F.shiftright("row", _BLOCK_BITS).alias("block")
    scores = _scores(judged.select("row", block, "text"), counts, totals, urls).checkpoint()
    bin_ = F.greatest(F.lit(0), F.least(F.lit(_BINS), F.floor((F.col("score") + 10) * (_BINS / 20)))).cast("int")
    bins = labelled.where(held_out).join(scores, "row").select("accepted", bin_.alias("bin"))
    bins = bins.groupBy("accepted", "bin").count().toPandas()
    curve = np.zeros((2, _BINS + 2))
    curve[bins["accepted"].astype(int), bins["bin"]] = bins["count"]
    if totals.all() and curve.any(axis=1).all():
        share = curve / curve.sum(axis=1, keepdims=True)
        right = share[0].cumsum() - share[0] + share[1].sum() - (share[1].cumsum() - share[1])
        best = np.flatnonzero(right >= right.max() - 1e-9)  # cuts that tell the two kinds apart equally well
        cut = float(best[[0, -1]].mean()) * 20 / _BINS - 10
    else:
        cut = -np.inf
    scored = judged.join(scores, "row")
    by_model = F.when(F.col("score") >= F.lit(cut), F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("given", by_model).alias("verdict"), "score")
