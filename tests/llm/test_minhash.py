import numpy as np

from tablelens.llm import minhash


def test_likeness_estimates_the_shared_runs_of_words(spark):
    random = np.random.default_rng(6)
    rows, true = [], []
    for i in range(60):
        words = [f"w{n}" for n in random.integers(0, 5000, 400)]
        cut = int(random.integers(0, 400))
        other = words[:cut] + [f"v{n}" for n in random.integers(0, 5000, 400 - cut)]
        a, b = ({tuple(t[j : j + 5]) for j in range(396)} for t in (words, other))
        rows.append((i, " ".join(words), " ".join(other)))
        true.append(len(a & b) / len(a | b))
    found = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b")).alias("near")
    )
    errors = np.array([r.near for r in found.orderBy("id").collect()]) - true
    assert np.abs(errors).mean() < 0.05 and abs(errors.mean()) < 0.02


def test_odd_rows(odd_docs, no_docs):
    prints = {r.doc_id: bytes(r.p) for r in odd_docs.select("doc_id", minhash.fingerprint("text").alias("p")).collect()}
    assert prints[3] == prints[4] != prints[7] and {len(p) for p in prints.values()} == {128}
    assert no_docs.select(minhash.likeness(minhash.fingerprint("text"), minhash.fingerprint("text"))).count() == 0
