import numpy as np
import pytest

from tablelens.llm import simhash
from tablelens.llm.components import components


def brute_force(codes, max_bits):
    labels = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if bin(a ^ codes[j]).count("1") <= max_bits:
                old, new = sorted((labels[i], labels[j]), reverse=True)
                labels = [new if label == old else label for label in labels]
    return labels


def test_links_match_brute_force():
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (400, 3), dtype=np.uint64)
    codes = np.unique(base[random.integers(0, 30, 400)] ^ np.bitwise_xor.reduce(flips, axis=1))
    codes = codes[np.argsort(simhash._gray_rank(codes))]
    found = simhash.link_groups(np.zeros(codes.size, dtype=np.int64), codes, 3)
    want = brute_force([int(c) for c in codes], 3)
    assert [found.tolist().index(f) for f in found] == [want.index(w) for w in want]


@pytest.mark.parametrize("group", [1, simhash.GROUP])
def test_components_of_edited_documents_match_brute_force(spark, group):
    random = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 900, 120)) for _ in range(12)]
    rows = []
    for i in range(60):
        words = texts[i % 12].split()
        words[random.integers(0, 120)] = "edited"
        rows.append((100 - i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, group=group).collect()}
    ids = sorted(found)
    want = brute_force([found[i][0] % 2**64 for i in ids], 3)
    assert [found[i][1] for i in ids] == [ids[want.index(w)] for w in want]
    assert len(set(want)) < 60


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "One two  THREE\tfour five six"
    shingles = ["one two three", "two three four", "three four five", "four five six"]
    row = spark.createDataFrame([(s,) for s in shingles], "s string").selectExpr("xxhash64(s) as h").collect()
    want = sum(1 << b for b in range(64) if sum(r.h >> b & 1 for r in row) > 2)
    assert simhash.fingerprint(text, 3) % 2**64 == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.doc_id: r.component_id for r in found.where("fingerprint = 0").collect()} == {3: 3, 4: 3}
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 3, 5, 6, 7]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert components(links).where("component <> 0").count() == 0
    assert components(links).count() == 199
