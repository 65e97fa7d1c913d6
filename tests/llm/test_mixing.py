from collections import Counter

import pytest

from tablelens.llm import mixing


def test_targets_share_out_what_small_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 40), ("B", 50)], "source string, size long")
    found = {r.source: r.target for r in mixing.targets(sizes, (1, 2, 3), 3).collect()}
    # In order B, a, b, null with weights 1, 2, 3, 1: b stops at 30, and 170 words are shared by 1, 2 and 1.
    assert found == pytest.approx({"B": 42.5, "a": 85.0, "b": 30.0, None: 42.5})


def test_taken_words_meet_targets_and_runs_agree(spark):
    rows = [(i, "s%d" % (i % 3 if i % 2 else 0), "word " * (i % 40)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    found = mixing.mix(docs).collect()
    assert len(found) == 400 and all(r.taken <= 3 * r.size for r in found)
    targets = {r.target: r.source_size for r in found}
    taken = Counter()
    for r in found:
        taken[r.target] += r.taken
    assert len(targets) == 3 and all(abs(taken[t] - t) <= 5 for t in targets)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    small = {"a": 3, "b": 5, "c": 17, "d": 400}
    rows = [(i, name, size) for i, (name, size) in enumerate(small.items())] + [(i, "z", 60_000) for i in range(10, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('w ', n) as text")
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert [found[i].taken for i in range(4)] == [3 * size for size in small.values()]
    large = sum(found[i].taken for i in range(10, 110))
    assert abs(large - found[10].target) <= found[10].source_size / mixing.BLOCKS
    counts = {r.source: r["count"] for r in mixing.mixed_documents(docs).groupBy("source").count().collect()}
    assert all(counts[name] == 3 for name in small)


def test_every_source_with_a_target_is_in_the_mix(spark):
    sizes = [("a", 9000), ("b", 400), *(("c", 30 + i % 7) for i in range(200))]
    rows = [(i, name, "w " * n) for i, (name, n) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as _times", "2 as _copy", "3 as row")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["_copy"] for r in mixed.collect()} == {2}
    found = Counter(r.source for r in mixed.collect())
    target = mixing.mix(docs).where("doc_id = 5").first()
    assert found["a"] == 1 and found["b"] == 3
    assert abs(found["c"] - 200 * target.target / target.source_size) <= 2


def test_odd_rows(odd_docs, no_docs):
    found = mixing.mix(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.doc_id for r in found.where("size = 0 and taken = 0").collect()} == {3, 4}
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mixing.mix(no_docs).count() == 0 == mixing.mixed_documents(no_docs).count()
