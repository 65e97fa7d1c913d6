import pytest

from tablelens.llm import topk

NAN, INF = float("nan"), float("inf")


def brute_force(vectors, queries, k):
    rows = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        rows += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_size", [2, 4096])
def test_ties_large_values_and_few_rows(spark, block_size):
    vectors = [(i, [i % 7 - 3, (i * i) % 11, 2**30 * (i % 2)]) for i in range(60)] + [(i, [1, 2, 3]) for i in range(60, 90)]
    df = spark.createDataFrame(vectors, "id long, vector array<long>").repartition(4)
    found = topk.search(df, df.where("id % 20 = 0"), k=10, block_size=block_size)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, [v for v in vectors if v[0] % 20 == 0], 10)
    few = df.where("id < 4")
    assert topk.search(few, few, k=10).count() == 12


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.0005]), (2, None), (3, [NAN, 1.0]), (4, [INF, 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0]), (7, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = topk.quantise(df, "vec_id", "embedding")
    assert {r.id: r.vector for r in whole.collect()} == {1: [512, -1], 6: [1024, 1024], 7: [2048]}
    found = topk.search(whole, whole.where("id = 1"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 7, 512 * 2048), (1, 2, 6, 511 * 1024)]
    assert topk.search(whole.where("false"), whole.where("false")).count() == 0
