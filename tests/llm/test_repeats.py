import numpy as np
import pytest

from tablelens.llm import repeats


def brute_force(docs):
    """Spans by document, from a table of every string's first document."""
    first = {}
    texts = {doc: (text or "").encode() for doc, text in docs}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - repeats.LENGTH + 1):
            first.setdefault(texts[doc][i : i + repeats.LENGTH], doc)
    found = {}
    for doc, text in texts.items():
        covered = np.zeros(len(text) + 2, dtype=int)
        for i in range(len(text) - repeats.LENGTH + 1):
            if first[text[i : i + repeats.LENGTH]] < doc:
                covered[i + 1 : i + repeats.LENGTH + 1] = 1
        edges = np.flatnonzero(np.diff(covered)).tolist()
        found[doc] = list(zip(edges[::2], edges[1::2]))
    return found


@pytest.mark.parametrize("group", [0, repeats.GROUP])
def test_spans_match_brute_force(spark, group):
    # Made-up texts with shared passages, runs of one letter and short periods.
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdeé "), 9))
    passages = ["".join(word() for _ in range(random.integers(4, 30))) for _ in range(8)] + ["-" * 130, "ab " * 60, "x" * 49, "x" * 50]
    docs = []
    for i in range(160):
        parts = [random.choice(passages)[random.integers(0, 9) :] if random.random() < 0.4 else word() * random.integers(1, 3) for _ in range(12)]
        docs.append((1000 - i * 3, "".join(parts)))
    docs += [(5, docs[7][1]), (6, docs[7][1]), (7, None), (8, ""), (9, "x" * 49), (10, "word " * 9000), (11, "word " * 9000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in repeats.cut_repeats(df, group=group).collect()}
    want = brute_force(docs)
    assert {doc: [tuple(s) for s in r.spans] for doc, r in found.items()} == want
    for doc, text in docs:
        data = bytearray((text or "").encode())
        for a, b in reversed(want[doc]):
            del data[a:b]
        assert (found[doc].n_bytes, found[doc].kept) == (len((text or "").encode()), bytes(data))


def test_pieces_have_every_window_once_across_blocks(monkeypatch):
    text = np.random.default_rng(4).integers(97, 100, 5000, dtype=np.uint8).tobytes()
    alone = repeats.pieces([text])
    together = [column[repeats.pieces([b"short", text, b"x" * 60])[0] == 1] for column in repeats.pieces([b"short", text, b"x" * 60])]
    assert all(np.array_equal(a, b) for a, b in zip(alone[1:], together[1:]))
    monkeypatch.setattr(repeats, "_BLOCK", 700)
    for _, start, count, *_ in (alone, repeats.pieces([text])):
        assert np.array_equal(np.concatenate([np.arange(a, a + n) for a, n in zip(start, count)]), np.arange(4951))
        assert count.max() <= 60


def test_levels_grow_geometrically():
    random, family, seen = np.random.default_rng(8), repeats.Family(), {}
    for doc in range(40):
        windows = random.integers(0, 5000, 200).astype("S50")
        want = [seen.setdefault(w, doc) < doc for w in windows.tolist()]
        assert family.add(windows, np.full(200, doc)).tolist() == want
    sizes = [level.size for level, _ in family.levels]
    assert sum(sizes) == len(seen) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_odd_rows(spark, odd_docs, no_docs):
    found = repeats.cut_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sorted((r.doc_id, len(r.spans)) for r in found) == [(1, 0), (1, 0), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)]
    assert repeats.cut_repeats(no_docs).count() == 0
    lost = spark.createDataFrame([(None, "a" * 60), (None, "a" * 60), (1, "a" * 60)], "doc_id long, text string")
    assert [len(r.spans) for r in repeats.cut_repeats(lost).collect()] == [0, 0, 0]
