import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablelens.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_plan_uses_every_piece_once_and_finds_perfect_packings():
    lengths = [n for a in range(1, 50) for n in (a, 100 - a)] + [100] * 3 + [30, 30, 40]
    counts = np.bincount(lengths, minlength=101)
    plan = packing.plan(counts, 100)
    used = np.zeros(101, dtype=int)
    for times, filling in plan:
        assert sum(filling) <= 100
        np.add.at(used, list(filling), times)
    assert (used == counts).all() and sum(times for times, _ in plan) == 53
    assert packing.plan(np.zeros(101, dtype=int), 100) == []


def test_best_fit_places_like_one_piece_at_a_time():
    random = np.random.default_rng(8)
    for _ in range(20):
        lengths = sorted(random.integers(1, random.integers(3, 60), 300).tolist(), reverse=True)
        rooms: list[int] = []
        for n in lengths:
            fits = [room for room in rooms if room >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 60) - n)
        counts = np.bincount(lengths, minlength=61)
        found = packing.best_fit(counts, 60)
        assert sorted(60 - sum(f) for times, f in found for _ in range(times)) == sorted(rooms)
        planned = packing.plan(counts, 60)
        used = np.zeros(61, dtype=int)
        for times, filling in planned:
            np.add.at(used, list(filling), times)
        assert (used == counts).all() and sum(times for times, _ in planned) <= len(rooms)


def test_pieces_hold_the_tokens_and_fill_sequences(spark, odd_docs, no_docs):
    texts = ["It's  two spaces, \n a line\nand more.\n\n", " leading", "trailing ", "a.b,c.. d.", "\u00a0x \u00a0 y", "naïve 漢字, ok."]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "end.<|endoftext|><|endoftext|>  \nnext <|endoftext|", "x  <|endoftext|>."]
    docs = odd_docs.select("doc_id", "text").dropDuplicates().union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    )
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = packing.pack(docs, FOLDER, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs.collect():
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT], dtype="<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (number, at) and crc == zlib.crc32(ids[at : at + length].tobytes())
            assert length == 64 or number == 0
            at += length
        assert at == ids.size
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(odd_docs, FOLDER).where("doc_id = 1").select("sequence_id", "offset").distinct().count() == 2
    assert packing.pack(no_docs, FOLDER).count() == 0
