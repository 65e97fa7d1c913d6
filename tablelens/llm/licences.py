"""Licence scans: matching statistics of a generalised suffix automaton, chained into covered spans.

The automaton holds every run of words of the licence templates. A document is streamed through it
word by word: its state is the longest run that ends at the word and occurs in a template. Short
phrases are found wherever they stand in full. Longer notices are found by chaining long matches that
follow each other in the same order as in a template, which bridges edited and left-out words. Words that
several notices share count for each of them; of notices found at the same place, the one that covers most
of it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tablelens.llm.text import utf8

#: Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Customary licence notices, by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files, to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Unless required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "epl": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0 which is available at""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "boost": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license to use, reproduce, display, distribute,
        execute, and transmit the Software""",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": """has waived all copyright and related or neighboring rights to this work""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "all-rights-reserved": "All rights reserved.",
}
#: Lower-cases A-Z and turns every other ASCII byte but 0-9 and a-z into a space.
_FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return utf8(text).translate(_FOLD).split()


class Automaton:
    """Generalised suffix automaton over the words of several templates."""

    def __init__(self, templates: list[list[bytes]]):
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole: dict[int, int] = {}
        for number, template in enumerate(templates):
            state = 0
            for word in template:
                state = self._extend(state, self.words.setdefault(word, len(self.words)))
        #: Every (template, place) where the runs of a state end.
        self.places: list[set[tuple[int, int]]] = [set() for _ in self.next]
        for number, template in enumerate(templates):
            state = 0
            for place, word in enumerate(template):
                state = self.next[state][self.words[word]]
                shorter = state
                while shorter:
                    self.places[shorter].add((number, place))
                    shorter = self.link[shorter]
            self.whole[state] = number
        # Templates that end wherever a state does: its own and those of its suffixes.
        self.endings = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = [(len(templates[self.whole[state]]), self.whole[state])] if state in self.whole else []
            self.endings[state] = own + self.endings[self.link[state]]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _divide(self, state: int, word: int) -> int:
        """The state for the run of ``state`` and ``word`` exactly, split off when it shares one with longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._copy(target, self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._divide(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new = len(self.next) - 1
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._divide(last, word)
        return new

    def stream(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(place, state, length)`` of the longest template run that ends at each word in the vocabulary."""
        ids = np.fromiter(map(self.words.get, words, [-1] * len(words)), dtype=np.int64, count=len(words))
        state = length = 0
        previous = -2
        for place, word in zip((known := np.flatnonzero(ids >= 0)).tolist(), ids[known].tolist()):
            if place != previous + 1:
                state = length = 0
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            previous = place
            yield place, state, length


class Scanner:
    """Finds licence phrases and notices in the words of a document."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], shortest: int = 4, covered: float = 0.6):
        self.labels = [*phrases.values(), *notices]
        self.templates = [words_of(t) for t in (*phrases, *notices.values())]
        self.phrases, self.shortest, self.covered = len(phrases), shortest, covered
        self.automaton = Automaton(self.templates)
        self.runs = [self._runs(state) for state in range(len(self.automaton.next))]

    def _runs(self, state: int) -> dict[int, list[tuple[int, int]]]:
        """For each notice, the ends of its runs that a match in ``state`` ends with, and how long they are at most."""
        found: dict[tuple[int, int], int] = {}
        while self.automaton.length[state] >= self.shortest:
            for place in self.automaton.places[state]:
                found.setdefault(place, self.automaton.length[state])
            state = self.automaton.link[state]
        runs: dict[int, list[tuple[int, int]]] = {}
        for (number, end), length in sorted(found.items()):
            if number >= self.phrases:
                runs.setdefault(number, []).append((end, length))
        return runs

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], dict[int, float]]:
        """Number of words, ``(start, phrase)`` of every phrase, and the covered share of each notice found."""
        words = words_of(text)
        phrases: list[tuple[int, int]] = []
        matches: list[tuple[int, int, list[tuple[int, int]]]] = []
        endings = self.automaton.endings
        for place, state, length in self.automaton.stream(words):
            for size, number in endings[state]:
                if size <= length:
                    if number < self.phrases:
                        phrases.append((place - size + 1, number))
                    elif size < self.shortest:
                        matches.append((place, number, [(size - 1, size)]))
            if length >= self.shortest:
                matches += [(place, number, [(end, min(length, most)) for end, most in ends]) for number, ends in self.runs[state].items()]
        return len(words), phrases, self._strongest(self._chain(matches))

    def _chain(self, matches: list[tuple[int, int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int]]:
        """``(start, last, covered words, notice)`` of every chain of matches in a notice's order that covers enough of it.

        A chain ends where the document has gone on for more than the notice's length without a match.
        """
        chains: list[list[int]] = []
        open_: dict[int, list[int]] = {}
        for place, number, ends in matches:
            chain = open_.get(number)
            after = [e for e in ends if e[0] > chain[4]] if chain and place - chain[1] <= len(self.templates[number]) else []
            end, length = (after or ends)[0]
            if not after:
                chain = open_[number] = [place - length + 1, place - length, 0, number, end - length]
                chains.append(chain)
            chain[2] += min(length, end - chain[4], place - chain[1])
            chain[1], chain[4] = place, end
        return [tuple(c[:4]) for c in chains if c[2] >= self.covered * len(self.templates[c[3]])]

    def _strongest(self, chains: list[tuple[int, int, int, int]]) -> dict[int, float]:
        """Best covered share of each notice, without chains that overlap one of another notice that covers more."""
        best: dict[int, float] = {}
        share = lambda chain: chain[2] / len(self.templates[chain[3]])
        group: list[tuple[int, int, int, int]] = []
        end = -1
        for chain in [*sorted(chains), None]:
            if chain is None or chain[0] > end:
                kept: list[tuple[int, int, int, int]] = []
                for one in sorted(group, key=lambda c: (-c[2], -share(c), c[3])):
                    if all(one[1] < other[0] or other[1] < one[0] for other in kept):
                        kept.append(one)
                        best[one[3]] = max(best.get(one[3], 0.0), share(one))
                group = []
            if chain is not None:
                group.append(chain)
                end = max(end, chain[1])
        return best


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence findings for every row of ``docs(doc_id, text)``; a null text counts as empty.

    Returns ``doc_id, n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places where a
    phrase stands and the smallest and largest start, counting words from 0; ``base_labels`` and
    ``labels``: those of the phrases, and those of notices too, distinct, sorted and comma-joined; and
    ``score``: the largest share of a phrase or notice that the document covers.
    """
    scanner = Scanner(phrases, notices)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n, places, covered = scanner.scan(text)
                starts = [start for start, _ in places]
                base = {scanner.labels[number] for _, number in places}
                labels = base | {scanner.labels[number] for number in covered}
                score = 1.0 if places else max(covered.values(), default=0.0)
                ends = (min(starts), max(starts)) if starts else (None, None)
                rows.append((doc_id, n, len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), min(score, 1.0)))
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double",
    )
