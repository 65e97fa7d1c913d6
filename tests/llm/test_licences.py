import random

from tablelens.llm import licences


def test_streamed_matches_are_the_longest_runs():
    random.seed(4)
    templates = [[random.choice([b"a", b"b", b"c"]) for _ in range(n)] for n in (9, 14, 5, 14)]
    automaton = licences.Automaton(templates)
    runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    words = [random.choice([b"a", b"b", b"c", b"a", b"x"]) for _ in range(400)]
    found = {place: (state, length) for place, state, length in automaton.stream(words)}
    for i in range(400):
        want = max((n for n in range(1, 15) if tuple(words[max(0, i + 1 - n) : i + 1]) in runs and n <= i + 1), default=0)
        assert found.get(i, (0, 0))[1] == want
        if want:
            whole = {k for k, t in enumerate(templates) if len(t) <= want and words[i + 1 - len(t) : i + 1] == t}
            ends = {number for size, number in automaton.endings[found[i][0]] if size <= want}
            assert {tuple(templates[k]) for k in whole} == {tuple(templates[k]) for k in ends}


def test_phrases_notices_and_odd_rows(spark, odd_docs, no_docs):
    notice = licences.NOTICES["mit"].replace("software and", "program and").replace("merge, ", "")
    rows = [
        (10, "See the MIT\nLicense, or the mit-license; CC BY-NC."),
        (11, f"Some words. {notice} And more."),
        (12, "permission is granted to any person to use the software without fear"),
        (13, "mit licenses, apache\u00e9 license"),
    ]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[10])[1:] == (11, 3, 2, 8, "cc-by,mit", "cc-by,mit", 1.0)
    assert (found[11].n_base, found[11].first_word, found[11].labels) == (0, None, "mit") and 0.6 < found[11].score < 1
    assert (found[12].labels, found[13].labels) == ("", "")
    odd = licences.scan(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("labels <> ''").count() == 0
    assert licences.scan(no_docs).count() == 0


def test_every_notice_is_found_alone_and_among_others():
    scanner = licences.Scanner(licences.PHRASES, licences.NOTICES)
    label = lambda text: {scanner.labels[n]: share for n, share in scanner.scan(text)[2].items()}
    for name, notice in licences.NOTICES.items():
        assert label(f"Some words. {notice} More words.") == {name: 1.0}, name
        edited = notice.split()
        if len(edited) > 12:
            del edited[7]
            assert list(label(" ".join(edited))) == [name], name
    together = " and some other words ".join(licences.NOTICES.values())
    assert label(together) == dict.fromkeys(licences.NOTICES, 1.0)


def test_words_shared_by_notices_count_for_each():
    notices = {"one": "a b c d e f g h", "two": "p q c d e f r s"}
    scanner = licences.Scanner({}, notices, covered=0.5)
    assert {scanner.labels[n]: share for n, share in scanner.scan("x c d e f r s x")[2].items()} == {"two": 0.75}
    assert {scanner.labels[n]: share for n, share in scanner.scan("a b c d e f x y z y x y z p q c d e f")[2].items()} == {"one": 0.75, "two": 0.75}
