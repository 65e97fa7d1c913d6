import math
import random
import string
from collections import Counter

import pytest

from tablelens.llm import urls

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/": "block"}


def test_rules_hosts_and_models(spark):
    good = [f"https://news{i}.com/articles/science-{i}.html" for i in range(80)]
    bad = [f"http://x{i}.net/cheap-pills/{i}?buy=now" for i in range(80)]
    odd = {
        1000: (None, "", "", None),
        1001: ("no address", "", "", None),
        1002: ("HTTP://WWW.Shop.COM/en/A?x", "www.shop.com", "/en/A", "www.shop.com/en/"),
        1003: ("ftp://m.shop.com/en/#top", "m.shop.com", "/en/", "shop.com/en/"),
        1004: ("http://shop.com?q=/en/", "shop.com", "", None),
        1005: ("http://notshop.com/en/", "notshop.com", "/en/", "com/"),
        1006: ("http://y.org/articles/science-5.html", "y.org", "/articles/science-5.html", None),
        1007: ("http://y.org/cheap-pills/5", "y.org", "/cheap-pills/5", None),
        1008: ("a://b://c/d", "b:", "//c/d", None),
    }
    rows = list(enumerate(good + bad)) + [(i, url) for i, (url, *_) in odd.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 as host", "2 as text", "3 as rule")
    found = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    assert len(found) == len(rows)
    assert {i: (found[i].host, found[i].path, found[i].rule) for i in odd} == {i: want[1:] for i, want in odd.items()}
    assert [found[i].verdict for i in (1002, 1003, 1005, 1006, 1007)] == ["allow", "block", "allow", "allow", "block"]
    assert {found[i].verdict for i in range(80)} == {"allow"} and {found[i].verdict for i in range(80, 160)} == {"block"}
    # Only the query tells these apart, and the next two have no host.
    queries = [f"http://y.org/?a=/{part}" for part in ("articles/science-5.html", "cheap-pills/7")]
    more = spark.createDataFrame([(i, u) for i, u in enumerate([*queries, "science-5.html", "cheap-pills/7"], 2000)], "page_id long, url string")
    scores = [r.score for r in urls.judge(pages.select("page_id", "url").union(more), RULES).where("page_id >= 2000").orderBy("page_id").collect()]
    assert scores[0] > scores[1] and scores[2] > scores[3]
    assert urls.judge(pages.where("false"), RULES).count() == 0


def _score(text, counts):
    """The score by its definition, with the runs of every length as plain text."""
    padded, logs = "\x02" * 5 + text + "\x03", [0.0, 0.0]
    for kind in (0, 1):
        starts = counts[kind]["\x03"]
        total = sum(n for run, n in counts[kind].items() if len(run) == 1)
        for end in range(6, len(padded) + 1):
            chance = 1 / 256
            for length in range(1, 7):
                run = padded[end - length : end]
                before = run[:-1]
                seen, context = counts[kind][run], total if length == 1 else counts[kind][before] if before.strip("\x02") else starts
                chance = (seen + 2 * chance) / (max(context, seen) + 2)
            logs[kind] += math.log(chance)
    return (logs[1] - logs[0]) / (len(padded) - 5)


def test_scores_stay_exact_with_very_many_different_runs(spark):
    draw = random.Random(4)
    # Made-up addresses whose paths have several hundred thousand different runs.
    texts = [f"a{i}.{'com' if i % 2 else 'net'}/{''.join(draw.choices(string.ascii_lowercase, k=150))}" for i in range(2000)]
    others = ["b.org/news/today", "b.org/" + texts[7][-40:], "b.org/QXZ-QXZ"]
    pages = spark.createDataFrame([(i, f"http://{t}") for i, t in enumerate(texts + others)], "page_id long, url string")
    learned = pages.selectExpr("page_id", "url as text").where("pmod(xxhash64(text), 5) != 0 and page_id < 2000")
    counts = [Counter(), Counter()]
    for page_id, text in learned.collect():
        padded = "\x02" * 5 + text + "\x03"
        counts[page_id % 2].update(padded[e - n : e] for e in range(6, len(padded) + 1) for n in range(1, 7))
    found = {r.page_id: r.score for r in urls.judge(pages, RULES).where("page_id >= 1990").collect()}
    assert found == pytest.approx({i: _score('http://' + (texts + others)[i], counts) for i in found}, abs=1e-9)
    assert len(found) == 13
