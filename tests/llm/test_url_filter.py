"""Url parts and rules against plain versions; splits against all splits; naive Bayes on a clear case."""

from __future__ import annotations

import math
import random
from itertools import combinations

from tablecraft.llm.url_filter import Rule, best_split, judge, segmented

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/de/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(str(r)), default=None)
    return host, path, best and str(best), best and best.verdict


def test_rules(spark):
    hosts = ["org", "Example.ORG", "a.example.org", "xexample.org", "b.com", "com", "net", "É.org", "", "x.org:80"]
    ends = ["", "/", "/es/", "/es", "/en/12", "/en/2?a=/en/1", "?q", "#/es/", "/de/x#y", "/DE/", "/a://b/"]
    urls = [s + h + e for s in ("http://", "", "x://", "a?b://") for h in hosts for e in ends] + [None, "", "mailto:x"]
    pages = spark.createDataFrame([(k, u, None, 0) for k, u in enumerate(urls)], "page_id int, url string, html string, host int")
    for row in judge(pages, RULES).collect():
        host, path, rule, verdict = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert row.verdict in ("allow", "block") and verdict in (None, row.verdict)


def test_split_is_the_most_probable(spark):
    rng = random.Random(8)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 4))): rng.randrange(1, 50) for _ in range(9)}
    total = sum(counts.values())

    def cost(words):
        return sum(
            -math.log(counts[w] / total) if w in counts else math.log(total) + math.log(10) * (len(w) - 1) + 1 for w in words
        )

    names = ["".join(rng.choice("abc") for _ in range(n)) for n in range(1, 10)]
    found = segmented(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(list(counts.items()), "word string, n long"))
    for name, words in found.collect():
        every = [
            [name[a:b] for a, b in zip([0, *cut], [*cut, len(name)], strict=True)]
            for k in range(len(name))
            for cut in combinations(range(1, len(name)), k)
        ]
        assert "".join(words) == name and words == best_split(name, counts, total)
        assert math.isclose(cost(words), min(map(cost, every)))


def test_learns_words_from_rules(spark):
    html = "<p>cheap pills and good news of the day</p>"
    rows = [(k, f"http://cheappills{k}.com/de/buy", html) for k in range(20)]
    rows += [(100 + k, f"http://goodnews{k}.org/day", html) for k in range(20)]
    rows += [(200, "http://pillscheap.net/buy", html), (201, "http://newsgood.net/day", html), (None, None, None), (202, "http://newsgood.net/day", html)]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, "page_id int, url string, html string"), RULES).collect()}
    assert (found[200], found[201], found[202]) == ("block", "allow", "allow")
    assert len(found) == 44


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id int, url string, html string"), RULES).count() == 0
