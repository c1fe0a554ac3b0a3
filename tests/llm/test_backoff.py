"""Scores equal those of plain counting."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tablecraft.llm.backoff import score


def plain(texts, order, discount):
    docs = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    counts = Counter(tuple(d[i : i + n]) for d in docs for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def word(d, i):
        penalty = 0.0
        for n in range(min(order, i + 1), 0, -1):
            gram = tuple(d[i - n + 1 : i + 1])
            if counts[gram] > 1:
                context = counts[gram[:-1]] if n > 1 else total
                return penalty + math.log((counts[gram] - 1) / (context - 1)), penalty < 0
            if n > 1:
                penalty += math.log(discount)
        return penalty - math.log(total), True

    return [(len(d), sum(word(d, i)[0] for i in range(len(d))), sum(word(d, i)[1] for i in range(len(d)))) for d in docs]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_plain_counting(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choice(["a", "B", "é", "c9", f"w{rng.randrange(90)}"]) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", "?!", "only-once here", texts[0], texts[0]]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, n_words int")
    rows = sorted(score(frame, order).collect())
    for row, (n_words, total, missed) in zip(rows, plain(texts, order, 0.4), strict=True):
        assert (row.n_words, row.n_backed_off) == (n_words, missed)
        assert row.log_score == pytest.approx(total)
        assert row.mean_log_score == (pytest.approx(total / n_words) if n_words else None)


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, "a a"), (1, None), (1, None)], "doc_id int, text string")
    assert score(frame).count() == 3
    assert score(frame.limit(0)).count() == 0
