from __future__ import annotations

import math
from collections import Counter

import pytest

from rillet.llm.language_model import BACKOFF, score_documents
from tests.llm.documents import table, texts


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_counting_in_all_other_documents(spark, order):
    docs = table(spark, texts(60)).repartition(3)
    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in docs.collect()}
    grams = lambda t: Counter(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    everywhere, size = sum((grams(t) for t in words.values()), Counter()), sum(map(len, words.values()))
    for row in score_documents(docs, order).collect():
        text = words[row["doc_id"]]
        own, total = grams(text), 0.0
        others = lambda gram: everywhere[gram] - own[gram] if gram else max(size - len(text), 1)
        for i in range(len(text)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(text[i - n + 1 : i + 1])
                if others(gram) or n == 1:
                    total += math.log(factor * max(others(gram), 1) / others(gram[:-1]))
                    break
                factor *= BACKOFF
        assert row["n_words"] == len(text)
        assert row["mean_log_score"] == pytest.approx(total / len(text)) if text else row["mean_log_score"] is None


def test_no_documents(spark):
    assert score_documents(table(spark, texts(0)).limit(0)).count() == 0
