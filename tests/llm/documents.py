"""Made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

#: Rows that operators must survive: null, empty, blank, one word, ties, odd characters, a very long word.
ODD = [None, "", " \n\t ", "word", "word", "a  b ", "é▁ 🎉 x", "x" * 30_000, "1 " * 3000]


def texts(count: int, seed: int = 1) -> list[str | None]:
    """Random texts of few different words, of which some copy passages of others, and the odd ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeÉ.") for _ in range(pick.randrange(1, 6))) for _ in range(300)]
    made: list[str] = []
    for _ in range(count):
        text = pick.choices(words, k=pick.randrange(5, 120))
        if made and pick.random() < 0.5:
            other = pick.choice(made).split()
            start = pick.randrange(len(other))
            text[pick.randrange(len(text)) :] = other[start : start + pick.choice([12, 13, 14, 60])]
        made.append(pick.choice([" ", "\n", "  "]).join(text))
    return made + ODD


def table(spark, rows: list[str | None]):
    """Documents with ids in mixed order and a column whose name an operator uses."""
    ids = list(range(len(rows)))
    random.Random(2).shuffle(ids)
    return spark.createDataFrame(list(zip(ids, rows, ["old"] * len(rows))), "doc_id long, text string, score string")
