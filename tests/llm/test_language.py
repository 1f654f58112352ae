from __future__ import annotations

import random

from rillet.llm.language import held_out_languages
from tests.llm.documents import ODD

#: Made-up languages with syllables of their own.
SYLLABLES = {"aa": ["tha", "ing", "wh", "er"], "bb": ["sch", "ung", "ö", "er"], "cc": ["eau", "ç", "que", "er"]}


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(1)
    say = lambda lang: " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(30))
    rows = [(i, say(lang), lang, 0.0) for i, lang in enumerate(pick.choices(sorted(SYLLABLES), k=400))]
    rows += [(1000 + i, text, None, 0.0) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {r["doc_id"]: r for r in held_out_languages(docs).collect()}
    assert len(found) == len(rows)
    held_out = [r for r in rows if found[r[0]]["held_out"] and r[2]]
    assert len(held_out) > 50 and all(found[i]["lang_pred"] == lang for i, _, lang, _ in held_out)
    for i, text, *_ in rows:
        has_letter = any(c.isalpha() for c in text or "")
        assert (found[i]["lang_pred"] != "und") == has_letter and 0 <= found[i]["score"] <= 1
    assert held_out_languages(docs.limit(0)).count() == 0
    assert {r["lang_pred"] for r in held_out_languages(docs.where("lang IS NULL")).collect()} == {"und"}
