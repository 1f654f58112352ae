from __future__ import annotations

import re
from collections import Counter

from rillet.llm.quality import measure, quality_verdicts, upper_bound
from tests.llm.documents import table, texts


def test_counts_equal_brute_force(spark):
    rows = [*texts(80), "a b c d e x a b c d e y a b c d e", "one\n \none\ntwo #*|\none"]
    docs = table(spark, rows).withColumnRenamed("score", "lang")
    by_id = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in measure(docs).collect():
        text = by_id[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(again)


def test_rules_reject_only_what_labels_prove_bad(spark):
    good = [f"plain text number {i} with enough quiet words in it to be kept {i * i}" for i in range(1500)]
    bad = [f"LOUD!! TEXT!! NUMBER!! {i}!! WITH!! ENOUGH!! WORDS!! TO!! PASS!! BASE!! RULES!! {i * i}!!" for i in range(200)]
    docs = table(spark, good + bad).withColumnRenamed("score", "lang")
    said = {r["doc_id"]: r["text"].startswith("plain") for r in docs.collect()}
    labels = spark.createDataFrame([(i, int(ok), 0) for i, ok in said.items()], "doc_id long, quality int, toxic int")
    assert {r["doc_id"]: r["kept"] for r in quality_verdicts(docs, labels).collect()} == said
    # Ten labels prove nothing, so nothing is rejected; nor without labels or documents.
    assert quality_verdicts(docs, labels.limit(10)).where("NOT kept").count() == 0
    assert quality_verdicts(docs, labels.limit(0)).where("NOT kept").count() == 0
    assert quality_verdicts(docs.limit(0), labels).count() == 0


def test_exact_binomial_bound():
    # None of 59 rejected: with 95 % confidence the rate is at most 1 - 0.05 ** (1 / 59).
    assert abs(upper_bound(0, 59, 0.05) - (1 - 0.05 ** (1 / 59))) < 1e-9
    assert upper_bound(5, 5, 0.05) == 1
