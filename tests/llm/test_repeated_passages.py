from __future__ import annotations

from rillet.llm.repeated_passages import remove_repeats, verify
from tests.llm.documents import table, texts


def test_removed_words_equal_brute_force(spark):
    docs = table(spark, texts(150)).withColumnRenamed("score", "n_words").repartition(4)
    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in docs.collect()}
    first = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 12):
            first.setdefault(tuple(words[doc_id][i : i + 13]), doc_id)
    found = remove_repeats(docs).collect()
    assert len(found) == len(words) and sum(r["n_removed"] for r in found) > 0
    for row in found:
        own = words[row["doc_id"]]
        gone = {i + j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < row["doc_id"] for j in range(13)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["kept_text"].encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)


def test_no_documents(spark):
    assert remove_repeats(table(spark, texts(0)).limit(0)).count() == 0


def test_single_runs_are_looked_up_without_a_broadcast(spark, capsys):
    docs = table(spark, texts(3))
    spans = spark.createDataFrame([(2, 0, 1, 1, 0)], "doc_id long, at int, edges int, source long, source_at int")
    verify(spans, docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
