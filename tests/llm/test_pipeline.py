from __future__ import annotations

import corpus_pipeline
from tests.llm.documents import texts


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    plain = [f"every {w} text here says something of its own about {w} and about nothing else at all {w * 2}" for w in ("tree", "boat", "lamp", "road")]
    rows = [(i, t, None if i % 7 == 0 else "en", "web", len(t or "")) for i, t in enumerate([*plain, *plain, *texts(40)])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch).cache()
        assert after.schema.names == docs.schema.names, name
        assert {0, 1, 2, 3} <= {r["doc_id"] for r in after.collect()}, name
        docs = after
    assert not {4, 5, 6, 7} & {r["doc_id"] for r in docs.collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_one_row_of_each_group_stays_also_without_ids(spark, scratch):
    say = lambda w: f"every {w} text here says something of its own about {w} and about nothing else at all {w * 2}"
    rows = [(3, say("tree"), "a"), (3, say("tree"), "a"), (3, say("tree"), "b"), (7, say("tree"), "a"), (None, say("tree"), "a")]
    rows += [(None, say("boat"), "a"), (None, say("lamp"), "a"), (None, say("lamp"), "a"), (3, say("road"), "a")]
    rows = [(i, text, "en", source, len(text)) for i, text, source in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).cache()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, say("boat")), (0, say("lamp")), (3, say("road")), (3, say("tree"))]
    without = kept.where("doc_id IS NULL")
    for _, stage in corpus_pipeline.STAGES[2:]:
        without = stage(spark, without, scratch)
    assert without.count() == 2


def test_columns_of_any_name_pass_all_stages_unchanged(spark, scratch):
    names = ["digest", "_id", "m_email", "score", "n_words", "lang_pred", "kept_text", "spans", "others", "row", "_spans"]
    rows = [(i, text, "en", *[f"{n} {i}" for n in names]) for i, text in enumerate([*texts(30), "write to a@b.co for more about this and that"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        found = docs.collect()
        assert found and docs.columns == ["doc_id", "text", "lang", *names], name
        assert all(row[n] == f"{n} {row['doc_id']}" for row in found for n in names), name
