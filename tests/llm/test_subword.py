from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from rillet.llm.subword import encode_texts, vocabulary
from tests.llm.documents import table, texts


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_encode_like_the_library(model):
    pick = random.Random(1)
    rows = ["".join(pick.choice("abc  the▁\n\t.é日🎉<0x>") for _ in range(pick.randrange(200))) for _ in range(2000)]
    rows += ["the" * 60, " " * 100 + "x" + " " * 70, "<s> </s> <0x41>"]
    ids, decoded = vocabulary(model).encode(pa.array(rows))
    library = vocabulary(model).library
    assert ids.to_pylist() == library.encode(rows)
    assert decoded.to_pylist() == library.decode(ids.to_pylist())


def test_documents_with_odd_texts(spark, model):
    docs = table(spark, texts(20))
    expected = {r["doc_id"]: vocabulary(model).library.encode(r["text"] or "") for r in docs.collect()}
    assert {r["doc_id"]: r["ids"] for r in encode_texts(docs, model).collect()} == expected
    assert encode_texts(docs.limit(0), model).count() == 0
