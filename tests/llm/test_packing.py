from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from rillet.llm import packing
from tests.llm.documents import table, texts


def test_pieces_hold_the_ids_of_the_tokenizer_and_sequences_have_no_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    assert tokenizer.encode("a<|endoftext|>b", add_special_tokens=False).ids == [64, 50256, 65]
    docs = table(spark, [*texts(60), "<|endoftext|> it's\u0085 x", "a<|endoftext|>b", "a  <|endoftext|><|endoftext|>  \n b <|endoftext|", "<|endoftext|>" * 100])
    rows = packing.pack_pieces(packing.token_pieces(docs, path, capacity=64).cache(), capacity=64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(ids[row["doc_id"]]) and row["length"] <= 64
        assert row["piece"] == 0 or row["length"] == 64
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for row in docs.collect():
        assert ids[row["doc_id"]] == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_very_long_runs_of_white_space_have_the_ids_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, run = Tokenizer.from_file(path), " " * 2_000_000
    rows = [f"a{run}b", f"{run}\n(", f"a{run}", f"a{run}<|endoftext|>b", f"{run}x\u2003{run}\u3000y\x1c{run}\x1cz"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    ids = defaultdict(list)
    for row in packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect():
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for i, text in enumerate(rows):
        assert ids[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], i


def test_few_sequences_are_left_unfilled():
    pick = random.Random(5)
    lengths = Counter(min(1024, int(pick.lognormvariate(5.8, 1)) + 1) for _ in range(20_000))
    plans = [packing.plan_sequences(dict(lengths), 1024, g) for g in packing.GROUPS]
    least = sum(n * count for n, count in lengths.items()) / 1024
    assert not any(any(plan.left.values()) for plan in plans)
    assert min(plan.sequences for plan in plans) < 1.01 * least


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.packed_documents(table(spark, texts(0)).limit(0), path).count() == 0
