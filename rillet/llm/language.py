"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (of one to three characters) that occur in both, each
counted once. Ridge regression on this kernel, one language against the rest, is made cheap by Nyström's
method: a text is compared with some landmark texts only, and all texts of an Arrow slice at once, by
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.shared import slices

#: n-grams are numbered by a hash below this.
GRAMS = 4096
#: Labelled documents per language that the classifier learns from, about.
SAMPLE = 1000
LANDMARKS = 160
#: Bytes of text that are compared at once.
SLICE = 1 << 20
RIDGE = 1e-2
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's number, or a space if it is no letter."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint64)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams occur in each text (rows of 0 and 1), and which texts have a letter."""
    lowered = [(t or "").lower() for t in texts]
    chars = letters()[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    found, code = np.zeros((len(texts), GRAMS), np.float32), np.zeros(len(chars), np.uint64)
    for n in range(3):
        code = code[: len(chars) - n] * np.uint64(0x9E3779B97F4A7C15) + chars[n:] + np.uint64(1)
        whole = text[: len(code)] == text[n : n + len(code)]
        mixed = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(52)
        found[text[: len(code)][whole], mixed[whole]] = 1
    return found, np.bincount(text[chars != 32], minlength=len(texts)) > 0


@dataclass
class Classifier:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: np.ndarray) -> np.ndarray:
        return found @ self.landmarks.T / np.maximum(np.sqrt(found.sum(1)), 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found, known = grams(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.kernel(found) @ self.weights
        best = scores.argmax(1)
        named = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return named, np.where(known, np.clip((scores.max(1).astype(float) + 1) / 2, 0, 1), 0)


def fit(languages: list[str], found: np.ndarray) -> Classifier:
    """Learn from texts' n-grams and languages; landmarks are spread over the languages."""
    names = sorted(set(languages))
    if not names:
        return Classifier([], np.zeros((0, GRAMS), np.float32), np.zeros((0, 0)))
    label = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(label), int)
    for k in range(len(names)):
        turn[label == k] = np.arange((label == k).sum())
    chosen = found[np.argsort(turn, kind="stable")[: max(LANDMARKS, 8 * len(names))]]
    model = Classifier(names, chosen / np.maximum(np.sqrt(chosen.sum(1)), 1)[:, None], np.zeros(0))
    values, vectors = np.linalg.eigh(model.kernel(chosen).astype(float))
    large = values > 1e-6 * values.max()
    root = vectors[:, large] / np.sqrt(values[large])
    features = model.kernel(found).astype(float) @ root
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.bincount(label)[label][:, None]
    inner = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1]) / len(label)
    model.weights = (root @ np.linalg.solve(inner, features.T @ (weight * target))).astype(np.float32)
    return model


def train(docs: DataFrame) -> Classifier:
    """Learn from about `SAMPLE` documents of each language, chosen by a hash of their id.

    Documents with a null text or language are left out. Only the n-grams of the sample, half a kilobyte
    a document, reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], np.zeros((0, GRAMS)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE / n)])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            bits = np.packbits(grams(part.column("text").to_pylist())[0] > 0, axis=1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array([b.tobytes() for b in bits])], ["doc_id", "lang", "bits"])

    rows = sorted(sample.mapInArrow(packed, "doc_id long, lang string, bits binary").collect(), key=lambda r: (str(r["doc_id"]), r["lang"]))
    found = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit([r["lang"] for r in rows], np.unpackbits(found, axis=1).astype(np.float32))


def identify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add lang_pred and score (0 to 1) from the whole text; `und`, 0 without a letter.

    Columns of these names are replaced, others stay.
    """
    docs = docs.drop("lang_pred", "score")
    added = T.StructType().add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            named, scores = model.predict(part.column("text").to_pylist())
            yield part.append_column("lang_pred", pa.array(named, pa.string())).append_column("score", pa.array(scores))

    return docs.mapInArrow(predict, T.StructType(docs.schema.fields + added.fields))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document, having learnt from four fifths of them; `held_out` marks the others."""
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
