"""Encode and decode text with a merge-type (BPE) SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the piece they would make,
ties from the left, and merges the best pair until none is left. No piece of such a vocabulary has a
space after another character, so a text is cut before each run of spaces and every distinct unit of
an Arrow slice is encoded once. The sentencepiece library encodes the same distinct units as a check.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import slices

SPACE = "▁"
NEVER = np.int64(1) << 62
#: Longer units get an agenda of their own; shorter ones are merged side by side.
LONG_UNIT = 64


class MergeVocabulary:
    """The pieces of a model as arrays: which pairs merge, into what, and in which order."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=model_path)
        special = lambda i: sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i)
        ids = {sp.id_to_piece(i): i for i in range(len(sp)) if not special(i)}
        self.size = len(sp)
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        spelling = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)]
        for b, i in enumerate(self.byte_ids):
            spelling[i] = bytes([b])
        self.spelling = pa.array(spelling, pa.binary())
        # A character that is no piece by itself is numbered after the vocabulary by its code point.
        symbol = lambda s: ids.get(s, self.size + ord(s) if len(s) == 1 else None)
        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        order = {s: n for n, s in enumerate(sorted({sp.get_score(i) for i in ids.values()}, reverse=True))}
        self.pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = order[sp.get_score(i)] << 32 | i
        self.keys = np.array(sorted(self.pairs), np.int64)
        self.found = np.array([self.pairs[k] for k in self.keys.tolist()], np.int64)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair its place in the agenda (high half) and the merged piece (low half)."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.found[at], NEVER)

    def encode_long(self, symbols: list[int]) -> list[int]:
        """One unit with a heap of pairs; `after` and `before` link the symbols that are left."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(symbols)
            if j < len(symbols) and (m := self.pairs.get(symbols[i] << 32 | symbols[j])) is not None:
                heapq.heappush(agenda, (m >> 32, i, symbols[i], symbols[j]))

        for i in range(len(symbols)):
            offer(i)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = self.pairs[left << 32 | right] & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units one after another, and the number of ids of each unit."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        symbols, unit = self.of_char[points], np.repeat(np.arange(len(units)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        if (long := np.flatnonzero(lengths > LONG_UNIT)).size:
            ends = np.cumsum(lengths)
            for k in long:
                ids = self.encode_long(symbols[ends[k] - lengths[k] : ends[k]].tolist())
                done.append((np.array(ids, np.int32), np.full(len(ids), k)))
            short = (lengths <= LONG_UNIT)[unit]
            symbols, unit = symbols[short], unit[short]
        agenda = np.full(len(symbols), NEVER)
        same = np.flatnonzero(unit[1:] == unit[:-1])
        agenda[same] = self.merges(symbols[same], symbols[same + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            sizes = np.diff(np.r_[starts, len(unit)])
            place = np.where(agenda < NEVER, (agenda >> 32) << 32 | np.arange(len(unit)), NEVER)
            best = np.minimum.reduceat(place, starts)
            active = np.repeat(best < NEVER, sizes)
            done.append((symbols[~active], unit[~active]))
            at = best[best < NEVER] & 0xFFFFFFFF
            symbols[at] = agenda[at] & 0xFFFFFFFF
            kept = active.copy()
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            symbols, unit, agenda = symbols[kept], unit[kept], agenda[kept]
            agenda[at] = NEVER
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed + 1 < len(unit)]
            changed = changed[unit[changed] == unit[changed + 1]]
            agenda[changed] = self.merges(symbols[changed], symbols[changed + 1])
        symbols, unit = (np.concatenate(x) for x in zip(*done)) if done else (symbols, unit)
        order = np.argsort(unit, kind="stable")
        symbols, unit = self.spell_unknown(symbols[order], unit[order])
        return symbols, np.bincount(unit, minlength=len(units))

    def spell_unknown(self, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each character without a piece by the ids of its UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        chars, which = np.unique(symbols[unknown], return_inverse=True)
        spelled = [np.frombuffer(chr(c - self.size).encode(), np.uint8) for c in chars]
        sizes = np.array([len(b) for b in spelled], np.int64)
        count = np.ones(len(symbols), np.int64)
        count[unknown] = sizes[which] if len(chars) else 1
        first = np.cumsum(count) - count
        symbols, unit = np.repeat(symbols, count), np.repeat(unit, count)
        for j in range(4):
            here = sizes[which] > j if len(chars) else np.zeros(0, bool)
            ids = np.array([self.byte_ids[b[j]] if len(b) > j else 0 for b in spelled], np.int32)
            symbols[first[unknown[here]] + j] = ids[which[here]] if len(chars) else 0
        return symbols, unit

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids and the text decoded from them, for each text; null counts as empty."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten().dictionary_encode()
        code = words.indices.to_numpy().astype(np.int64)
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # A unit ends with a word, or with the text; empty parts before it are further spaces.
        closes = pc.greater(pc.binary_length(words.dictionary), 0).to_numpy(zero_copy_only=False)[code]
        closes[bounds[1:] - 1] = True
        ends = np.flatnonzero(closes)
        spaces = np.diff(np.r_[-1, ends]) - 1
        units_before = np.searchsorted(ends, bounds)
        distinct, which = np.unique(code[ends] << 32 | spaces, return_inverse=True)
        plain = words.dictionary.take(pa.array(distinct >> 32)).to_pylist()
        plain = [" " * n + w for n, w in zip((distinct & 0xFFFFFFFF).tolist(), plain)]

        ids, sizes = self.encode_units([SPACE + p.replace(" ", SPACE) for p in plain])
        first = np.cumsum(sizes) - sizes
        self.check(plain, ids.tolist(), first.tolist() + [len(ids)])

        # An empty text has no ids, not even the space that encoding puts before a text.
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        each = np.where(np.repeat(empty, np.diff(units_before)), 0, sizes[which])
        before = np.r_[0, np.cumsum(each)]
        at = np.repeat(first[which] - before[:-1], each) + np.arange(before[-1])
        encoded = pa.ListArray.from_arrays(pa.array(before[units_before], pa.int32()), pa.array(ids[at], pa.int32()))
        return encoded, self.decode(encoded)

    def check(self, plain: list[str], ids: list[int], bounds: list[int]) -> None:
        """Compare units with the library, which puts the first space before each by itself."""
        known = self.library.encode(plain, num_threads=1)
        for unit, start, end, expected in zip(plain, bounds, bounds[1:], known):
            if ids[start:end] != expected and unit:
                raise ValueError(f"{unit!r}: {ids[start:end]} by the agenda, {expected} by the sentencepiece library")

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Join the pieces of each list of ids, without the space that encoding put before the text."""
        spelled = pa.ListArray.from_arrays(encoded.offsets, self.spelling.take(encoded.values))
        return pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)


@lru_cache(maxsize=2)
def vocabulary(model_path: str) -> MergeVocabulary:
    return MergeVocabulary(model_path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every text and the text decoded from them: doc_id, ids, decoded.

    One row per row of `docs`, whose other columns are not read. A null text counts as empty and has
    no ids. `model_path` names the model file on every node.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, decoded = vocabulary(model_path).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def subword_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, to compare two encodings."""
    return encode_texts(docs, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
