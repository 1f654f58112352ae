"""Find stretches of text that repeat themselves with a period, and keep one period of each.

A run is a stretch of words equal to itself some words later, at least one whole period long, so that it
holds two periods or more. Periods under 16 words are found by comparing the text with itself at each lag.
Longer ones are found at scales that double: at scale `w`, blocks of `w` words whose hash is the smallest
of `w` neighbours stand for their surroundings. Inside a run the same blocks come again one period later,
so pairs of equal blocks 2w to 4w words apart are seeds, which grow in both directions as far as the words
agree. Blocks that repeat within themselves say nothing of longer periods and are left out; a longer run
made only of such blocks lies where two short runs of one period meet, and is seeded from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.shared import slices

#: Periods below this are found by comparing the words at every lag; blocks of half as many words start the scales.
DIRECT = 16
LEAST_WORDS = 12
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"
_LAST = np.uint64(2**64 - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring blocks, which differs if they change places."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


class _Words:
    """Word hashes of documents, longest first, each followed by a value of its own that matches nothing.

    `blocks[s]` has a hash of the 2^s words from every place on, as far as documents are long enough.
    """

    def __init__(self, docs: list[np.ndarray]) -> None:
        self.lengths = np.array([len(d) for d in docs], np.int64)
        ends = _mix(np.arange(1, len(docs) + 1, dtype=np.uint64), np.full(len(docs), 0x2545F4914F6CDD1D, np.uint64))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.blocks = [np.concatenate([part for i, d in enumerate(docs) for part in (d, ends[i : i + 1])] or [ends])]
        size = 1
        while 2 * size <= self.lengths.max(initial=0):
            below = self.blocks[-1][: self.reach(2 * size)]
            self.blocks.append(_mix(below[:-size], below[size:]))
            size *= 2

    def reach(self, words: int) -> int:
        """Where the documents with at least so many words end."""
        count = int(np.searchsorted(-self.lengths, -words, "right"))
        return int(self.starts[count - 1] + self.lengths[count - 1] + 1) if count else 0

    def agree(self, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before `at`, and from `at` on, equal those `lag` words later."""
        before, after = np.zeros_like(at), np.zeros_like(at)
        for level in range(len(self.blocks) - 1, -1, -1):
            block, size = self.blocks[level], 1 << level
            for total, first in ((before, at - before - size), (after, at + after)):
                inside = np.flatnonzero((first >= 0) & (first + lag < len(block)))
                same = block[first[inside]] == block[(first + lag)[inside]]
                total[inside[same]] += size
        return before, after


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of every `width` (a power of two) neighbours."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _short_runs(words: _Words) -> Iterator[np.ndarray]:
    """Runs with periods below `DIRECT`, as rows of start, length and period."""
    text = words.blocks[0]
    for lag in range(1, min(DIRECT, len(text))):
        same = np.flatnonzero(text[:-lag] == text[lag:])
        first = np.flatnonzero(np.diff(same, prepend=-2) > 1)
        count = np.diff(first, append=len(same))
        whole = count >= lag
        yield np.stack([same[first[whole]], count[whole] + lag, np.full(whole.sum(), lag)], 1)


def _grown(words: _Words, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    before, after = words.agree(at, lag)
    runs = np.stack([at - before, before + after + lag, lag], 1)
    return _smallest_periods(runs[before + after >= lag])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1)]] if len(runs) else runs


def _block_seeds(words: _Words, width: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal smallest blocks at distances from 2 to 4 times `width`."""
    level = width.bit_length() - 1
    block = words.blocks[level][: words.reach(4 * width)].copy()
    # Blocks inside a run with at least two periods in the block.
    inside = runs[(runs[:, 2] <= width // 2) & (runs[:, 1] >= width) & (runs[:, 0] < len(block))]
    change = np.zeros(len(block) + 1, np.int64)
    np.add.at(change, inside[:, 0], 1)
    np.add.at(change, np.minimum(inside[:, 0] + inside[:, 1] - width + 1, len(block)), -1)
    block[np.cumsum(change)[:-1] > 0] = _LAST
    least = _slide(block, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = _slide(np.concatenate([edge, least, edge]), width, np.maximum) == block
    place = np.flatnonzero(chosen & (block != _LAST))
    place = place[np.argsort(block[place], kind="stable")]
    value, found = block[place], [(np.zeros(0, np.int64),) * 2]
    for next_one in range(1, len(place)):
        apart = place[next_one:] - place[:-next_one]
        near = (value[next_one:] == value[:-next_one]) & (apart < 4 * width)
        if not near.any():
            break
        near &= apart >= 2 * width
        found.append((place[:-next_one][near], apart[near]))
    at, lag = map(np.concatenate, zip(*found))
    return at, lag


def _meeting_seeds(words: _Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two runs with the same period meet: lags at which the first equals the second."""
    runs = runs[runs[:, 1] >= np.maximum(DIRECT, 4 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 0] + runs[:-1, 1])
    found = [(np.zeros(0, np.int64),) * 2]
    for i in np.flatnonzero(meet).tolist():
        (start, length, period), (start2, length2, _) = runs[i].tolist(), runs[i + 1].tolist()
        # Blocks of at least one period differ at all places of a period, so the smallest marks its phase.
        block = words.blocks[(period - 1).bit_length()]
        one, two = (s + int(np.argmin(block[s : s + period])) for s in (start, start2))
        if block[one] != block[two]:
            continue
        lag = np.arange((two - one) % period, min(length, length2) + 1, period)
        first = np.maximum(start, start2 - lag)
        count = np.minimum(start + length, start2 + length2 - lag) - first
        whole = (count >= lag) & (lag >= DIRECT)
        found.append((first[whole], lag[whole]))
    at, lag = map(np.concatenate, zip(*found))
    return at, lag


def find_runs(docs: list[np.ndarray]) -> np.ndarray:
    """All runs in documents given as word hashes, longest document first.

    Returns rows of document, start, length and period, ordered by document, start and period. Every run
    holds two of its smallest period or more, and can't be made longer with that period.
    """
    words = _Words(docs)
    runs = _smallest_periods(np.concatenate([np.zeros((0, 3), np.int64), *_short_runs(words)]))
    width = DIRECT // 2
    while words.reach(4 * width):
        new = runs[(runs[:, 2] <= width // 2) & ((runs[:, 2] > width // 4) | (width == DIRECT // 2))]
        runs = _smallest_periods(np.concatenate([runs, _grown(words, *_meeting_seeds(words, new))]))
        runs = _smallest_periods(np.concatenate([runs, _grown(words, *_block_seeds(words, width, runs))]))
        width *= 2
    doc = np.searchsorted(words.starts, runs[:, 0], "right") - 1
    found = np.column_stack([doc, runs[:, 0] - words.starts[doc], runs[:, 1:]]) if len(runs) else np.zeros((0, 4), np.int64)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add `runs` and `kept_text` to documents with a `text`.

    `runs` holds start (word number from 0), length and smallest period, in words, of every run of at least
    `least_words` words, in order of start and period. `kept_text` has the words that no run contains
    after its first period, one space between them. Words are separated by ASCII white space; a null or
    blank text has no runs and keeps the empty text. Repeated rows are treated alike, other columns are kept,
    and columns of the new names are replaced.
    """
    docs = docs.drop("runs", "kept_text")
    schema = T.StructType(docs.schema.fields + T._parse_datatype_string(f"runs {RUN}, kept_text string").fields)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for part in slices(batches):
            texts = [(text or "").encode().split() for text in part.column("text").to_pylist()]
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            found = find_runs([np.fromiter(map(xxh3_64_intdigest, texts[i]), np.uint64, len(texts[i])) for i in order])
            found = found[found[:, 2] >= least_words]
            runs, bounds = [[] for _ in texts], np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
            for rank in np.flatnonzero(np.diff(bounds)).tolist():
                own = found[bounds[rank] : bounds[rank + 1], 1:]
                text = texts[order[rank]]
                runs[order[rank]] = [dict(zip(("start", "length", "period"), run)) for run in own.tolist()]
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.add.at(change, own[:, 0] + own[:, 1], -1)
                texts[order[rank]] = [text[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            part = part.append_column("runs", pa.array(runs, kind))
            yield part.append_column("kept_text", pa.array([b" ".join(text).decode() for text in texts], pa.string()))

    return docs.mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: smallest start, then period), and digests.

    `exponent_milli` is the length in thousandths of the period. `runs_sha256` digests every run as
    `start,length,period` and a line end, `collapsed_sha256` the text that is left.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
