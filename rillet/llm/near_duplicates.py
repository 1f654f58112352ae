"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits.

Candidates come from the generalised pigeonhole principle. The 64 bits are dealt into parts; if each
part i may differ in t_i bits and the sum of t_i + 1 is above the allowed distance, then two linked
fingerprints agree within t_i in some part. The parts and the t_i are chosen by dynamic programming on
the estimated number of candidates. Fingerprints then meet under the values of a part, their own or one
flipped bit away, and are verified over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.shared import slices, write_once

BITS = 64
#: Costs of sending a row and of comparing a pair, in nanoseconds.
ROW, PAIR = 2500.0, 3.0
#: Fingerprints that are compared in one group at most; larger groups are compared in pairs of shares.
GROUP = 20_000
#: Rows of the table of larger groups that are sent to all tasks at most; a larger table is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def fingerprints(docs: DataFrame, shingle: int = 4, kept: Sequence[str] = ("doc_id",)) -> DataFrame:
    """SimHash of every whole text: the columns `kept` and fingerprint (long holding 64 bits).

    Words stand between ASCII white space, A-Z count as a-z, and each shingle counts as often as it
    occurs. A bit is set if it is set in over half the XXH64 hashes (seed 42) of the shingles. A text with
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for part in slices(batches):
            found = np.zeros(part.num_rows, np.uint64)
            for row, text in enumerate(part.column("text").to_pylist()):
                words = (text or "").encode().lower().split()
                if not words:
                    continue
                joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
                ends = ends[min(shingle, len(words)) - 1 :].tolist()
                starts = [0, *(np.cumsum([len(w) + 1 for w in words[: len(ends) - 1]])).tolist()]
                pieces = map(joined.__getitem__, map(slice, starts, ends))
                hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(42)), "<u8", len(ends))
                found[row] = majority(hashes)
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(found.view(np.int64))], [*kept, "fingerprint"])

    return docs.select(*kept, "text").mapInArrow(hashed, docs.select(*kept).schema.add("fingerprint", "long"))


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of any two bits set."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        pairs = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(together.ravel())], ["pair", "n"])

    rows = distinct.select("fingerprint").mapInArrow(both, "pair long, n double").groupBy("pair").agg(F.sum("n")).collect()
    together = np.zeros(BITS * BITS)
    for pair, n in rows:
        together[pair] = n
    return distinct.count(), together.reshape(BITS, BITS)


def deal_bits(together: np.ndarray, total: int, widths: list[int]) -> list[list[int]]:
    """Deal the bits into parts, each time adding the bit most correlated with those in the part."""
    share = together / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    correlation = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for width in widths:
        part = [free.pop(0)]
        while len(part) < width:
            part.append(free.pop(int(np.argmax(correlation[np.ix_(free, part)].sum(1)))))
        parts.append(sorted(part))
    return parts


def choose_parts(together: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the number of bits to flip in each (0 or 1), at the least estimated cost.

    Both sides of a pair flip, so one flipped bit finds pairs that differ in up to two bits of the part.
    """
    mean = np.diag(together) / max(total, 1)
    differ = 2 * mean * (1 - mean)
    best, chosen = np.inf, []
    for count in range(1, distance + 2):
        for first in range(BITS // count, min(BITS, BITS // count + 13), 4):
            rest = [len(x) for x in np.array_split(np.arange(BITS - first), count - 1)] if count > 1 else []
            if count > 1 and min(rest) < 8 or count == 1 and first < BITS:
                continue
            parts = deal_bits(together, total, [first, *rest])
            # cheapest[n]: parts so far cover n of the distance + 1 that are needed
            cheapest: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
            for part in parts:
                near = np.array([1.0, 0.0, 0.0])  # chance to differ in 0, 1 and 2 bits of the part
                for d in differ[part]:
                    near = near * (1 - d) + np.r_[0, near[:2]] * d
                after: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
                for covered, (cost, taken) in cheapest.items():
                    options = [(covered, cost, taken)]
                    for flips in (0, 1):
                        rows = total * (1 + flips * len(part))
                        meet = near[0] + 2 * flips * near[1] + 2 * flips * near[2]
                        options.append((covered + 1 + 2 * flips, cost + ROW * rows + PAIR * total**2 * meet / 2, [*taken, (part, flips)]))
                    for now, price, how in options:
                        now = min(now, distance + 1)
                        if price < after.get(now, (np.inf,))[0]:
                            after[now] = (price, how)
                cheapest = after
            if distance + 1 in cheapest and cheapest[distance + 1][0] < best:
                best, chosen = cheapest[distance + 1]
    return chosen


def part_value(fingerprint: Column, part: list[int]) -> Column:
    return fingerprint.bitwiseAND(F.lit(int(np.array(sum(1 << b for b in part), np.uint64).view(np.int64))))


def forest(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of a group that is connected within `distance`, each reached once."""
    links, left = [], group
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= distance
            if near.any():
                links.extend(zip(repeat(int(here)), left[near].tolist()))
                reached.extend(left[near])
                left = left[~near]
    return links


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between different fingerprints that connect all those within `distance` bits.

    Fingerprints that meet in a group are linked as a forest, so a group of n gives less than n links.
    Groups larger than `GROUP` are cut into shares, and each two shares meet in a group of their own.
    """
    total, together = bit_statistics(distinct)
    parts = choose_parts(together, total, distance)
    meetings = []
    for number, (part, flips) in enumerate(parts):
        own = part_value(F.col("fingerprint"), part)
        flipped = [own.bitwiseXOR(part_value(F.lit(-1).cast("long"), [b])) for b in part] if flips else []
        meetings.append(F.struct(F.lit(number).alias("part"), F.array(own, *flipped).alias("values")))
    met = distinct.select("fingerprint", F.explode(F.array(*meetings)).alias("m"))
    met = met.select("fingerprint", F.col("m.part").alias("part"), F.explode("m.values").alias("value"))
    large = met.groupBy("part", "value").count().where(F.col("count") > GROUP)
    large = write_once(large.select("part", "value", F.ceil(F.col("count") / (GROUP / 2)).cast("int").alias("shares")), "large-groups")
    met = met.join(F.broadcast(large) if large.count() <= BROADCAST_ROWS else large.hint("merge"), ["part", "value"], "left")
    share = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda i: F.least(i, share) * F.col("shares") + F.greatest(i, share))
    met = met.withColumn("shares", F.explode(F.when(F.col("shares").isNull(), F.array(F.lit(-1))).otherwise(others)))
    keys = ["part", "value", "shares"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            now = [np.zeros(0, np.int64)] * 4 if batch is None else [batch.column(c).to_numpy() for c in (*keys, "fingerprint")]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            new = np.flatnonzero(np.any([x[1:] != x[:-1] for x in now[:3]], axis=0)) + 1 if len(now[0]) else np.zeros(0, int)
            bounds = np.r_[0, new, len(now[0])]
            # The last group may go on in the next batch.
            rest = None if batch is None else [x[bounds[-2] :] for x in now]
            starts, ends = (bounds[:-1], bounds[1:]) if batch is None else (bounds[:-2], bounds[1:-1])
            some = ends - starts > 1
            values, links = now[3].view(np.uint64), []
            for start, end in zip(starts[some].tolist(), ends[some].tolist()):
                links.extend(forest(values[start:end], distance))
            ends_of = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends_of[:, 0]), pa.array(ends_of[:, 1])], ["a", "b"])

    grouped = met.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "fingerprint")
    return grouped.mapInArrow(linked, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (hex), component_id.

    Documents are linked if their fingerprints differ in at most `distance` bits; component_id is the
    smallest doc_id that links lead to. Null texts and texts without words all have fingerprint 0.
    """
    own = write_once(fingerprints(docs, shingle), "fingerprints")
    distinct = write_once(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = write_once(near_links(distinct, distance), "links")
    groups = connected_components(links)
    smallest = distinct.join(groups, distinct["fingerprint"] == groups["node"]).groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest")
    first = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return own.join(first, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Exactly one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without an id come after all others, and rows with the same id in the order of a digest of their
    columns. So a row without an id stays if no other row is like it, and of repeated rows one stays.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", digest.alias("digest"))
    own = write_once(fingerprints(rows, shingle, ("doc_id", "digest")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    distinct = write_once(own.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct")
    groups = connected_components(write_once(near_links(distinct, distance), "links"))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").groupBy(F.coalesce("component", "fingerprint").alias("component"))
    first = write_once(grouped.agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")), "first")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    kept = rows.join(first, same, "left_semi")
    # Only equal rows are left more than once; most tables have none, and then their texts needn't be shuffled.
    if own.join(first, same, "left_semi").count() > first.count():
        kept = kept.dropDuplicates(["doc_id", "digest"])
    return kept.select("row.*")
