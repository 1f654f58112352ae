"""The tree of shared beginnings of conversations, and what caching them would save.

Conversations that begin with the same turns share the nodes of those turns. The tree is peeled from its
deepest level up: nodes of one level are the conversations that end there and what is left of the level
below after its last turn is cut off, grouped by their turns. Each level is one grouped aggregate over the
sums of the level below, so members, leaves and savings of a whole subtree are known when its top is found.
The last turns that only one text of a conversation has form a chain, which is peeled in one step; so there
are as many levels to group as turns that different conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import write_once

#: Bytes of the key of a node, a digest of all turns up to it.
KEY = 16
#: Conversations whose ids agree but for so many bits are joined in one step.
ID_BITS = 12
#: So many levels are put together in one table.
LEVELS = 16


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `path` (the keys of its nodes) and `words` (up to each turn)."""
    turn = lambda name, kind, default=None: (F.coalesce(name, F.lit(default)) if default is not None else F.col(name)).cast(kind).alias(name)
    said = turns.select(turn("conv_id", "bigint"), F.lit(1).alias("said"), "turn", turn("role", "string", ""), turn("text", "string", ""))
    known = conversations.select(turn("conv_id", "bigint")).distinct().select("conv_id", F.lit(0).alias("said"), *[F.lit(None).cast(said.schema[c].dataType).alias(c) for c in ("turn", "role", "text")])
    rows = said.unionByName(known).where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "text")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, words = None, [], []
        done = lambda ended: pa.RecordBatch.from_arrays(
            [pa.array([e[i] for e in ended], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64())))], ["conv_id", "path", "words"]
        )
        for batch in batches:
            ended = []
            for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "role", "text"))):
                if conv_id != last:
                    if last is not None:
                        ended.append((last, b"".join(path), words))
                    last, path, words = conv_id, [], []
                if is_turn:
                    role, text = role.encode(), text.encode()
                    before = path[-1] if path else b""
                    path.append(blake2b(b"%d %d " % (len(before), len(role)) + before + role + text, digest_size=KEY).digest())
                    words.append(len(text.split()) + (words[-1] if words else 0))
            yield done(ended)
        if last is not None:
            yield done([(last, b"".join(path), words)])

    return rows.mapInArrow(chain, "conv_id bigint, path binary, words array<bigint>")


def _end_digests(beginnings: DataFrame) -> DataFrame:
    """Per node (its last key) the SHA-256 of the ids, in ascending order, of conversations that end there.

    Ids are joined in blocks first, so that the one task that digests a common ending reads few rows.
    """
    blocks = beginnings.groupBy(F.substring("path", -KEY, KEY).alias("node"), F.shiftright("conv_id", ID_BITS).alias("block"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    rows = blocks.agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "block")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, sha256()
        for batch in batches:
            ended = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != last:
                    if last is not None:
                        ended.append((last, total.hexdigest()))
                    last, total = node, sha256(ids.encode())
                else:
                    total.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([e[0] for e in ended], pa.binary()), "ends_sha256": pa.array([e[1] for e in ended], pa.string())})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [total.hexdigest()]})

    return rows.mapInArrow(digest, "node binary, ends_sha256 string")


def _words_until(depth) -> Column:
    """Words of the first `depth` turns of a row."""
    return F.coalesce(F.get("words", depth - 1), F.lit(0))


def _peel_tails(beginnings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes that only one text of a conversation has, and what is left of the conversations above them.

    Equal conversations become one row first. What is left has the columns of a level, and its `depth`.
    """
    same = beginnings.groupBy("path", "words").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    same = same.withColumns({"size": F.size("words"), "last": F.substring("path", -KEY, KEY)})
    turn = F.explode(F.sequence(F.lit(1), "size")).alias("turn")
    keys = same.where("size > 0").select("last", "path", turn).select("last", F.col("path").substr(F.col("turn") * KEY - (KEY - 1), F.lit(KEY)).alias("key"))
    own = keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.min("last").alias("last")).where("texts = 1")
    tails = own.groupBy("last").agg(F.count(F.lit(1)).cast("int").alias("tail"))
    ended = same.join(tails, "last", "left").withColumn("depth", F.col("size") - F.coalesce("tail", F.lit(0)))
    ended = write_once(ended.drop("last", "tail"), "endings")

    saved = lambda depth: (F.col("n_convs") - 1) * (_words_until(F.col("size")) - _words_until(depth))
    nodes = ended.where("size > depth").withColumn("top", F.col("depth") + 1)
    nodes = nodes.withColumn("depth", F.explode(F.sequence("top", "size"))).select(
        F.col("path").substr(F.col("depth") * KEY - (KEY - 1), F.lit(KEY)).alias("node"),
        F.when((F.col("depth") == F.col("top")) & (F.col("depth") > 1), F.col("path").substr((F.col("depth") - 1) * KEY - (KEY - 1), F.lit(KEY))).alias("parent"),
        "depth", "conv_id", "n_convs", (F.col("depth") < F.col("size")).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"), saved(F.col("depth") - 1).alias("saved_tokens"),
    )
    cut = (F.col("size") > F.col("depth")).cast("bigint")
    left = ended.select(
        F.col("path").substr(F.lit(1), F.col("depth") * KEY).alias("path"), F.slice("words", F.lit(1), F.col("depth")).alias("words"),
        "depth", "conv_id", "n_convs", cut.alias("n_children"), cut.alias("n_leaves"), saved(F.col("depth")).alias("saved_tokens"),
    )
    return nodes, left


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    `turns` has conv_id, turn, role and text. Turns are ordered by turn (null first), then role and text;
    a null role or text counts as empty, and rows without a conv_id are left out. Conversations that may have
    no turns are named by the `conv_id` of `conversations`. Without any conversation there is no row.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (conversations that begin so),
    n_children, n_leaves (in the subtree), saved_tokens (words that need not be read again if every
    beginning is read once, summed over the subtree), ends_sha256 (the digest of the conversations that end
    here), and node, the key of the beginning.
    """
    beginnings = write_once(_beginnings(turns, turns if conversations is None else conversations), "beginnings")
    tails, left = _peel_tails(beginnings)
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    levels, below = [], None
    for depth in range(left.agg(F.max("depth")).first()[0] or 0, -1, -1):
        members = left.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            cut = {"path": F.substring("path", 1, KEY * depth), "words": F.slice("words", 1, depth), "n_children": F.lit(1).cast("bigint")}
            members = members.unionByName(below.withColumns(cut))
        level = members.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in sums])
        own = (F.col("n_convs") - 1) * (_words_until(F.lit(depth)) - _words_until(F.lit(depth - 1)))
        below = write_once(level.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + own}), "level")
        parent = F.substring("path", -2 * KEY, KEY) if depth > 1 else F.lit(None).cast("binary")
        levels.append(below.select(F.substring("path", -KEY, KEY).alias("node"), parent.alias("parent"), F.lit(depth).alias("depth"), "conv_id", *sums))
        if len(levels) == LEVELS:
            levels = [write_once(reduce(DataFrame.unionByName, levels), "levels")]
    shared = reduce(DataFrame.unionByName, levels)
    nodes = shared.unionByName(tails)
    # Inside a chain the parent has the same smallest member, and below the root that of all conversations.
    least = below.select("conv_id").first()
    above = F.when(F.col("depth") == 1, F.lit(least[0] if least else None)).when(F.col("depth") > 1, F.col("conv_id"))
    known = nodes.where("parent IS NULL").withColumn("parent_conv_id", above.cast("bigint")).drop("parent")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = known.unionByName(nodes.join(parents, "parent").drop("parent"))
    return nodes.join(_end_digests(beginnings), "node", "left").select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        *sums,
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        "node",
    )
