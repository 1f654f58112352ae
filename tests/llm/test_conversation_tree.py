"""The tree of conversation beginnings against one built node by node."""

import random
from hashlib import sha256

from rillet.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(talks):
    """Columns of every node from the turns of each conversation."""
    nodes = {}
    for talk in talks.values():
        for depth in range(len(talk) + 1):
            begin = tuple(talk[:depth])
            nodes[begin] = sorted(c for c, other in talks.items() if tuple(other[:depth]) == begin)
    made = set()
    for begin, members in nodes.items():
        subtree = [n for n in nodes if n[: len(begin)] == begin]
        ends = ",".join(str(c) for c in members if len(talks[c]) == len(begin))
        made.add((
            members[0], len(begin), nodes[begin[:-1]][0] if begin else None, len(members),
            sum(len(n) == len(begin) + 1 for n in subtree),
            sum(not any(m[:-1] == n for m in nodes if m) for n in subtree),
            sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in subtree if n),
            sha256(ends.encode()).hexdigest(),
        ))
    return made


def test_matches_plain_tree(spark):
    """Made-up talks with common beginnings, copies, long talks, null fields and one talk without turns."""
    pick = random.Random(5)
    talks = {c: [(pick.choice(["user", ""]), pick.choice(["a b", "", "c"])) for _ in range(pick.randrange(1, 5))] for c in range(-3, 90)}
    talks |= {c: talks[7] for c in range(5000, 5040)} | {99: []}
    long = [("user", f"turn {i}") for i in range(40)]
    talks |= {200: long, 201: long, 202: long[:20] + [("user", "other"), ("user", "end")], 203: long[:18]}
    rows = [(c, t or None, role or None, text or None, "own") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rows.append((None, 1, "user", "no conversation", "own"))
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = [tuple(r)[:8] for r in conversation_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(talks)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
