"""The addresses, numbers and keys in these tests are made up."""

from __future__ import annotations

import random
import re
import time

from rillet.llm.personal_data import estimate, find_personal_data, mask
from tests.llm.documents import table, texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, said):
    digits = [int(d) for d in said if d.isdigit()]
    doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return {
        "email": True,
        "ip": kind != "ip" or max(map(int, said.split("."))) <= 255,
        "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_base_spans_equal_plain_search(spark):
    pick = random.Random(5)
    parts = [*"1240", "9", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "x_", "4111111111111111", "1.2.3.4", "🎉", "a@b.co", "+1 (269) 555-3296"]
    rows = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(1500)]
    rows += ["1" * 50_000, "a" * 50_000, "0001.2.3.004 256.1.1.1", "a@b.c_d@e.f", *texts(5)]
    docs = table(spark, rows).withColumnRenamed("score", "spans")
    for row in find_personal_data(docs).collect():
        found = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, row["text"] or "") if valid(k, m[0])]
        assert [tuple(s) for s in row["base_spans"]] == found


def test_credentials_are_learnt_and_masked(spark):
    pick = random.Random(6)
    key = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    rows = [f'set token = "{key()}" and mail a.b@example.com' for _ in range(60)] + [f"see chapterheadings{i} for more" for i in range(60)]
    masked = {r["text"] for r in mask(find_personal_data(table(spark, rows))).collect()}
    assert masked == {'set token = "<SECRET>" and mail <EMAIL>', *rows[60:]}


def test_short_passwords_are_found(spark):
    pick = random.Random(7)
    key = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    rows = [f'set token = "{key()}" now' for _ in range(60)] + [f"see chapterheadings{i} for more" for i in range(200)]
    short = {
        "password = hunter2024": "password = <SECRET>",
        "DB_PASSWORD=Tr0ub4dor&3, then": "DB_PASSWORD=<SECRET>, then",
        '{"pwd": "blue Horse 7!"}': '{"pwd": "<SECRET>"}',
        "passwd:      x9": "passwd:      <SECRET>",
        "password: letmein": "password: <SECRET>",
    }
    same = ["the key: patience and time", "a token of 2024", "see hunter2024 there", "key: https://example.com/a"]
    docs = table(spark, [*rows, *short, *same])
    masked = {r["text"] for r in mask(find_personal_data(docs)).collect()}
    assert masked == {'set token = "<SECRET>" now', *rows[60:], *short.values(), *same}


def test_votes_of_a_bad_labeler_count_less():
    # The first two labelers agree, the third votes at random.
    chance = estimate([((1, 1, 1), 50), ((1, 1, -1), 50), ((-1, -1, 1), 50), ((-1, -1, -1), 50)])
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1


def test_a_text_with_very_many_addresses(spark):
    """Time grows with the number of spans, not with its square."""
    text = "".join(f"é a{i}@b.co," for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    row = mask(find_personal_data(docs)).first()
    assert time.monotonic() - began < 60
    assert row["text"] == "é <EMAIL>," * 100_000
    assert [tuple(s) for s in row["base_spans"]] == [("email", m.start(), m.end()) for m in re.finditer(r"a\d+@b\.co", text)]


def test_overlapping_spans_are_masked_once_also_across_blocks(spark):
    pick = random.Random(8)
    text = "".join(pick.choices("abcdé ", k=9000))
    starts = [pick.randrange(8900) for _ in range(700)]
    spans = [("ip", a, a + pick.randrange(1, 90)) for a in starts]
    found = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind:string,start:int,end:int>>")
    want, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            want.append(text[at:start] + "<IP>")
        at = max(at, end)
    assert mask(found).first()["text"] == "".join(want) + text[at:]


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["m_email", "g_ip", "s_secret", "row", "base", "tokens", "_base"]
    docs = spark.createDataFrame([(1, "mail a@b.co", *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    row = mask(find_personal_data(docs)).first()
    assert row["text"] == "mail <EMAIL>" and [row[n] for n in names] == names


def test_no_documents(spark):
    assert find_personal_data(table(spark, texts(0)).limit(0)).count() == 0
