"""Find personal data and credentials in texts, and mask them.

Emails, IP addresses, card and phone numbers have fixed patterns and checks. Credentials (keys, tokens,
passwords) have not. Candidates are tokens of 16 or more characters that mix letters and digits, and, at any
length, what follows a name such as `password` and = or :. Labelers that look at a candidate's format, at
known words before it, at the characters around it and at its make-up vote on it.
Expectation-maximisation over the counted votes estimates how reliable each labeler is, and the tokens'
resulting probabilities train the classifier that decides. All work on texts is done by Spark functions;
only counts of votes and features, a table whose size doesn't depend on the corpus, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"(?i:passw(?:or)?d|pwd|secret|token|api_?key|key|credentials?)"
PASSWORD = r"(?i:passw(?:or)?d|pwd)"
#: What stands between a name and its value.
ASSIGNS = r"[\"']?[ \t]{0,8}[=:]{1,2}>?[ \t]{0,8}[\"']?"
#: A value in quotes is taken whole, another one up to white space, without closing punctuation. The first two
#: conditions are cheap and leave few places where names are looked for.
VALUE = r"""(?<=[=:> \t"'])(?<=[=:]>?[ \t]{0,8}["']?)(?<=%s%s)(?![A-Za-z]++://)(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"']*[^\s"',;.)\]}])""" % (NAME, ASSIGNS)
#: A search for these starts only where a run of their characters starts, or where the last match ended,
#: and takes runs whole, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": VALUE + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+",
}
BASE = ["email", "ip", "card", "phone"]
#: Characters before a token that labelers see.
CONTEXT = 40
#: Spans of a text that are gathered at a time: each new one copies those of its block, not all before it.
BLOCK = 256
NAMES = NAME + "[^A-Za-z0-9]*$"
#: Words as in prose, without digits, marks or capitals inside.
PLAIN = r"^(?!.*\p{Ll}\p{Lu})[\p{L} ,.'-]+$"
NO_NAMES = r"(?i)(https?|www|href|src|id|ref|commit|sha256|md5)[^A-Za-z0-9]*$"


def _matches(kind: str) -> Column:
    """Spans of a kind's pattern in order, with the matched text and what stands before it.

    Needs the columns `text`, `m_<kind>` (the matches) and `g_<kind>` (the text between them).
    """
    found, gaps = F.col(f"m_{kind}"), F.col(f"g_{kind}")
    spans_type = "array<struct<kind:string,start:int,end:int,said:string,before:string,after:string>>"
    none, no_blocks = F.array().cast(spans_type), F.array().cast(f"array<{spans_type}>")

    def add(seen: Column, i: Column) -> Column:
        start = seen["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.get(found, i).alias("said"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def add_block(seen: Column, first: Column) -> Column:
        block = F.sequence(first, F.least(first + BLOCK, F.size(found)) - 1)
        ended = lambda done: F.struct(done["at"].alias("at"), F.concat(seen["blocks"], F.array(done["spans"])).alias("blocks"))
        return F.aggregate(block, F.struct(seen["at"].alias("at"), none.alias("spans")), add, ended)

    start = F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks"))
    firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK))
    spans = F.aggregate(firsts, start, add_block, lambda seen: F.flatten(seen["blocks"]))
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _valid(kind: str, said: Column) -> Column:
    digits = F.regexp_replace(said, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(said, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def find_candidates(docs: DataFrame) -> DataFrame:
    """`row` (all columns of `docs`), `base` (valid spans of the fixed kinds, by kind, then start) and `tokens` (candidates)."""
    rows, text = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")), F.col("text")
    # Most texts have no match, and then one search is enough.
    first = {kind: text.rlike(pattern) for kind, pattern in PATTERNS.items()}
    found = {f"m_{k}": F.when(first[k], F.regexp_extract_all(text, F.lit(p), F.lit(0))) for k, p in PATTERNS.items()}
    gaps = {f"g_{k}": F.when(first[k], F.split(text, p, -1)) for k, p in PATTERNS.items()}
    spans = {f"s_{k}": _matches(k) for k in PATTERNS}
    valid_of = lambda kind: F.filter(f"s_{kind}", lambda span: _valid(kind, span["said"]))
    valid = [valid_of(kind) for kind in BASE]
    return rows.withColumns(found | gaps).withColumns(spans).select("row", F.concat(*valid).alias("base"), F.col("s_secret").alias("tokens"))


def assigned(token: Column) -> Column:
    """Whether a token is the value of a name. Prose has words after `key:` too, so these count for passwords only."""
    value, password = (token["before"].rlike(name + ASSIGNS + "$") for name in (NAME, PASSWORD))
    return value & (password | ~token["said"].rlike(PLAIN))


def votes(token: Column) -> dict[str, Column]:
    """What each labeler says of a token: 1 a credential, -1 none, 0 nothing."""
    said, before, after = token["said"], token["before"], token["after"]
    changes = F.regexp_count(said, F.lit("[0-9]+"))
    # A word with a number is a usual password, but elsewhere a usual name.
    value, plain = assigned(token), said.rlike(PLAIN)
    return {
        "format": F.when(said.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$|^[0-9a-f]{18,}$|^(ghp|sk|xox[bp])[_-]"), 1).when(plain | ~value & said.rlike("^[A-Za-z]+[_-]?[0-9]{1,4}$|^[0-9-]+[A-Za-z]{1,3}$"), -1).otherwise(0),
        "gazetteer": F.when(value | before.rlike(NAMES) & ~plain, 1).when(before.rlike(NO_NAMES), -1).otherwise(0),
        "context": F.when(value | before.rlike("[=:] ?[\"']?$") & ~plain, 1).when(after.isin("@", ".") | before.rlike("[/.@]$"), -1).otherwise(0),
        "make_up": F.when(changes >= 3, 1).when(plain | ~value & (changes == 1), -1).otherwise(0),
    }


def features(token: Column) -> dict[str, Column]:
    """Features of the classifier, each with few values."""
    said, value = token["said"], assigned(token)
    return {
        "length": F.least(F.length(said) / 8, F.lit(8)).cast("int").cast("string"),
        "letters": F.when(said.rlike(PLAIN), "words").when(said.rlike("^[0-9a-f]+$"), "hex").when(said.rlike("^[0-9A-Z]+$"), "capitals").when(said.rlike("^[0-9a-zA-Z]+$"), "mixed").otherwise("marks"),
        "changes": F.least(F.regexp_count(said, F.lit("[0-9]+")), F.lit(5)).cast("string"),
        "named": F.when(value, "assigned").otherwise((token["before"].rlike(NAMES) & ~said.rlike(PLAIN)).cast("string")),
        "set_off": (value | token["before"].rlike("[=:\"']$") & ~said.rlike(PLAIN)).cast("string"),
        "after": F.when(token["after"].isin("@", "."), "joined").otherwise("free"),
    }


def estimate(counted: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of a credential for each pattern of votes, by expectation-maximisation.

    It starts from the majority of votes; how often each labeler says what of either class is then
    estimated from the probabilities, and these from the labelers.
    """
    chance = {v: min(max(0.5 + 0.25 * sum(v), 0.05), 0.95) for v, _ in counted}
    for _ in range(rounds):
        sums = [sum(n * (chance[v] if c else 1 - chance[v]) for v, n in counted) for c in (0, 1)]
        says: list[dict] = [defaultdict(float), defaultdict(float)]
        for v, n in counted:
            for labeler, vote in enumerate(v):
                says[1][labeler, vote] += n * chance[v]
                says[0][labeler, vote] += n * (1 - chance[v])
        for v, _ in counted:
            odds = math.log((sums[1] + 1) / (sums[0] + 1))
            odds += sum(math.log((says[1][i, x] + 1) / (sums[1] + 3)) - math.log((says[0][i, x] + 1) / (sums[0] + 3)) for i, x in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return chance


def train(found: DataFrame) -> dict[tuple[str, str], float]:
    """Weights (log odds) of the features' values, and of ("", "") for any token."""
    tokens = found.select(F.explode("tokens").alias("t"))
    voted, seen = votes(F.col("t")), features(F.col("t"))
    rows = tokens.select(F.array(*[v.cast("int") for v in voted.values()]).alias("votes"), F.array(*seen.values()).alias("features")).groupBy("votes", "features").count().collect()
    by_votes: dict[tuple[int, ...], float] = defaultdict(float)
    for row in rows:
        by_votes[tuple(row["votes"])] += row["count"]
    chance = estimate(list(by_votes.items()))
    sums, with_value = [1.0, 1.0], [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    for row in rows:
        p = chance[tuple(row["votes"])]
        for kind, share in ((1, p), (0, 1 - p)):
            sums[kind] += share * row["count"]
            for item in zip(seen, row["features"]):
                with_value[kind][item] += share * row["count"]
    weights = {item: math.log(with_value[1][item] / sums[1]) - math.log(with_value[0][item] / sums[0]) for item in {*with_value[0], *with_value[1]}}
    return weights | {("", ""): math.log(sums[1] / sums[0])}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `base_spans` and `spans` to `docs`: kind, start and end (in characters, end exclusive).

    Spans are in order of kind (email, ip, card, phone, secret), then start; `base_spans` are those of the
    first four kinds. A null text has none. Columns of these names are replaced.
    """
    found = find_candidates(docs.drop("base_spans", "spans"))
    weights = train(found)

    def odds(token: Column) -> Column:
        total = F.lit(weights["", ""])
        for name, value in features(token).items():
            known = [(v, w) for (n, v), w in weights.items() if n == name]
            if known:
                total = total + reduce(lambda rest, item: F.when(value == item[0], item[1]).otherwise(rest), known, F.lit(0.0))
        return total

    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    chosen = F.filter("tokens", lambda t: odds(t) > 0)
    return found.select("row.*", plain(F.col("base")).alias("base_spans"), plain(F.concat("base", chosen)).alias("spans"))


def mask(found: DataFrame) -> DataFrame:
    """Replace every span in `text` by its kind in angle brackets; overlapping spans by the first's."""
    in_order = F.array_sort("spans", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    rows = found.select(F.struct("*").alias("row"), "text", in_order.alias("spans"))
    none = F.array().cast("array<string>")

    def cut(seen: Column, span: Column) -> Column:
        between = F.substring(seen["said"], seen["at"] - seen["first"] + 1, span["start"] - seen["at"])
        part = F.concat(between, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        parts = F.when(span["start"] >= seen["at"], F.concat(seen["parts"], F.array(part))).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["first"].alias("first"), seen["said"].alias("said"), parts.alias("parts"))

    def cut_block(seen: Column, first: Column) -> Column:
        """Cut one block of spans out of the stretch of text they are in."""
        block = F.slice("spans", first, F.lit(BLOCK))
        end = F.array_max(F.transform(block, lambda span: span["end"]))
        said = F.substring("text", seen["at"] + 1, F.greatest(end - seen["at"], F.lit(0)))
        start = F.struct(seen["at"].alias("at"), seen["at"].alias("first"), said.alias("said"), none.alias("parts"))
        ended = lambda done: F.struct(done["at"].alias("at"), F.concat(seen["parts"], F.array(F.array_join(done["parts"], ""))).alias("parts"))
        return F.aggregate(block, start, cut, ended)

    start = F.struct(F.lit(0).alias("at"), none.alias("parts"))
    firsts = F.sequence(F.lit(1), F.size("spans"), F.lit(BLOCK))
    masked = F.aggregate(firsts, start, cut_block, lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring("text", seen["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in found.columns])


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each fixed kind, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, BASE), F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
