"""Quality rules whose cut-offs limit, with a proven bound, how many good documents they reject.

Each rule rejects documents in which one measure is above a cut-off. Cut-offs are chosen per language on
labelled documents: a cut-off counts only if the exact binomial (Clopper-Pearson) upper bound on its
share of rejected good documents is small enough, at a confidence that is corrected for all cut-offs
tried (Bonferroni). Where labels are too few to prove that, a rule rejects nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import write_once

SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Measures of the rules, each with the cut-offs that are tried.
RULES = {
    "symbols_per_word": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0],
    "capitals_per_char": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8],
    "shouts_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "chars_per_word": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0],
    "repeated_lines_per_line": [0.1, 0.2, 0.3, 0.5, 0.7],
}
WINDOW = 5


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every text, whole: doc_id, lang, the base counts and the measures of the rules.

    Words are what stands between white space; a null text has none. n_repeat_words counts the words
    that lie in a run of five words found more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    counted = docs.select(
        "doc_id",
        "lang",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without("!").alias("n_shouts"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"),
    )
    n_words = F.size("words")
    runs = F.transform(F.sequence(F.lit(1), n_words - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counted = counted.select(
        "doc_id",
        "lang",
        "n_symbols",
        "n_shouts",
        "n_capitals",
        n_words.cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n_words >= WINDOW, runs).alias("runs"),
    )
    # Runs are sorted with their places, so that equal ones are neighbours; most texts have none.
    placed = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    counted = counted.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    run = lambda i: F.get("placed", i)["run"]
    equal = lambda i: F.coalesce(run(i) == run(i - 1), F.lit(False)) | F.coalesce(run(i) == run(i + 1), F.lit(False))
    again = F.filter(F.sequence(F.lit(0), F.size("placed") - 1), equal)
    starts = F.sort_array(F.transform(again, lambda i: F.get("placed", i)["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )
    per = lambda count, total: F.col(count) / F.greatest(F.col(total), F.lit(1))
    return counted.withColumn("n_repeat_words", F.when(F.col("placed").isNotNull(), covered).otherwise(0).cast("long")).select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_capitals", "word_chars").alias("capitals_per_char"),
        per("n_shouts", "n_words").alias("shouts_per_word"),
        per("word_chars", "n_words").alias("chars_per_word"),
        per("n_dup_lines", "n_lines").alias("repeated_lines_per_line"),
    )


def upper_bound(rejected: int, good: int, error: float) -> float:
    """Clopper-Pearson: the largest rate at which so few rejections still have probability `error`."""
    if rejected >= good:
        return 1.0
    log_ways = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) for k in range(rejected + 1)]

    def at_most(rate: float) -> float:
        return sum(math.exp(w + k * math.log(rate) + (good - k) * math.log1p(-rate)) for k, w in enumerate(log_ways))

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float, error: float) -> dict[str, dict[str, float]]:
    """Per rule and language, the cut-off that rejects the most bad documents within the bound.

    Labels are counted per rule, language and place among the cut-offs, so what reaches the driver is a
    small table. A document with several labels counts as good only if all say so.
    """
    labelled = measured.join(labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    place = lambda rule: F.size(F.filter(F.lit(RULES[rule]), lambda cutoff: F.col(rule) > cutoff))
    places = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), place(r).alias("place")) for r in RULES]))
    counts = labelled.where(~F.col("base_failed") & F.col("quality").isNotNull()).select("lang", "quality", places.alias("at"))
    table: dict = defaultdict(lambda: defaultdict(int))
    for row in counts.groupBy("lang", "quality", "at.rule", "at.place").count().collect():
        table[row["rule"], row["lang"] or ""][row["quality"] > 0, row["place"]] += row["count"]
    tests = sum(len(RULES[rule]) for rule, _ in table)
    chosen: dict[str, dict[str, float]] = defaultdict(dict)
    for (rule, lang), found in table.items():
        good = sum(n for (is_good, _), n in found.items() if is_good)
        most = 0
        # From the mildest cut-off on: a stricter one must reject more bad documents than it adds good ones.
        for i in reversed(range(len(RULES[rule]))):
            above = lambda kind: sum(n for (is_good, place), n in found.items() if is_good == kind and place > i)
            gain = above(False) - 10 * above(True)
            if gain > most and upper_bound(above(True), good, error / tests) <= max_rejected:
                chosen[rule][lang], most = RULES[rule][i], gain
    return chosen


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Base counts of every document, whether it fails the base rules, and whether it is kept.

    `labels` has doc_id and quality (0 bad, 1 good). Except with probability `error`, no rule rejects
    more than `max_rejected` of the good documents of a language. The base rules reject texts of less
    than ten words and those with more than a fifth of their words in repeated runs.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = write_once(measure(docs).withColumn("base_failed", failed), "quality")
    cutoffs = choose_cutoffs(measured, labels, max_rejected, error)

    def above(rule: str) -> Column:
        by_language = F.create_map(*[F.lit(x) for item in cutoffs[rule].items() for x in item])
        return F.coalesce(F.col(rule) > by_language[F.coalesce("lang", F.lit(""))], F.lit(False))

    kept = ~F.col("base_failed")
    for rule in cutoffs:
        kept = kept & ~above(rule)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return measured.select("doc_id", *counts, kept.alias("kept"))
