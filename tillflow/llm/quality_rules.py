"""Rule-based quality filter: a short-circuit cascade ordered by rejections per unit of cost.

Every rule is one built-in expression over a text and its words. The cascade first runs each
rule alone on a bounded sample, taking its cost and the share of texts it rejects, and then
tests the rules in the order of rejections per cost. A ``CASE`` expression stops at the
first rule that fires, so costly rules only see texts that the cheap, selective ones let
pass. The order never changes which texts are kept.

Defined results: a null text counts as an empty one, which has no words and is rejected as
too short. Repeated rows are judged one by one. Columns of the input beyond the text are
carried through unread, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.expressions import bind

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
NON_SPACE = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 8

# Texts the cascade times its rules on, and the bytes of the longest. The sample decides the order of
# the rules only.
SAMPLE_ROWS = 500
SAMPLE_TEXT_BYTES = 100_000
# Times that a rule is timed on each text; the fastest counts.
REPEATS = 4


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def word_chars(text: Column) -> Column:
    """Code points of ``text`` outside ASCII white space."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")).cast("long")


def symbol_chars(text: Column) -> Column:
    """Characters of ``text`` that prose seldom uses: ``# * $ % & | < >``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NON_SPACE))
    return bind(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long")


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words covered by windows of ``width`` words that occur at least twice in the text.

    Windows are compared by 64-bit hash. Texts whose window hashes all differ, which is
    nearly every text, stop after one hash-set pass; for the others the hashes are sorted
    with their positions and the covered stretches are summed in one walk, so the work stays
    near linear however often a long text repeats itself.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda p: walk(F.sort_array(starts(p))))

    def starts(p: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            same_before = F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            return same_before | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))

        return F.transform(F.filter(p, repeated), lambda x: x["i"])

    def walk(positions: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(
            positions,
            start,
            lambda a, s: F.struct(
                (a["total"] + F.least(F.lit(width), s + width - a["end"])).alias("total"),
                (s + width).alias("end"),
            ),
            lambda a: a["total"],
        )

    def windows(word: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(word) - width)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(width)]))

    count = bind(
        bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )
    return F.when(F.size(words) <= width, 0).otherwise(count).cast("long")


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` is true for texts that the rule throws out, and never null."""

    name: str
    rejects: Callable[[Column, Column], Column]


def share_above(pattern: str, limit: float) -> Callable[[Column, Column], Column]:
    """A rule body: more than ``limit`` characters outside ``pattern`` per word."""
    return lambda text, words: F.length(
        F.regexp_replace(F.coalesce(text, F.lit("")), pattern, "")
    ) > limit * F.size(words)


TOO_SHORT = Rule("too_short", lambda text, words: F.size(words) < 20)
REPETITIVE = Rule("repetitive", lambda text, words: 100 * repeated_words(words) > 30 * F.size(words))
SYMBOLS = Rule("symbols", lambda text, words: symbol_chars(text) > 0.2 * F.size(words))
SHOUTING = Rule("shouting", share_above(r"[^!?]+", 0.2))
LONG_WORDS = Rule("long_words", lambda text, words: word_chars(text) > 15 * F.size(words))
SAME_LINES = Rule(
    "same_lines",
    lambda text, words: 2 * duplicate_lines(text) > F.size(F.split(F.coalesce(text, F.lit("")), "\n")),
)

BASE_RULES = (TOO_SHORT, REPETITIVE)
STYLE_RULES = (SYMBOLS, SHOUTING, LONG_WORDS, SAME_LINES)


@dataclass(frozen=True)
class Measured:
    """A rule with its mean time per text, in microseconds, and the share of texts it rejects."""

    rule: Rule
    time: float
    rejected: float

    @property
    def cost(self) -> float:
        """The time's order of magnitude, so that chance differences do not count."""
        return 10.0 ** round(math.log10(max(self.time, 1.0)))

    @property
    def gain(self) -> float:
        """Rejected share per cost; a rule that rejected nothing comes after all others."""
        return self.rejected / self.cost


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Measured]:
    """``rules`` by falling gain, each run alone on at most ``sample_rows`` texts.

    The texts come from the first files read, thinned at random, so the cost of the sample
    does not grow with the table. One job takes all times, each from just before to just after
    a rule judges a text, so that neither the start of a job nor the reading of texts counts.
    """
    text = F.col(text_col)
    short = F.coalesce(F.octet_length(text) <= SAMPLE_TEXT_BYTES, F.lit(True))
    thinned = docs.where(short).select(text.alias("text")).sample(fraction=0.2, seed=7).limit(sample_rows)
    # Taken through the driver, a bounded handful, so that all repeats see the same texts.
    taken = [(place, row["text"]) for place, row in enumerate(thinned.collect())]
    held = docs.sparkSession.createDataFrame(taken, "place int, text string")
    # Repeated before the words are split off, and kept, so that no time includes the splitting.
    turns = held.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
    ready = turns.withColumn("words", words_of(F.col("text"))).persist()

    now = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    # The fields of a struct are computed in their order.
    judged = [
        F.struct(now.alias("began"), rule.rejects(F.col("text"), F.col("words")).alias("rejects"), now.alias("ended"))
        for rule in rules
    ]
    found = (
        ready.select("place", F.array(*judged).alias("judged"))
        .select("place", F.posexplode("judged").alias("rule", "run"))
        .groupBy("rule", "place")
        .agg(F.min(F.col("run.ended") - F.col("run.began")).alias("ns"), F.bool_or("run.rejects").alias("rejects"))
        .groupBy("rule")
        .agg((F.avg("ns") / 1000).alias("time"), F.avg(F.col("rejects").cast("int")).alias("rejected"))
    )
    results = {r["rule"]: (r["time"], r["rejected"]) for r in found.collect()}
    ready.unpersist()
    measured = [Measured(rule, *results.get(place, (0.0, 0.0))) for place, rule in enumerate(rules)]
    return sorted(measured, key=lambda m: (-m.gain, m.cost, m.rule.name))


def first_rejection(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """The name of the first of ``rules`` that rejects the text; null when all let it pass."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.rejects(text, words), F.lit(rule.name)).otherwise(found)
    return found


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = (*BASE_RULES, *STYLE_RULES), text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = [m.rule for m in order_rules(docs, rules, text_col)]
    row = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    # Bound, since the planner would else split the text anew for every rule of the filter.
    rejected = bind(words_of(text), lambda words: first_rejection(ordered, text, words))
    return row.where(rejected.isNull()).select("row.*")


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, text, words and the measures that the rules build on."""
    text, words = F.col("text"), F.col("words")
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .withColumn("words", words_of(text))
        .select(
            "doc_id",
            "text",
            "words",
            F.size(words).cast("long").alias("n_words"),
            word_chars(text).alias("word_chars"),
            symbol_chars(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ordered = [m.rule for m in order_rules(docs, STYLE_RULES)]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure_texts(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False)
        .otherwise(first_rejection(ordered, F.col("text"), F.col("words")).isNull())
        .alias("kept"),
    )
