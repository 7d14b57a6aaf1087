"""Quality rules, quality and language models, decontamination and the address filter."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import decontamination, language_id, quality_classifier, quality_rules, url_filter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PROSE = " ".join(f"word{k}" for k in range(40))

# Texts made up for the tests: odd white space, repeats, symbols, other scripts, nothing at all.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    PROSE,
    PROSE + "\n" + PROSE,
    "same line\nsame line\n\nsame line\nother",
    "a b c d e f g h " * 3,
    "x " * 50,
    "É#*$ %&| <> été là " * 6,
    "\x0bstart\x0cend\r\n" + PROSE,
    "日本語 テキスト " * 12,
    (PROSE + " ") * 300,
]


def rows(spark, texts, start=0):
    return spark.createDataFrame([(start + k, t) for k, t in enumerate(texts)], "doc_id long, text string")


def measured(text):
    """The measures of one text, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for at in range(len(words) - 7):
        places.setdefault(tuple(words[at : at + 8]), []).append(at)
    covered = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(covered)


def test_quality_measures_match_a_count_by_hand(spark):
    found = quality_rules.measure_texts(rows(spark, TEXTS)).drop("text", "words").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [measured(t) for t in TEXTS]


def test_rules_keep_the_same_rows_in_any_order_and_all_columns(spark):
    docs = rows(spark, TEXTS).withColumns({"words": F.lit(1), "row": F.lit("kept"), "gain": F.lit(None)})
    kept = quality_rules.filter_by_rules(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 10]
    rules = [*quality_rules.BASE_RULES, *quality_rules.STYLE_RULES]
    text = F.col("text")
    for order in (rules, rules[::-1]):
        rejected = quality_rules.first_rejection(order, text, quality_rules.words_of(text))
        passed = docs.where(rejected.isNull()).select("doc_id").collect()
        assert sorted(r["doc_id"] for r in passed) == [4, 10]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs = rows(spark, ["short"] * 400)
    never = quality_rules.Rule("never", lambda text, words: F.lit(False))
    ordered = quality_rules.order_rules(docs, [never, quality_rules.TOO_SHORT])
    assert [m.rule.name for m in ordered] == ["too_short", "never"]
    assert quality_rules.order_rules(docs.limit(0), [never])[0].rejected == 0


def test_costly_rules_come_after_cheap_ones_that_reject_as_much(spark):
    """The slow rule hashes each text hundreds of times and is measured as such, whatever its place."""
    docs = rows(spark, [*["some plain words " * 20] * 300, *["short"] * 300, None])

    def slowly(text, words):
        turns = F.sequence(F.lit(1), F.lit(500))
        return F.exists(turns, lambda k: F.sha2(F.concat(text, k.cast("string")), 512) == "") | (F.size(words) < 20)

    slow = quality_rules.Rule("slow", lambda text, words: F.coalesce(slowly(text, words), F.lit(True)))
    for rules in ([slow, quality_rules.TOO_SHORT], [quality_rules.TOO_SHORT, slow]):
        first, second = quality_rules.order_rules(docs, rules)
        assert (first.rule.name, second.rule.name) == ("too_short", "slow")
        assert first.rejected == second.rejected and first.cost * 10 <= second.cost


def test_quality_model_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = ["the", "river", "walks", "under", "stone", "and", "light", "over", "a", "quiet", "field"]
    prose = [" ".join(rng.choice(words, 60)) for _ in range(120)]
    junk = [" ".join(w + "!!" for w in rng.choice(words, 60)).upper() for _ in range(60)]
    docs = rows(spark, [*prose, *junk])
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    model = quality_classifier.learn(docs, labels, ~quality_classifier.held_out(F.col("doc_id")))
    odd = rows(spark, [None, ""], 1000)
    held = docs.where(quality_classifier.held_out(F.col("doc_id"))).union(odd)
    scores = {r["row"]["doc_id"]: r["score"] for r in quality_classifier.scored(held, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((s > 0.5) == (k < 120) for k, s in scores.items() if k < 1000)
    assert scores[1000] == scores[1001]


def test_quality_model_without_both_kinds_of_labels_scores_a_share(spark):
    docs = rows(spark, ["a b", "c d"])
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    model = quality_classifier.learn(docs, none, F.lit(True))
    assert {r["score"] for r in quality_classifier.scored(docs, model).collect()} == {0.5}


def test_languages_of_held_out_texts(spark):
    # Short sentences of common words, mixed at random for the test.
    samples = {
        "en": "the house and the garden with that which are from this they have been there".split(),
        "de": "das haus und der garten mit dem welche sind von diesem sie haben gewesen dort".split(),
        "fr": "la maison et le jardin avec que lequel sont depuis cette elles ont été là".split(),
    }
    rng = np.random.default_rng(2)
    made = [(lang, " ".join(rng.choice(w, 25))) for lang, w in samples.items() for _ in range(60)]
    made += [(None, "the house"), ("en", None), ("en", "12 34 !?")]
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(made)], "doc_id long, text string, lang string")
    model = language_id.learn(docs, ~language_id.held_out(F.col("doc_id")))
    held = [r for r in docs.where(language_id.held_out(F.col("doc_id"))).collect() if r["doc_id"] < 180]
    right = [model.predict(r["text"])[0] == r["lang"] for r in held]
    assert sum(right) >= 0.95 * len(right)
    assert model.predict(None) == model.predict("") == model.predict("12 34 !?") == ("und", 0.0)
    nothing = language_id.learn(docs.limit(0), F.lit(True))
    assert nothing.predict("the house") == ("und", 0.0)


def benchmark_hits(texts, items):
    """Words, hit words and items per text, by comparing every window with every place."""

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    found = []
    for text in texts:
        words, hit, named = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            size = min(13, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                for place in range(len(words) - size + 1):
                    if words[place : place + size] == own[at : at + size]:
                        hit.update(range(place, place + size))
                        named.add(item)
        found.append((len(words), len(hit), sorted(named)))
    return found


def test_benchmark_passages_match_a_search_of_every_place(spark, tmp_path):
    passage = " ".join(f"Item{k}" for k in range(20))
    repeated = "again and again " * 9
    items = [("b", passage), ("a", passage), ("10", "Two Words"), ("9", "É one"), ("c", repeated), ("d", None), ("e", "…!")]
    part = " ".join(passage.split()[3:16])
    texts = [
        *TEXTS,
        passage.upper(),
        f"before {part} after",
        f"{part}, {part}",
        " ".join(part.split()[:-1]),
        "two words",
        "words two words; two",
        "É ONE é one",
        repeated * 3,
        f"{PROSE} {PROSE} {PROSE} {PROSE} {PROSE} {PROSE} {PROSE} two words",
    ]
    texts += texts[-3:]
    rows(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = decontamination.benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (n_words, n_hit, named) in zip(got, benchmark_hits(texts, items), strict=True):
        digest = hashlib.sha256(",".join(named).encode()).hexdigest()
        expected = (n_words, n_hit, len(named), digest, n_hit > 0 and 20 * n_hit >= n_words)
        assert tuple(row)[1:] == expected, texts[row["doc_id"]]


def test_contaminated_rows_go_and_the_others_keep_their_columns(spark):
    docs = rows(spark, ["two words", PROSE, None, PROSE]).withColumns({"copy": F.lit(1), "row": F.lit(2)})
    items = spark.createDataFrame([("x", "two words")], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 4
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0


def fits(pattern, text):
    """Whether ``pattern`` fits ``text``, by the prefixes of the pattern that each prefix of the text reaches."""
    reached = [True] + [False] * len(text)
    for symbol in pattern:
        if symbol == "*":
            first = reached.index(True) if True in reached else len(reached)
            reached = [at >= first for at in range(len(reached))]
        else:
            reached = [False] + [r and symbol in ("?", c) for r, c in zip(reached, text, strict=False)]
    return reached[-1]


def test_automaton_agrees_with_matching_one_pattern_at_a_time():
    rng = np.random.default_rng(3)
    patterns = ["".join(rng.choice(list("ab*?é"), rng.integers(1, 40))) for _ in range(60)] + ["*", "a"]
    texts = ["".join(rng.choice(list("abéz"), rng.integers(0, 30))) for _ in range(300)] + ["", "ab" * 500]
    found = url_filter.Automaton(patterns).matches(texts)
    for column, pattern in enumerate(patterns):
        assert found[:, column].tolist() == [fits(pattern, t) for t in texts], pattern
    assert url_filter.Automaton(["a*"]).matches([]).shape == (0, 1)


def test_address_rules(spark):
    # Addresses made up for the test.
    cases = {
        None: ("", "", None, "allow"),
        "no-scheme.example.com/en/": ("", "", None, "allow"),
        "http://EXAMPLE.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/#top": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/x.net/es/": ("a.net", "/x.net/es/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?u=http://b.net/fr/": ("a.com", "", None, "allow"),
        "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    }
    pages = spark.createDataFrame([(u, 1, 2) for u in cases], "url string, host int, matched int")
    got = {r["row"]["url"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == cases
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_a_very_common_language_is_still_learned(spark):
    rows = spark.range(40_000_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    # Three billion rows leave every two-millionth one to train on.
    assert 5 < rows.where(language_id.in_fit({"en": 3_000_000_000}, 1_500)).count() < 60


def test_signs_and_numbers_are_no_letters():
    model = language_id.LanguageModel(("en",), np.ones(language_id.NGRAMS.buckets), np.ones((1, language_id.NGRAMS.buckets)))
    assert [model.predict(t)[0] for t in ("½ ²", "Ⅷ 12", "_", "", None)] == ["und"] * 5
    assert [model.predict(t)[0] for t in ("é", "½a", "日")] == ["en"] * 3
