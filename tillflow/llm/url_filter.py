"""Allows or blocks addresses by wildcard rules, all tested at once by one bit-parallel automaton.

Every rule becomes a pattern over the canonical form of an address, with ``*`` for any run of
characters and ``?`` for any single one. The positions of all patterns lie side by side in the bits
of a few machine words. For each character of an address, one shift, one mask of the positions
that accept the character and one mask of the positions that a ``*`` keeps alive move all
patterns on together. A task runs all its addresses through these steps side by side.

Defined results: a null address, or one without ``://``, has an empty host and path and only
matches patterns that allow that. Among matching rules the longest wins; of equally long ones the
first given. Repeated rows are judged alike.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Neither a host nor a path can hold this character, so it marks where one ends and the other begins.
PATH_MARK = "#"
BITS = 64


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{self.host}{PATH_MARK}{self.path}*"


RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


class Automaton:
    """All of ``patterns`` as one set of states, a bit for each prefix of each pattern."""

    def __init__(self, patterns: Sequence[str]) -> None:
        symbols = [[s for s in p if s != "*"] for p in patterns]
        self.first = np.cumsum([0, *(len(s) + 1 for s in symbols)])[:-1]
        self.last = self.first + [len(s) for s in symbols]
        self.words = int(self.last.max()) // BITS + 1 if len(patterns) else 1
        literal = sorted({ord(s) for row in symbols for s in row if s != "?"})
        # The last row accepts a character that no pattern names.
        self.codes = np.array(literal, dtype=np.uint32)
        self.accept = np.zeros((len(literal) + 1, self.words), dtype=np.uint64)
        self.stay, self.start = (np.zeros(self.words, dtype=np.uint64) for _ in range(2))
        for pattern, first in zip(patterns, self.first.tolist(), strict=True):
            self._set(self.start, first)
            at = first
            for symbol in pattern:
                if symbol == "*":
                    self._set(self.stay, at)
                    continue
                at += 1
                rows = range(len(self.accept)) if symbol == "?" else [literal.index(ord(symbol))]
                for row in rows:
                    self._set(self.accept[row], at)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // BITS] |= np.uint64(1 << bit % BITS)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text and a column per pattern: whether the pattern fits the whole text."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        place = np.searchsorted(self.codes, codes)
        known = place < len(self.codes)
        known[known] = self.codes[place[known]] == codes[known]
        kinds = np.where(known, place, len(self.codes))
        begin = (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.start, (len(texts), 1))
        # The texts stand longest first, so those with a character left are always the first ones.
        left = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        for step, active in enumerate(left.tolist()):
            held = state[:active]
            moved = held << np.uint64(1)
            moved[:, 1:] |= held[:, :-1] >> np.uint64(BITS - 1)
            state[:active] = (moved & self.accept[kinds[begin[:active] + step]]) | (held & self.stay)
        ended = state[:, self.last // BITS] >> (self.last % BITS).astype(np.uint64) & np.uint64(1)
        found = np.empty(ended.shape, dtype=bool)
        found[order] = ended.astype(bool)
        return found


def host_of(url: Column) -> Column:
    """The host of ``url``, A-Z lower-cased: what follows the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host of ``url`` up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The position in ``rules``, from 0, of the longest rule that fits; -1 if none does."""
    longest_first = sorted(range(len(rules)), key=lambda k: -len(rules[k].name))
    automaton = Automaton([rules[k].pattern for k in longest_first])
    positions = np.array([*longest_first, -1], dtype=np.int32)

    @F.pandas_udf("int")
    def matched(addresses: pd.Series) -> pd.Series:
        found = automaton.matches(addresses.tolist())
        none = np.ones((len(found), 1), dtype=bool)
        return pd.Series(positions[np.hstack([found, none]).argmax(axis=1)])

    return matched(F.concat(F.lit("."), host, F.lit(PATH_MARK), path))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """The rows of ``pages`` as the struct ``row``, with host, path, deciding rule and verdict."""
    url, rule = F.col("row")[url_col], F.col("matched")
    named = F.array(*[F.lit(r.name) for r in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in rules]).cast("array<string>")
    return (
        pages.select(F.struct("*").alias("row"))
        .select("row", host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "row",
            "host",
            "path",
            F.get(named, rule).alias("rule"),
            F.coalesce(F.get(verdicts, rule), F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the host and path of its address, the rule that decides on it and the verdict."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
