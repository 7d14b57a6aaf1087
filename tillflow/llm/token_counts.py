"""Exact token counts of whole texts and of all their prefixes, by dynamic programming.

The count at the end of each word follows from the count at the end of the word before it plus
the tokens of the word, whose ids are looked up once per distinct word. Inside a word, each
prefix is a shorter prefix and one more token, so its count follows from the shorter one's. The
counts answer how many tokens a text has and at which character a budget cuts it, without
encoding any text again. Counts inside a word are worked out only where a budget ends there.

Defined results: a null or empty text has no bytes and no tokens, and fits any budget. Repeated
rows are counted one by one. Words with characters that the tokenizer first joins or splits, such
as letters with separate accents, are not cut. For tokenizers that keep white space, texts
are cut between the pieces that the tokenizer encodes on their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tokens import ID_BYTES, Encoder, tokenizer_source, worker_encoder

LIMIT = 2048


def prefix_table(encoder: Encoder, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where prefixes of ``text`` end, in UTF-8 bytes, and the tokens of each.

    Prefixes end after a piece that the tokenizer encodes on its own, such as a word.
    """
    found = encoder.tokenizer.encode(text, add_special_tokens=False)
    if not found.ids:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pieces = np.array([-1 if w is None else w for w in found.word_ids])
    last = np.flatnonzero(np.append((pieces[1:] != pieces[:-1]) | (pieces[1:] < 0), True))
    widths = np.cumsum([0, *(len(c.encode("utf-8", "surrogatepass")) for c in text)])
    return widths[[found.offsets[k][1] for k in last]], last + 1


def count_and_cut(encoder: Encoder, text: str | None, limit: int) -> tuple[int, int]:
    """The tokens of ``text``, and the bytes of its longest prefix within ``limit`` tokens."""
    text = text or ""
    words = encoder.words(text)
    if words is None:
        ends, counts = prefix_table(encoder, text)
    else:
        sizes = np.fromiter((len(encoder[w]) for w in words), dtype=np.int64, count=len(words))
        ends, counts = None, np.cumsum(sizes) // ID_BYTES
    total = int(counts[-1]) if len(counts) else 0
    raw = text.encode("utf-8", "surrogatepass")
    if total <= limit:
        return total, len(raw)
    fits = int(np.searchsorted(counts, limit, side="right"))
    if ends is not None:
        return total, int(ends[fits - 1]) if fits else 0
    # The budget ends in the first word that does not fit as a whole.
    word, before = words[fits].decode("utf-8", "replace"), int(counts[fits - 1]) if fits else 0
    part = len(word[: encoder.prefixes.fitting(word, limit - before)].encode())
    start = len(raw.rstrip()) - len(raw.split(None, fits)[-1].rstrip())
    return total, start + part if part else len(raw[:start].rstrip())


def token_counts(text: Column, source: str, limit: int = LIMIT) -> Column:
    """A struct of ``n_tokens`` and ``fits_bytes``, the bytes of the longest prefix within ``limit``."""

    @F.pandas_udf("n_tokens long, fits_bytes long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        encoder = worker_encoder(source)
        found = [count_and_cut(encoder, text, limit) for text in texts]
        return pd.DataFrame(found, columns=["n_tokens", "fits_bytes"], dtype="int64")

    return counted(text)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its bytes, its tokens and the part of it that fits 2,048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), tokenizer_source()).alias("tokens"),
    ).select(
        "doc_id",
        "n_bytes",
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > LIMIT).alias("over_limit"),
        "tokens.fits_bytes",
    )
