"""Token counts of every prefix of a word, by dynamic programming over its last token."""

from __future__ import annotations

import json
import unicodedata
from itertools import accumulate

from tokenizers import Tokenizer
from tokenizers.models import BPE

# Pieces up to this long can be contractions, whose beginnings split differently.
CONTRACTION = 3


class WordPrefixes:
    """Counts for byte-pair tokenizers that have a normaliser and split words into pieces.

    A row of tokens encodes its text exactly if every two neighbours encode theirs. So a prefix
    is a shorter prefix and the one token that goes with that prefix's last, and only pairs of
    tokens are ever encoded.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.final = tokenizer, tokenizer.model
        model = json.loads(tokenizer.to_str())["model"]
        self.vocab, self.ending = model["vocab"], model["end_of_word_suffix"] or ""
        # The same merges, for tokens with more of the word behind them.
        self.inner = BPE(self.vocab, [tuple(pair) for pair in model["merges"]])
        self.longest = max(map(len, self.vocab))

    def last_start(self, symbols: str, end: int, last: list[str], model: BPE, ending: str = "") -> int:
        """Where the last token of ``symbols[:end]`` begins; ``last`` has the token before each place."""
        for start in range(max(0, end - self.longest), end):
            number = self.vocab.get(symbols[start:end] + ending)
            if number is not None:
                before = [self.vocab[last[start]]] if start else []
                if [t.id for t in model.tokenize(last[start] + symbols[start:end])] == [*before, number]:
                    return start
        raise ValueError(f"no token ends {symbols[:end]!r}")

    def piece(self, symbols: str, ends: list[int]) -> list[int]:
        """The tokens of ``symbols`` up to each of the rising ``ends``, each taken as a whole piece."""
        last, counts, wanted, found = [""], [0], set(ends), []
        for end in range(1, len(symbols) + 1):
            if end in wanted:
                found.append(counts[self.last_start(symbols, end, last, self.final, self.ending)] + 1)
            start = self.last_start(symbols, end, last, self.inner)
            last.append(symbols[start:end])
            counts.append(counts[start] + 1)
        return found

    def counts(self, word: str) -> list[int]:
        """The tokens of ``word[:k]`` for each ``k`` from 1.

        There are none for a word with characters that the normaliser joins or splits.
        """
        letters = [self.tokenizer.normalizer.normalize_str(c) for c in word]
        if not unicodedata.is_normalized("NFC", word) or any(len(c) != 1 for c in letters):
            return []
        found, text = [], "".join(letters)
        for symbols, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            if end - begin <= CONTRACTION:
                parts = [self.tokenizer.encode(text[begin:k], add_special_tokens=False) for k in range(begin + 1, end + 1)]
                sizes = [len(part.ids) for part in parts]
            else:
                sizes = self.piece(symbols, list(accumulate(len(c.encode()) for c in text[begin:end])))
            before = found[-1] if found else 0
            found += [before + n for n in sizes]
        return found

    def fitting(self, word: str, limit: int) -> int:
        """The characters of the longest prefix of ``word`` with at most ``limit`` tokens."""
        # No token is longer than the longest, so what lies behind this many characters cannot fit.
        counts = self.counts(word[: limit * self.longest])
        return max((k for k, n in enumerate(counts, 1) if n <= limit), default=0)
