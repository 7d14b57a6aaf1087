"""Token ids of whole texts, by a tokenizer file that ``tokenizers`` reads."""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from functools import cached_property
from types import ModuleType

from tokenizers import Tokenizer

from tillflow.llm.prefixes import WordPrefixes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Distinct words whose ids a worker keeps; when full, the store starts anew.
KEPT_WORDS = 1 << 19
ID_BYTES = 4

LATIN_LETTERS = string.ascii_lowercase + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
LATIN_WORD = re.compile(f"([{LATIN_LETTERS}]+)([.,]?)")


def tokenizer_source(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the word tokenizer in ``TOKENIZER_DIR``.

    The content travels with the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class Encoder(dict):
    """Encodes texts as the tokenizer does, but each distinct word once.

    The encoder is a table from words to their ids, which are little-endian unsigned 32-bit
    numbers; a word is added when it is first looked up. Encoding by words is right for tokenizers
    that drop white space and never join characters across it. Texts with a special token in them,
    and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, source: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(source)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = all(
            self.whole(f"{a}{gap}{b}") == self.whole(a) + self.whole(b)
            for a, b in (("a", "b"), ("It's", "'s"), ("x.", ".y"), ("1", "2"))
            for gap in (" ", "\n", "\t \r\n")
        )
        self.lowers = self.whole(string.ascii_uppercase) == self.whole(string.ascii_lowercase)
        self.latin = {ord(c): self.symbols(c) for c in LATIN_LETTERS} if self.by_word else {}
        self.marks = {m: self.whole(m) for m in ("", ".", ",")}
        probes = ("the", "straße,", "été.", "niño", "überaus", "a.")
        self.by_model = self.by_word and all(self.latin_ids(w) == self.whole(w) for w in probes)

    @cached_property
    def prefixes(self) -> WordPrefixes:
        return WordPrefixes(self.tokenizer)

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def symbols(self, letter: str) -> str:
        """The symbols that stand for ``letter`` in the tokenizer's vocabulary."""
        ahead = self.tokenizer.pre_tokenizer
        return "".join(piece for piece, _ in ahead.pre_tokenize_str(letter)) if ahead else letter

    def latin_ids(self, word: str) -> bytes | None:
        """The ids of lower-case Latin letters with at most one mark behind; null for other words.

        Such a word needs none of the tokenizer's normalisation and splitting, which take
        longer than finding its ids.
        """
        if not (found := LATIN_WORD.fullmatch(word)):
            return None
        letters, mark = found.groups()
        symbols = letters if letters.isascii() else letters.translate(self.latin)
        return packed([token.id for token in self.model.tokenize(symbols)]) + self.marks[mark]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        ids = self.latin_ids(text) if self.by_model else None
        self[word] = ids = self.whole(text) if ids is None else ids
        return ids

    def words(self, text: str) -> list[bytes] | None:
        """The words to look up for ``text``; null if it must be encoded whole."""
        if not self.by_word or any(s in text for s in self.special):
            return None
        raw = text.encode("utf-8", "surrogatepass")
        return (raw.lower() if self.lowers else raw).split()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null text."""
        words = self.words(text or "")
        return self.whole(text or "") if words is None else b"".join(map(self.__getitem__, words))


def packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def worker_encoder(source: str) -> Encoder:
    """The encoder of this Python worker, which keeps it, with the words it knows, between tasks.

    Code that is sent to a worker by value gets new globals with every task, so the encoder is
    held in the interpreter's table of modules.
    """
    held = sys.modules.setdefault("_tillflow_encoders", ModuleType("_tillflow_encoders"))
    if getattr(held, "source", None) != source:
        held.source, held.encoder = source, Encoder(source)
    return held.encoder
