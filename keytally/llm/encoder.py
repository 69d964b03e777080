"""Fast, exact use of a tokenizer file: the ids of each word are looked up once.

Tokenizers that split text at white space give a word the same ids wherever it stands,
so a text is cut there, known words come from a table and only new ones go through the
tokenizers library.  Ids are kept as little-endian unsigned 32-bit bytes, which join
without becoming Python numbers.

Texts that the cuts don't suit (several white-space characters in a row) are cut
differently; no text is changed, and none gets other ids than the library gives it.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: White space as the tokenizers' split patterns know it.
SPACES = "\t-\r \x85\xa0  -     　"
_UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_SPACE = re.compile(f"[{SPACES}]")
#: A word of Latin letters, perhaps with a space before and marks behind.
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\\[-`{-~]*)")
#: Words remembered in each table, and the longest that are.
TABLE_WORDS = 500_000
LONG_WORD = 200


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
_SPACES = frozenset(chr(c) for c in range(0x3001) if _SPACE.match(chr(c)))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Irregular(Exception):
    pass


class Words(dict):
    """Ids of the words that follow ``before``."""

    def __init__(self, encode, before: str, strict: bool) -> None:
        super().__init__()
        self._encode, self._before, self._strict, self._unknown = encode, before, strict, 0

    def __missing__(self, word: str) -> bytes:
        if self._strict and (not word or word[0] in _SPACES or word[-1] in _SPACES):
            raise _Irregular
        ids = self._encode(self._before + word)
        if len(word) <= LONG_WORD:
            if len(self) < TABLE_WORDS:
                self[word] = ids
            else:  # common words came early; start anew only if many words stay unknown
                self._unknown += 1
                if self._unknown > 4 * TABLE_WORDS:
                    self.clear()
                    self._unknown = 0
        return ids


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._keeps_spaces = self.tokenizer.normalizer is None
        self._core = Words(self._encode_core, "", strict=False)
        self._first = Words(self._encode_unit, "", strict=self._keeps_spaces)
        self._after_space = Words(self._encode_unit, " ", strict=True)
        self._after_line = Words(self._encode_unit, "\n", strict=True)
        self._any = Words(self._encode_unit, "", strict=False)

    def _encode_core(self, letters: str) -> bytes:
        mapped = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _packed([t.id for t in self._model.tokenize(mapped)])

    def _encode_unit(self, unit: str) -> bytes:
        plain = _PLAIN.fullmatch(unit)
        if plain and len(unit) <= LONG_WORD and "<|" not in unit:
            space, letters, marks = plain.groups()
            ids = self._core[space + letters if self._keeps_spaces else letters.lower()]
            return ids + self._core[marks] if marks else ids
        return _packed(self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit bytes."""
        if not text:
            return b""
        if not self._keeps_spaces:
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
                return b"".join(map(self._any.__getitem__, _UNITS.findall(text)))
            return b"".join(map(self._first.__getitem__, text.split()))
        try:
            parts, table = [], self._first
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                parts.append(table[first])
                parts.extend(map(self._after_space.__getitem__, rest))
                table = self._after_line
            return b"".join(parts)
        except _Irregular:
            return b"".join(map(self._any.__getitem__, _UNITS.findall(text)))

    def encode_units(self, units: list[str]) -> bytes:
        """The ids of a text that was cut before white space that follows something else."""
        return b"".join(map(self._any.__getitem__, units))

    @lru_cache(maxsize=1)
    def token_bytes(self) -> list[bytes]:
        """The bytes each id stands for, by id, for a byte-level vocabulary."""
        of_letter = {letter: bytes([b]) for b, letter in BYTE_LETTERS.items()}
        special = self.tokenizer.get_added_tokens_decoder()
        table = [b""] * (max([*self.tokenizer.get_vocab().values()]) + 1)
        for token, i in self.tokenizer.get_vocab().items():
            table[i] = token.encode() if i in special else b"".join(map(of_letter.__getitem__, token))
        return table

    def decode(self, ids: bytes) -> str:
        """The text of ids, as ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes().__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file; a Python worker loads it once."""
    return Encoder(path)
