"""Recompression of word sequences: equal passages get equal symbols inside.

A text is a row of symbols, at first its words.  A run of one word becomes one symbol,
named by the word and the run's length.  Then, round by round, every symbol takes a
side, left or right, by its name alone, and each left symbol followed by a right one is
replaced by a symbol named after the pair.  Names are 64-bit fingerprints of what they
stand for, so every task gives the same run or pair the same name without asking others.

What happens to a symbol depends on its neighbours, so each symbol carries its
*evidence*: the range of words that decided how it came about.  Wherever those words
stand, the same symbol stands.  The ends of a text are evidence of nothing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS = 5
#: Pairs of more words than this are left apart.
SYMBOL_WORDS = 12
_FAR = 1 << 40
_U = np.uint64
_WORD_BASE, _SPAN_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, _U)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_BYTE_NAMES = mix(np.arange(1, 257, dtype=_U))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts in a row, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, _U), counts
    lengths = ends - starts
    letters = np.flatnonzero(~space)
    within = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    parts = _BYTE_NAMES[data[letters]] * _powers(_WORD_BASE, int(lengths.max()))[within]
    sums = np.add.reduceat(parts, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(_U)), counts


class Spans:
    """Names of any range of words, from prefix sums."""

    def __init__(self, names: np.ndarray, salt: int = 0) -> None:
        n = len(names) + 1
        inverse = pow(_SPAN_BASE, -1, 1 << 64)
        self._back = _powers(inverse, n)
        self._sums = np.zeros(n, _U)
        np.cumsum((mix(names + _U(salt)) if salt else names) * _powers(_SPAN_BASE, n)[:-1], out=self._sums[1:])

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(_U))


class Symbols(NamedTuple):
    name: np.ndarray
    text: np.ndarray
    words: np.ndarray
    first: np.ndarray  # evidence: words first to last, end exclusive
    last: np.ndarray


def _name_runs(names: np.ndarray, texts: np.ndarray) -> Symbols:
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(fresh)
    length = np.diff(np.append(at, len(names)))
    text = texts[at]
    opens = np.ones(len(at), bool)
    opens[1:] = text[1:] != text[:-1]
    closes = np.append(opens[1:], True)
    name = np.where(length > 1, mix(names[at] * _U(3) + length.astype(_U)), names[at])
    # The words next to a run show where it ends.
    return Symbols(name, text, length, np.where(opens, -_FAR, at - 1), np.where(closes, _FAR, at + length + 1))


def _name_pairs(s: Symbols, round_number: int) -> Symbols:
    n = len(s.name)
    is_left = (mix(s.name + _U(7919 * round_number + 1)) & _U(1)).astype(bool)
    partner = np.arange(n) + np.where(is_left, 1, -1)
    there = (partner >= 0) & (partner < n)
    partner = np.clip(partner, 0, n - 1)
    there &= s.text[partner] == s.text
    # Paired or not, the symbol on its open side has decided it.
    first = np.where(there, np.minimum(s.first, s.first[partner]), np.where(is_left, s.first, -_FAR))
    last = np.where(there, np.maximum(s.last, s.last[partner]), np.where(is_left, _FAR, s.last))
    pairs = is_left & there & ~is_left[partner] & (s.words + s.words[partner] <= SYMBOL_WORDS)
    name = np.where(pairs, mix(s.name * _U(5) + s.name[partner]), s.name)
    words = np.where(pairs, s.words + s.words[partner], s.words)
    stays = np.ones(n, bool)
    stays[1:] = ~pairs[:-1]
    return Symbols(name[stays], s.text[stays], words[stays], first[stays], last[stays])


def recompress(names: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """The symbols of word sequences after ``rounds`` rounds; ``texts`` tells them apart."""
    symbols = _name_runs(names, texts)
    for round_number in range(rounds):
        symbols = _name_pairs(symbols, round_number)
    return symbols


def window_anchors(names: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of a passage inside every window of ``window`` words.

    Of the symbols whose evidence lies inside a window, the one with the least name
    stands for it, or the whole window if there is none.  Either is settled by the
    window's own words, so equal windows have equal passages.  Windows next to each
    other mostly share theirs, which leaves about one passage for ten words.
    """
    n = len(names)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(texts[window - 1:] == texts[:n - window + 1])
    s = recompress(names, texts)
    s = Symbols(*(part[(s.first >= 0) & (s.last < _FAR) & (s.last - s.first <= window)] for part in s))
    # Evidence moves forward from symbol to symbol, so a window's symbols are a range.
    begin, end = np.searchsorted(s.first, starts), np.searchsorted(s.last, starts + window, side="right")
    some = end > begin
    best, least = np.where(some, begin, 0), np.full(len(starts), np.iinfo(np.uint64).max, _U)
    order = mix(s.name)
    for step in range(int((end - begin).max(initial=0))):
        at = begin + step
        inside = np.flatnonzero(at < end)
        better = inside[order[at[inside]] < least[inside]]
        best[better], least[better] = at[better], order[at[better]]
    chosen = np.unique(best[some])
    whole = starts[~some]
    return np.concatenate([s.first[chosen], whole]), np.concatenate([s.last[chosen], whole + window])
