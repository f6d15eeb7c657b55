"""Suffix arrays of many short byte strings by induced sorting, in numpy.

The strings are joined with separators that are smaller than every byte, each smaller than
the next one, so no order or common prefix reaches beyond a string.  Work on a bucket of
suffixes is one array operation, which keeps the linear passes of the method fast.
"""

from __future__ import annotations

import numpy as np


class JoinedStrings:
    """Strings in one array of symbols: 0 for a separator, byte + 1 for a byte."""

    def __init__(self, strings: list[bytes]) -> None:
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.symbols = data.astype(np.uint16) + 1
        self.symbols[self.ends] = 0

    def suffix_array(self) -> np.ndarray:
        """All positions in the order of their suffixes; separators come first."""
        text = self.symbols
        smaller = self._smaller_than_next()
        leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
        ordered = leftmost[self._order_of_leftmost(leftmost, smaller)]
        ordered = ordered[text[ordered] > 0]
        symbols = np.unique(text)[1:]
        starts_with = np.split(ordered, np.searchsorted(text[ordered], symbols[1:]))
        descending = ~smaller
        larger: dict[int, list[np.ndarray]] = {int(s): [] for s in symbols}
        _induce(text, descending, self.ends, larger)
        for symbol, seeds in zip(symbols.tolist(), starts_with, strict=True):
            larger[symbol] = [_fill(text, descending, symbol, larger)]
            _induce(text, descending, seeds, larger)
        rising: dict[int, list[np.ndarray]] = {int(s): [] for s in symbols}
        for symbol in symbols[::-1].tolist():
            rising[symbol] = [_fill(text, smaller, symbol, rising)]
            _induce(text, smaller, larger[symbol][0][::-1], rising)
        return np.concatenate([self.ends, *[part for s in symbols.tolist() for part in (larger[s][0], rising[s][0][::-1])]])

    def permuted_common_prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """By position: how many bytes its suffix shares with the suffix before it in the array.

        Where the symbols before both suffixes are equal, the value is one less than that of the
        position before.  Only the other positions are compared, eight bytes at a time.
        """
        text, size = self.symbols, len(self.symbols)
        before = np.empty(size, np.int64)
        before[suffixes[1:]], before[suffixes[0]] = suffixes[:-1], suffixes[0]
        same = (text[np.arange(size) - 1] == text[before - 1]) & (text[np.arange(size) - 1] > 0)
        same[[0, suffixes[0]]] = False
        compared = np.flatnonzero(~same)
        common = np.zeros(size, np.int64)
        padded = np.concatenate([text, np.zeros(8, np.uint16)])
        going = compared[text[compared] > 0]
        while len(going):
            a, b = going + common[going], before[going] + common[going]
            equal = np.ones(len(going), bool)
            for k in range(8):
                equal &= (padded[a + k] == padded[b + k]) & (padded[a + k] > 0)
                common[going] += equal
            going = going[equal]
        last = np.zeros(size, np.int64)
        last[compared] = compared
        last = np.maximum.accumulate(last)
        return np.maximum(common[last] - (np.arange(size) - last), 0)

    def _smaller_than_next(self) -> np.ndarray:
        """Whether each suffix is smaller than the one after it; equal symbols follow the next different one."""
        text, size = self.symbols, len(self.symbols)
        differs = np.append(np.flatnonzero((text[1:] != text[:-1]) | (text[1:] == 0)), size - 1)
        at = differs[np.searchsorted(differs, np.arange(size))]
        smaller = text[at] < text[np.minimum(at + 1, size - 1)]
        smaller[self.ends] = True
        return smaller

    def _order_of_leftmost(self, leftmost: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        """Sorts the suffixes at leftmost-smaller positions: names their substrings, then sorts the string of names."""
        typed = self.symbols.astype(np.uint64) * np.uint64(2) + smaller
        typed = np.concatenate([typed, np.zeros(6, np.uint64)])
        length = np.append(np.diff(leftmost) + 1, 1)
        length[self.symbols[leftmost] == 0] = 1
        keys = []
        for start in range(0, int(length.max()), 6):
            key = np.zeros(len(leftmost), np.uint64)
            inside = np.flatnonzero(length > start)
            for k in range(start, start + 6):
                symbol = typed[np.minimum(leftmost[inside] + k, len(typed) - 1)]
                key[inside] = key[inside] << np.uint64(10) | np.where(k < length[inside], symbol, 0).astype(np.uint64)
            keys.append(key)
        separators = self.symbols[leftmost] == 0
        keys.append(np.where(separators, np.cumsum(separators), 0))  # each separator has a name of its own
        names = _ranks(keys[0])
        for key in keys[1:]:
            names = _ranks(names * len(names) + _ranks(key))
        step = 1
        while names.max() + 1 < len(names):
            following = np.append(names[step:] + 1, np.zeros(min(step, len(names)), np.int64))[: len(names)]
            names = _ranks(names * (len(names) + 1) + following)
            step *= 2
        return np.argsort(names)


def _fill(text: np.ndarray, wanted: np.ndarray, symbol: int, buckets: dict[int, list[np.ndarray]]) -> np.ndarray:
    """The whole bucket of a symbol, including what its own members induce in it while the symbol repeats."""
    done, part = [np.zeros(0, np.int64)], buckets[symbol]
    while part:
        done.append(np.concatenate(part))
        buckets[symbol] = []
        _induce(text, wanted, done[-1], buckets)
        part = buckets[symbol]
    return np.concatenate(done)


def _induce(text: np.ndarray, wanted: np.ndarray, part: np.ndarray, buckets: dict[int, list[np.ndarray]]) -> None:
    """Appends the positions before those of a part to the buckets of their symbols, in the same order."""
    previous = part[part > 0] - 1
    previous = previous[wanted[previous] & (text[previous] > 0)]
    if len(previous):
        symbols = text[previous]
        order = np.argsort(symbols, kind="stable")
        previous, symbols = previous[order], symbols[order]
        edges = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(symbols)]
        for start, end in zip(edges, edges[1:]):
            buckets[int(symbols[start])].append(previous[start:end])


def _ranks(key: np.ndarray) -> np.ndarray:
    """Dense ranks of the values."""
    order = np.argsort(key)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.append(False, key[order[1:]] != key[order[:-1]]))
    return ranks
