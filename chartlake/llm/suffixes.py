"""Suffix order and match lengths of a collection of short sequences.

The order is kept as a run-length Burrows-Wheeler transform: match lengths are compared only where a run
of equal preceding symbols begins or ends. All others follow from these samples in text order, as a match
that can be extended to the left is one longer there. Repetitive collections have few runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_PACK = 7  # symbols of 9 bits in one integer


class SuffixIndex:
    """Suffixes of ``lengths`` sequences laid end to end in ``symbols`` (non-negative integers).

    order: start of each suffix, sorted; equal suffixes are in the order of their sequences.
    before, after: symbols that each position shares with the suffix sorted before or after its own."""

    def __init__(self, symbols: np.ndarray, lengths: Sequence[int], is_bytes: bool):
        n = len(symbols)
        self.lengths = np.asarray(lengths, np.int64)
        ends = np.cumsum(self.lengths)
        self.end = np.repeat(ends, self.lengths)
        if is_bytes:
            codes, self.width = self._pack(symbols.astype(np.int64) + 1), _PACK
        else:
            codes, self.width = symbols.astype(np.int64) + 1, 1
        self.codes = codes
        self.order = self._sort(codes, n)
        # The first position of a sequence has a symbol before it that no other has.
        previous = np.empty(n, np.int64)
        previous[1:] = symbols[:-1]
        first = ends - self.lengths
        previous[first[self.lengths > 0]] = -1 - np.arange((self.lengths > 0).sum())
        runs = previous[self.order]
        heads = np.flatnonzero(runs[1:] != runs[:-1]) + 1
        a, b = self.order[heads - 1], self.order[heads]
        shared = self._shared(a, b)
        self.before, self.after = self._spread(b, shared, n), self._spread(a, shared, n)

    def _pack(self, symbols: np.ndarray) -> np.ndarray:
        """The next seven symbols of each position, with zeros beyond the end of its sequence."""
        n, position = len(symbols), np.arange(len(symbols))
        packed = np.zeros(n, np.int64)
        for k in range(_PACK):
            packed <<= 9
            inside = position[:max(n - k, 0)] + k < self.end[:max(n - k, 0)]
            packed[:max(n - k, 0)] |= np.where(inside, symbols[k:], 0)
        return packed

    def _sort(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Prefix doubling; only suffixes that still have an equal are sorted again."""
        order = np.argsort(codes, kind="stable")
        ranks = np.empty(n + 1, np.int64)
        ranks[n] = 0

        def rank(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
            """Give each suffix the first place of its group; returns the places of groups of two or more."""
            new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
            starts = places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else places
            ranks[order[places]] = starts + 1
            last = np.concatenate([new[1:], [True]]) if len(keys) else new
            return places[~(new & last)]

        places, h = rank(np.arange(n), codes[order]), self.width
        while len(places):
            suffixes = order[places]
            later = suffixes + h
            # A suffix that ended before its equals did is unlike them already, so zeros meet only zeros.
            keys = ranks[suffixes] * (n + 2) + np.where(later < self.end[suffixes], ranks[np.minimum(later, n)], 0)
            if (later >= self.end[suffixes]).all():
                order[places] = suffixes[np.lexsort((suffixes, keys))]
                break
            by = np.lexsort((suffixes, keys)) if h >= 256 else np.argsort(keys, kind="stable")
            order[places] = suffixes[by]
            places = rank(places, keys[by])
            h *= 2
        return order

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair of suffixes."""
        length = np.zeros(len(a), np.int64)
        most = np.minimum(self.end[a] - a, self.end[b] - b)
        active = np.arange(len(a))
        while len(active):
            at = length[active]
            x, y = self.codes[a[active] + at], self.codes[b[active] + at]
            same = x == y
            if self.width > 1:
                other, x, y = active[~same], x[~same], y[~same]
                for k in range(1, _PACK):
                    length[other] += x >> 9 * (_PACK - k) == y >> 9 * (_PACK - k)
            active = active[same]
            length[active] += self.width
            active = active[length[active] < most[active]]
        return np.minimum(length, most)

    @staticmethod
    def _spread(at: np.ndarray, shared: np.ndarray, n: int) -> np.ndarray:
        """Match lengths of all positions from those at the ends of runs."""
        reach = np.zeros(n, np.int64)
        reach[at] = at + shared
        return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
