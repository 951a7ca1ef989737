"""A bidirectional FM-index over a list of words, and the search for words one edit away.

The words stand in one circular text, each behind a delimiter. A pattern's occurrences are an interval of the sorted
rotations of that text and, at the same time, one of the reversed text. Either end of a pattern can therefore be extended
by a symbol: the interval on that side shrinks by rank queries, the other one by counting smaller symbols.
"""

from __future__ import annotations

import numpy as np

LEFT, RIGHT = 0, 1
DELIMITER = 0
LETTERS = 1 << 16  # letters of the queries searched at once


def sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Start positions of a circular text's rotations in ascending order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * n + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        fresh = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank[order] = fresh
        step *= 2
        if fresh[-1] == n - 1 or step >= 2 * n:
            return order


class Ranks:
    """Counts of symbols in any range of a sequence, as a wavelet matrix: one bit of the symbols on each level."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            zero = sequence >> bit & 1 == 0
            self.levels.append((bit, np.r_[0, np.cumsum(zero)]))
            sequence = np.r_[sequence[zero], sequence[~zero]]
        self.smaller = np.r_[0, np.cumsum(np.bincount(sequence, minlength=1 << bits))]
        self.first = np.zeros(1 << bits, np.int64)
        symbols, at = np.unique(sequence, return_index=True)
        self.first[symbols] = at

    def split(self, low: np.ndarray, size: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """The symbols in each range (only the wanted one where given): range, symbol, low, size after extending by it, smaller ones."""
        source, high = np.arange(len(low)), low + size
        symbol, less = np.zeros((2, len(low)), np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            has0, has1 = high0 > low0, high - high0 > low - low0
            if wanted is not None:
                one = wanted[source] >> bit & 1 == 1
                has0, has1 = has0 & ~one, has1 & one
            a, b = np.flatnonzero(has0), np.flatnonzero(has1)
            source = np.r_[source[a], source[b]]
            symbol = np.r_[symbol[a] * 2, symbol[b] * 2 + 1]
            less = np.r_[less[a], less[b] + high0[b] - low0[b]]
            low, high = np.r_[low0[a], low[b] - low0[b] + zeros[-1]], np.r_[high0[a], high[b] - high0[b] + zeros[-1]]
        return source, symbol, self.smaller[symbol] + low - self.first[symbol], high - low, less


class WordIndex:
    """Distinct, non-empty words, found by their number in the list. A state is (query, low, low in the reversed text, size)."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(text, return_inverse=True)
        bits = int(len(self.alphabet)).bit_length()  # leaves one code free for letters that no word has
        order = sorted_rotations(codes)
        backwards = codes[::-1]
        self.ranks = Ranks(codes[order - 1], bits), Ranks(backwards[sorted_rotations(backwards) - 1], bits)
        self.word_at = np.searchsorted(np.flatnonzero(codes == DELIMITER), order[:len(words)])
        self.size = len(text)

    def _extend(self, side: int, states: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States after one more symbol on that side, with the state each comes from and the symbol."""
        source, symbol, low, size, less = self.ranks[side].split(states[1 + side], states[3], wanted)
        out = states[:, source]
        out[1 + side], out[2 - side], out[3] = low, out[2 - side] + less, size
        return source, symbol, out

    def _patterns(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each query's first half read from the middle to the left, and of its second half, both ended by delimiters."""
        length = np.array([len(q) for q in queries])
        letters = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[codes] == letters, codes, len(self.alphabet))
        middle, half = np.cumsum(length) - length + length // 2, length // 2
        step = np.arange((length - half).max() + 2)
        at = lambda places, inside: np.where(inside, codes[np.clip(places, 0, len(codes) - 1)], DELIMITER)
        return at(middle[:, None] - 1 - step, step < half[:, None]), at(middle[:, None] + step, step < (length - half)[:, None])

    def _exact(self, side: int, pattern: np.ndarray) -> np.ndarray:
        """States of the queries whose pattern, up to its delimiter, occurs."""
        n = len(pattern)
        states, ended = np.stack([np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, self.size)]), []
        for place in range(pattern.shape[1]):
            _, symbol, states = self._extend(side, states, pattern[states[0], place])
            ended.append(states[:, symbol == DELIMITER])
            states = states[:, symbol != DELIMITER]
        return np.hstack(ended)

    def _one_error(self, side: int, exact: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        """States after the pattern with one symbol inserted, deleted or replaced, each word once.

        Of several places that give the same word (in a run of equal letters), only the last one is tried.
        """
        found, erred = [], exact[:, :0]
        for place in range(pattern.shape[1] - 1):
            due = pattern[exact[0], place]
            source, symbol, onward = self._extend(side, exact)
            wrong = (symbol != due[source]) & (symbol != DELIMITER)
            erred = np.hstack([erred, onward[:, wrong]])  # inserted: the due symbol is still to come
            _, symbol_erred, erred = self._extend(side, erred, pattern[erred[0], place])
            found.append(erred[:, symbol_erred == DELIMITER])
            replaced = onward[:, wrong & (due[source] != DELIMITER)]
            deleted = exact[:, (due != DELIMITER) & (due != pattern[exact[0], place + 1])]
            erred = np.hstack([erred[:, symbol_erred != DELIMITER], replaced, deleted])
            exact = onward[:, (symbol == due[source]) & (symbol != DELIMITER)]
        return np.hstack(found)

    def one_edit_away(self, queries: list[str], exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one edit outside the exact half: the first (LEFT) or the second one (RIGHT)."""
        order = sorted(range(len(queries)), key=lambda i: len(queries[i]))
        cuts = np.cumsum([len(queries[i]) for i in order]) // LETTERS
        pairs = [np.zeros((2, 0), np.int64)]
        for part in np.split(np.array(order, np.int64), np.flatnonzero(np.diff(cuts)) + 1):
            if len(part):
                patterns = self._patterns([queries[i] for i in part])
                states = self._one_error(1 - exact, self._exact(exact, patterns[exact]), patterns[1 - exact])
                pairs.append(np.stack([part[states[0]], self.word_at[states[1]]]))
        return tuple(np.hstack(pairs))
