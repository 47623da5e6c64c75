"""An FM-index over sequences of words, in numpy.

The text is an array of word numbers from 1; 0 stands for a break that no phrase crosses.
The index holds the last column of the sorted suffixes (the Burrows-Wheeler transform) as a
wavelet matrix, which answers how often a word occurs before a row, and the positions of
sampled suffixes. Phrases are searched backwards, many at once."""

from __future__ import annotations

import numpy as np

# Words in one index: positions take 20 bits, so that two ranks and a position fit 64 bits.
MAX_WORDS = 1 << 20
POSITION_BITS = 20


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by prefix doubling.

    A suffix ends at its first break; suffixes equal up to there keep the text's order."""
    n, bits = len(text), max(1, int(text.max(initial=0)).bit_length())
    depth = (63 - POSITION_BITS) // bits
    padded = np.concatenate([text.astype(np.int64), np.zeros(depth, np.int64)])
    key, last, inside = np.zeros(n, np.int64), text, np.ones(n, bool)
    for k in range(depth):
        last = padded[k:k + n] * inside
        key = key << bits | last
        inside = last > 0
    packed = np.sort(key << POSITION_BITS | np.arange(n))
    order = packed & (1 << POSITION_BITS) - 1
    prefix = packed >> POSITION_BITS

    rank = np.empty(n, np.int64)
    first = np.maximum.accumulate(np.where(np.concatenate([[True], prefix[1:] != prefix[:-1]]), np.arange(n), 0))
    ended = (prefix & (1 << bits) - 1) == 0
    rank[order] = np.where(ended, np.arange(n), first)
    open_rows = np.flatnonzero(~ended & (np.bincount(first, minlength=n)[first] > 1))
    while len(open_rows):
        at = order[open_rows]
        packed = np.sort(rank[at] << 2 * POSITION_BITS | rank[at + depth] << POSITION_BITS | at)
        at, pair = packed & (1 << POSITION_BITS) - 1, packed >> POSITION_BITS
        order[open_rows] = at
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        group = np.cumsum(new) - 1
        rank[at] = open_rows[new][group]
        open_rows = open_rows[np.bincount(group)[group] > 1]
        depth *= 2
    return order


class WaveletMatrix:
    """Ranks of values, with one bit vector for each bit of the values."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[~bit], values[bit]])

    def place(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank of ``position`` among the equal values, which the last level groups: the
        difference between two positions is how often ``value`` occurs between them."""
        for k, level in enumerate(reversed(range(self.bits))):
            ones = self.ones[k][position]
            position = np.where(value >> level & 1, self.zeros[k] + ones, position - ones)
        return position


class FMIndex:
    """Index of a text of at most ``MAX_WORDS`` word numbers that ends in a break."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        if not 0 < len(text) <= MAX_WORDS or text[-1] != 0:
            raise ValueError(f"the text must have 1 to {MAX_WORDS} words and end in a break")
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last)
        counts = np.bincount(text)
        words = np.arange(len(counts))
        # Added to a word's place in the tree, this gives the row of a suffix it begins.
        self.shift = np.cumsum(counts) - counts - self.tree.place(words, np.zeros_like(words))
        # Positions after a break are always sampled, so that no walk has to cross one.
        kept = (order % sample == 0) | (self.last == 0)
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(kept)]), order[kept]
        self.kept = kept

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``first`` to ``end`` (exclusive) of the suffixes that begin with each row of
        ``phrases``, which all have the same number of words, known to the text or not."""
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.last))
        for word in phrases.T[::-1]:
            known = word < len(self.shift)
            word = np.where(known, word, 0)
            first = self.step(word, first)
            end = np.where(known, self.step(word, end), first)
        return first, end

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the suffix that ``word`` and the suffix at ``row`` form."""
        return self.shift[word] + self.tree.place(word, row)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of ``rows``: walk back to a sampled suffix, counting the steps."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[at])
        while len(walking):
            row = at[walking]
            at[walking] = self.step(self.last[row], row)
            steps[walking] += 1
            walking = walking[~self.kept[at[walking]]]
        return self.samples[self.sampled[at]] + steps
