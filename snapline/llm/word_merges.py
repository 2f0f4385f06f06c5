"""Byte-pair merges of many words at once.

All words of a batch are rows of one array of token ids.  Each round finds every
row's best pair, merges it and looks up only the two pairs that it changed, so a
word costs a few microseconds, not a call into a tokenizer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LONGEST = 40  # bytes of a word; longer ones are rare and would widen every row
ROWS = 4096  # words of about one length merged at once: their arrays stay in a processor's cache
NONE = np.iinfo(np.int32).max
NOTHING = 512  # symbol of a place after a word's end


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in seen}
    hidden = [b for b in range(256) if b not in letters]
    return [letters[b] if b in letters else chr(256 + hidden.index(b)) for b in range(256)]


class WordMerges:
    """The merge rules of a byte-level vocabulary whose last token of a word carries a suffix."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], suffix: str):
        letters = byte_letters()
        # Symbols are bytes inside a word, then last bytes, then nothing.
        self.symbols = np.array([*(vocabulary[c] for c in letters), *(vocabulary[c + suffix] for c in letters), -1], np.int32)
        pairs = np.array([(vocabulary[a] << 32 | vocabulary[b]) for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)  # by rank
        self.ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.symbol_ranks = self._rank(*np.broadcast_arrays(self.symbols[:, None], self.symbols)).ravel()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def _merge(self, words: list[bytes], width: int) -> np.ndarray:
        """Ids of each word in a row, then -1."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), width + 1), NOTHING, np.int32)  # one column more, so that a last id has a neighbour
        symbols[np.arange(width + 1) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        symbols[np.arange(len(words)), sizes - 1] += 256
        ids = self.symbols[symbols]
        ranks = np.full(ids.shape, NONE, np.int32)
        ranks[:, :-1] = self.symbol_ranks[symbols[:, :-1] * len(self.symbols) + symbols[:, 1:]]
        out, open_rows, columns = np.empty_like(ids), np.arange(len(words)), np.arange(width + 1)
        while len(open_rows):
            at = ranks.argmin(1)  # the leftmost of equal ranks
            best = ranks[np.arange(len(at)), at]
            more = best != NONE
            out[open_rows[~more]] = ids[~more]
            open_rows, ids, ranks, at, best = open_rows[more], ids[more], ranks[more], at[more], best[more]
            row = np.arange(len(at))
            moved = np.minimum(columns + (columns > at[:, None]), width)
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            ids[row, at] = self.merged[best]
            ranks[row, at] = self._rank(ids[row, at], ids[row, np.minimum(at + 1, width)])
            inner = at > 0
            row, at = row[inner], at[inner]
            ranks[row, at - 1] = self._rank(ids[row, at - 1], ids[row, at])
        return out

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Ids of each word of 1 to 40 bytes as little-endian 32-bit integers."""
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable").tolist()
        out: list[bytes] = [b""] * len(words)
        for first in range(0, len(order), ROWS):
            chosen = order[first:first + ROWS]
            ids = self._merge([words[i] for i in chosen], len(words[chosen[-1]]))
            used = ids >= 0
            raw, ends = ids[used].tobytes(), (4 * used.sum(1).cumsum()).tolist()
            for i, a, b in zip(chosen, [0, *ends], ends):
                out[i] = raw[a:b]
        return out
