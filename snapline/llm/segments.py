"""Cut texts where a tokenizer's split pattern cuts them, by character class.

Working on the classes of all characters at once is many times faster than a
Unicode regular expression, and takes time linear in the text.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import tiktoken

LETTER, NUMBER, OTHER, SPACE, GLUE = range(5)
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _matching(pattern: str) -> np.ndarray:
    """Code points that match a pattern in the library which defines the split, whatever characters Python knows."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    bytes_only = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return code_points(bytes(bytes_only.encode_ordinary(every)).decode())


@cache
def classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        table[_matching(pattern)] = kind
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def pieces(text: str) -> list[str]:
    """The matches of this pattern, which together are the text::

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    if not text:
        return []
    codes = code_points(text)
    kind, n = classes()[codes], len(codes)
    start = np.ones(n + 4, bool)  # room for contractions at the end
    start[1:n] = kind[1:] != kind[:-1]
    # The last white space before a word stands alone; a blank joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero(codes == 39)
    for i in quotes[start[quotes]].tolist():
        if (ending := text[i + 1:i + 3])[:1] in ("s", "t", "m", "d"):
            start[i + 1], start[i + 2] = False, True
        elif ending in ("re", "ve", "ll"):
            start[i + 1], start[i + 2], start[i + 3] = False, False, True
    return _cut(text, np.flatnonzero(start[:n]))


def _cut(text: str, starts: np.ndarray) -> list[str]:
    at = starts.tolist()
    return [text[a:b] for a, b in zip(at, [*at[1:], len(text)])]


@cache
def _loose_classes() -> np.ndarray:
    by_category = {"L": LETTER, "N": NUMBER}
    known = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table = np.where(known == classes(), known, GLUE)  # libraries may disagree on new characters: these are never cut off
    # What normalisation, lower-casing or contractions may join with a neighbour is never cut off.
    every = map(chr, range(sys.maxunicode + 1))
    changing = [ord(c) for c in every if unicodedata.category(c)[0] == "M" or len(c.lower()) > 1 or unicodedata.normalize("NFC", c) != c]
    table[[39, *changing, *WHITE, *range(0x1C, 0x20)]] = GLUE
    table[[9, 10, 13, 32]] = SPACE
    return table


def chunks(text: str) -> list[str]:
    """Parts that a tokenizer which drops white space and keeps letters, digits
    and other signs apart encodes independently of each other.
    """
    if not text:
        return []
    codes = code_points(text)
    kind = _loose_classes()[codes]
    start = np.ones(len(codes), bool)
    a, b = kind[:-1], kind[1:]
    start[1:] = (a != b) & ((a != GLUE) & (b != GLUE) | (a == SPACE) | (b == SPACE))
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(codes))
    words = kind[starts] != SPACE
    return [text[a:b] for a, b in zip(starts[words].tolist(), ends[words].tolist())]
