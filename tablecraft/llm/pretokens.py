"""Splits texts into the pre-tokens of byte-level BPE, in numpy.

The usual split pattern takes contractions ('s 't 're 've 'm 'll 'd), then runs of letters, of
digits or of other signs, each with one space before it, then white space, whose last
character is left to the next word. Runs of equal kind and a few corrections at their borders
give the same pieces without a regular expression.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from tablecraft.llm.spans import distinct, span_hashes

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: All characters with the Unicode property White_Space.
_WHITE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    of = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((of.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    kinds[[ord(c) for c in _WHITE]] = _SPACE
    return kinds


def _piece_starts(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where pieces start in ``codes``; the texts in it start at ``begins`` and are split one by one."""
    n = len(codes)
    kinds = _kinds()[codes]
    begin = np.zeros(n + 3, bool)
    begin[begins] = True
    begin[n:] = True
    start = begin.copy()
    start[1:n] |= kinds[1:] != kinds[:-1]
    after_white = np.flatnonzero(start[1:n] & ~begin[1:n] & (kinds[:-1] == _SPACE)) + 1
    start[after_white - 1] = True
    start[after_white] = codes[after_white - 1] != ord(" ")

    quote = np.flatnonzero((codes == ord("'")) & start[:n])
    quote = quote[~begin[quote + 1]]
    one = codes[quote + 1]
    two = np.where(begin[quote + 2], 0, codes[np.minimum(quote + 2, n - 1)])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    quote, length = quote[short | long], np.where(short, 2, 3)[short | long]
    start[quote + 1] = False
    start[quote + length] = True
    return np.flatnonzero(start[:n])


@dataclass
class Pieces:
    """The pre-tokens of a list of texts: where they end, and which of the distinct ones each is."""

    offsets: np.ndarray  # the first piece of each text, and the number of all
    lengths: np.ndarray  # in characters
    number: np.ndarray  # of each piece among ``words``
    words: list[str]


def split(texts: list[str], special: tuple[str, ...] = ()) -> Pieces:
    """Splits each text; a string in ``special`` is a piece of its own wherever it stands."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) for text in texts], out=bounds[1:])
    begins, inside = [bounds[:-1][np.diff(bounds) > 0]], []
    for mark in special:
        if mark in joined:
            for text, at in zip(texts, bounds.tolist(), strict=False):
                found = text.find(mark)
                while found >= 0:
                    begins.append(np.array([at + found, at + found + len(mark)]))
                    inside.append((at + found, at + found + len(mark)))
                    found = text.find(mark, found + len(mark))
    starts = _piece_starts(codes, np.concatenate(begins))
    for first, last in inside:
        starts = starts[(starts <= first) | (starts >= last)]
    ends = np.append(starts[1:], len(codes)) if len(starts) else starts
    places, number = distinct(span_hashes(codes, starts, ends))
    words = [joined[s:e] for s, e in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
    return Pieces(np.searchsorted(starts, bounds), ends - starts, number, words)
