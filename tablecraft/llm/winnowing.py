"""Document fingerprints by winnowing, with built-in expressions only.

Every k consecutive words have a hash. Of each window of w consecutive hashes the smallest is
selected, the rightmost one of equals, with its position. Two texts that share k + w - 1 words
in a row then share a selected hash, and positions tell where. Everything happens within a
row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of an entry for the position; the others hold the hash.
_POSITION_BITS = 30
_LAST = (1 << _POSITION_BITS) - 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, even where ``then`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _rolled(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each run of ``length`` consecutive elements; fewer elements give one result.

    Results for runs of 1, 2, 4, ... elements are combined with themselves, shifted, so the cost
    grows with the logarithm of ``length``, a power of two.
    """

    def doubled(width: int) -> Callable[[Column], Column]:
        def then(runs: Column) -> Column:
            if width == length:
                return F.slice(runs, 1, F.greatest(F.size(runs) - (length - 1), F.lit(1)))
            return _let(F.zip_with(runs, F.slice(runs, width + 1, F.size(runs)), combine), doubled(2 * width))

        return then

    return _let(values, doubled(1))


def gram_hashes(text: Column, gram_words: int = 4) -> Column:
    """The hash of each ``gram_words`` consecutive words, as an array of bigint in order of position.

    An entry holds 33 bits of hash above 30 bits of (2**30 - 1 - position in words), so that of
    equal hashes the rightmost is the smallest. White space separates words. A text of fewer
    words has one gram of all of them, and a text without words or null has no entries.
    """
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    hashes = F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))
    return F.transform(
        _rolled(hashes, gram_words, lambda a, b: F.xxhash64(a, b)),
        lambda gram, at: F.shiftleft(F.shiftrightunsigned(gram, 31), _POSITION_BITS).bitwiseOR((F.lit(_LAST) - at).cast("long")),
    )


def winnow(hashes: Column, window: int = 8) -> Column:
    """The smallest entry of each ``window`` consecutive ones, each once; of fewer entries, the smallest."""
    return F.array_distinct(_rolled(hashes, window, lambda a, b: F.least(a, b)))


def fingerprint(text: Column, gram_words: int = 4, window: int = 8) -> Column:
    """The selected hashes of a text with their positions, as entries of ``gram_hashes``."""
    return winnow(gram_hashes(text, gram_words), window)


def written(entries: Column) -> Column:
    """A fingerprint as text: hash@position for each entry, joined by spaces; hashes in hexadecimal."""
    parts = F.transform(
        entries,
        lambda e: F.concat(
            F.lower(F.hex(F.shiftrightunsigned(e, _POSITION_BITS))),
            F.lit("@"),
            (F.lit(_LAST) - e.bitwiseAND(F.lit(_LAST))).cast("string"),
        ),
    )
    return F.array_join(parts, " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared selected hashes as a share of all that either fingerprint has; 1 if both are empty."""

    def compared(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        shared = F.size(F.array_intersect(a, b))
        every = F.size(a) + F.size(b) - shared
        return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)

    only_hashes = [F.array_distinct(F.transform(x, lambda e: F.shiftrightunsigned(e, _POSITION_BITS))) for x in (one, other)]
    return _let(F.struct(only_hashes[0].alias("a"), only_hashes[1].alias("b")), compared)
