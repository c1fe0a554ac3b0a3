"""Groups spelling variants of a corpus: words one letter apart, the rarer ones led to the frequent one.

Every word becomes a vector of letter counts. One inserted, deleted or replaced letter moves it by
a squared distance of two at most, and a matrix product gives these distances for whole blocks of
words. Blocks are made by length, and within a length by how many letters a word has of each of
five sets; one edit leads to the same or an adjacent block, so only these are multiplied. The edit
itself is checked for the few pairs that are near enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root

RUN = "[A-Za-zÀ-ÿ]"
#: Sets of letters that each hold about a fifth of ordinary text; all other letters are the fifth set.
LETTER_SETS = ("eo", "ai", "nrt", "sldu")
_SETS = len(LETTER_SETS) + 1
_BITS = 10
#: Words and letters that one task holds from each side of a block.
MOST_WORDS = 16_000
MOST_LETTERS = 1_000_000
_TILE = 1 << 24


def _moved(at: Column, steps: dict[int, int]) -> Column:
    """The block so many letters of each set away; counts are kept modulo 1024, so their neighbours stay distinct."""
    for place, step in steps.items():
        count = F.shiftright(at, _BITS * place).bitwiseAND(F.lit((1 << _BITS) - 1))
        moved = F.pmod(count + step, F.lit(1 << _BITS)).cast("long")
        at = at + F.shiftleft(moved - count, _BITS * place)
    return at


# From a word to the blocks of the words that it is compared with: its own, those with a letter less,
# and those with a letter of one set instead of another. The other directions follow from these.
_STEPS = [{}] + [{i: -1} for i in range(_SETS)] + [{i: -1, j: 1} for i in range(_SETS) for j in range(i + 1, _SETS)]


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the runs of letters with at least so many letters and occurrences; only A-Z are lower-cased."""
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(f"{RUN}{{{min_length},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points from the left and from the right, filled up with zeros."""
    left = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    right = np.array([word.rjust(width, "\0") for word in words], f"U{width}").view(np.uint32).reshape(len(words), width)
    return left.astype(np.uint8), right.astype(np.uint8)


def _letter_counts(letters: np.ndarray, used: np.ndarray) -> np.ndarray:
    counts = np.empty((len(letters), len(used)), np.float32)
    for k, letter in enumerate(used):
        (letters == letter).sum(axis=1, out=counts[:, k])
    return counts


def near_pairs(low: list[str], high: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``low`` and ``high`` of all words that are exactly one edit apart."""
    width = max(map(len, low + high))
    (a, a_right), (b, b_right) = _letters(low, width), _letters(high, width)
    used = np.flatnonzero(np.bincount(np.concatenate([a.ravel(), b.ravel()]), minlength=256))
    used = used[used > 0]
    x, y = _letter_counts(a, used), _letter_counts(b, used)
    # One product gives |x|^2 - 2xy + |y|^2.
    x = np.hstack([x, (x * x).sum(axis=1, keepdims=True), np.ones((len(x), 1), np.float32)])
    y = np.hstack([-2 * y, np.ones((len(y), 1), np.float32), (y * y).sum(axis=1, keepdims=True)]).T
    lengths_a, lengths_b = np.array([*map(len, low)]), np.array([*map(len, high)])
    rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    step = max(1, _TILE // len(high))
    for at in range(0, len(low), step):
        i, j = np.nonzero(x[at : at + step] @ y < 2.5)
        i += at
        for part in range(0, len(i), step):
            p, q = i[part : part + step], j[part : part + step]
            begins = np.logical_and.accumulate(a[p] == b[q], axis=1).sum(axis=1)
            ends = np.logical_and.accumulate((a_right[p] == b_right[q])[:, ::-1], axis=1).sum(axis=1)
            longer = np.maximum(lengths_a[p], lengths_b[q])
            one_edit = (begins + ends >= longer - 1) & ((begins < longer) | (lengths_a[p] != lengths_b[q]))
            rows.append(p[one_edit])
            columns.append(q[one_edit])
    return np.concatenate(rows), np.concatenate(columns)


def _compared(table: pa.Table) -> pa.Table:
    """(word, near, near_n) for the pairs of a task: both ways, or one way for two words of one block."""
    low = table.filter(pc.is_null(table.column("own")))
    high = table.filter(pc.is_valid(table.column("own")))
    i, j = (np.empty(0, np.int64),) * 2
    if low.num_rows and high.num_rows:
        i, j = near_pairs(low.column("word").to_pylist(), high.column("word").to_pylist())
    low, high = low.take(pa.array(i)), high.take(pa.array(j))
    back = pc.invert(high.column("own"))
    pairs = [(low, high), (high.filter(back), low.filter(back))]
    return pa.concat_tables(
        pa.table([one.column("word"), other.column("word"), other.column("n")], ["word", "near", "near_n"]) for one, other in pairs
    )


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of ``words`` (word, n; distinct) one edit apart.

    The task of a block gets its words and those of the adjacent blocks. Large blocks are cut, and
    each part of one side meets each part of the other.
    """
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_SETS]
    counts.append(F.length("word") - sum(counts[1:], counts[0]))
    block = sum((F.shiftleft((c % (1 << _BITS)).cast("long"), _BITS * k) for k, c in enumerate(counts)), F.lit(0).cast("long"))
    placed = words.select("word", "n", F.length("word").alias("length"), block.alias("block")).checkpoint()
    homes = F.array(*[F.struct(_moved(F.col("block"), steps).alias("home"), F.lit(not steps).alias("own")) for steps in _STEPS])

    parts = F.ceil(F.greatest(F.sum("n") / most_words, F.sum("letters") / MOST_LETTERS)).cast("int")
    blocks = placed.groupBy("block").agg(F.count("word").alias("n"), F.sum("length").alias("letters"))
    near = blocks.select(F.explode(homes).alias("to"), "n", "letters").groupBy("to.home").agg(parts.alias("highs"))
    met = near.join(blocks.groupBy(F.col("block").alias("home")).agg(parts.alias("lows")), "home").checkpoint()

    part = lambda n: F.pmod(F.xxhash64("word"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    low = placed.withColumnRenamed("block", "home").join(met, "home").select(
        "home", part(F.col("lows")).alias("i"), F.explode(every(F.col("highs"))).alias("j"), "word", "n", F.lit(None).cast("boolean").alias("own")
    )
    at_home = placed.select("word", "n", F.explode(homes).alias("to")).select("word", "n", "to.*")
    high = at_home.join(met, "home").select(
        "home", F.explode(every(F.col("lows"))).alias("i"), part(F.col("highs")).alias("j"), "word", "n", "own"
    )
    return low.unionByName(high).groupBy("home", "i", "j").applyInArrow(_compared, "word string, near string, near_n long")


def variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the corpus that is long and frequent enough.

    ``form`` is the most frequent word one edit away, the first by code point of equals, if it
    occurs at least ``ratio`` (2 or more) times as often, else null. ``root`` follows the forms to the last one.
    Null and empty texts have no words.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, text, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = formed.checkpoint()
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps that a root is ahead
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ahead = ahead.checkpoint()
        if ahead.where("moved").isEmpty():
            break
        roots = ahead.select("word", "root")
    found = formed.join(ahead.select("word", "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
