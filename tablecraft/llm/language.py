"""Language identification by cross-parsing with suffix automata.

For each language, a suffix automaton of labelled text knows every string that occurs in it. A
text is cut into phrases, each the longest that the automaton knows; the language that needs
the fewest phrases for each character wins. The automata are turned into one transition
table, so that a task parses thousands of text segments at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm.spans import free_name, text_blocks

UNKNOWN = "und"
BLOCK_BYTES = 4 << 20
SEGMENT = 512  # characters that are parsed in one go; a phrase ends with its segment
_PAD = 0  # symbol behind the end of a text
_GAP = 1  # any run of characters that are not letters


@dataclass
class Languages:
    """One parsing table for each language over a shared alphabet."""

    names: list[str]
    letters: np.ndarray  # code points whose symbols are 3, 4, ...; 2 stands for all other letters
    tables: list[np.ndarray]  # [state * symbols + symbol] -> next state * symbols * 2 + (a phrase ends here)
    n_symbols: int


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    distinct, number = np.unique(codes, return_inverse=True)
    return np.array([chr(c).isalpha() for c in distinct.tolist()], bool)[number]


def _symbols(text: str, letters: np.ndarray) -> np.ndarray:
    """The text, lower-cased, as symbols of the alphabet; each run of other characters is one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    place = np.minimum(np.searchsorted(letters, codes), len(letters) - 1)
    symbols = np.where(letters[place] == codes, place + 3, np.where(_is_letter(codes), 2, _GAP)).astype(np.int32)
    gap = symbols == _GAP
    return symbols[~(gap & np.concatenate([[True], gap[:-1]]))]


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in following[p]:
            following[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = following[p][symbol]
            if length[q] != length[p] + 1:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(symbol) == q:
                    following[p][symbol] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return following


def _table(following: list[dict[int, int]], n_symbols: int) -> np.ndarray:
    """The automaton as a table; where a phrase cannot go on, the next one starts with the symbol."""
    table = np.full((len(following), n_symbols), -1, np.int64)
    for state, out in enumerate(following):
        table[state, list(out.keys())] = list(out.values())
    start = table[0].copy()
    start[start < 0] = 0
    ends = table < 0
    table = np.where(ends, start, table) * n_symbols * 2 + ends
    table[:, _PAD] = np.arange(len(following)) * n_symbols * 2
    return table.reshape(-1).astype(np.int32)


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 120,
    characters_per_text: int = 250,
    full_samples: int = 64,
) -> Languages:
    """Learns from a bounded sample of ``labelled``; rows without text or language, or with ``und``, are left out.

    For each label, the sample has up to ``texts_per_language`` different texts, chosen by a hash
    of the text, and ``characters_per_text`` characters of each, from a place that the hash
    chooses. More than ``full_samples`` labels share the characters of that many, with fewer for
    each. The bounds keep the automata small enough to send to all tasks.
    """
    hashed = F.xxhash64(F.col(text))
    labelled = labelled.where(F.col(text).isNotNull() & (F.col(lang).cast("string") != UNKNOWN))
    sizes = labelled.groupBy(F.col(lang).cast("string").alias("lang")).agg(F.approx_count_distinct(hashed).alias("n")).collect()
    n_labels = len(sizes)
    if n_labels > full_samples:
        characters = full_samples * texts_per_language * characters_per_text // n_labels
        texts_per_language = max(1, full_samples * texts_per_language // n_labels)
        characters_per_text = max(1, min(characters_per_text, characters // texts_per_language))
    # Hashes are spread evenly, so those below a limit hold the smallest ones that are wanted, with
    # a wide margin, and few others: no task gets more of a language, however large the corpus.
    wanted = 4 * texts_per_language + 100
    limits = [(r.lang, -(1 << 63) + min((1 << 64) - 1, (wanted << 64) // max(r.n, 1))) for r in sizes]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, up_to long")
    offset = F.pmod(hashed, F.greatest(F.char_length(text) - characters_per_text, F.lit(1))) + 1
    excerpts = labelled.select(
        F.col(lang).cast("string").alias("lang"),
        hashed.alias("chosen_by"),
        F.substring(F.col(text), offset.cast("int"), F.lit(characters_per_text)).alias("excerpt"),
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chosen_by", "excerpt"))
    # One row for each label, as in the model that all tasks get, so the limits can be broadcast.
    near = excerpts.join(F.broadcast(limits), "lang").where(F.col("chosen_by") <= F.col("up_to")).drop("up_to")
    chosen = near.distinct().withColumn("place", place).where(F.col("place") <= texts_per_language)
    by_language = chosen.groupBy("lang").agg(F.sort_array(F.collect_list("excerpt")).alias("texts"))
    samples = sorted((r.lang, r.texts) for r in by_language.collect())

    joined = ["".join(f"{x}\n" for x in texts) for _, texts in samples]
    used, often = np.unique(np.frombuffer("".join(joined).lower().encode("utf-32-le"), np.uint32), return_counts=True)
    used = used[_is_letter(used)] if len(used) else used
    letters = used if len(used) else np.array([ord("a")], np.uint32)
    n_symbols = len(letters) + 3
    tables = [_table(_automaton(_symbols(x, letters).tolist()), n_symbols) for x in joined]
    return Languages([name for name, _ in samples], letters, tables, n_symbols)


def parse(texts: list[str | None], model: Languages) -> np.ndarray:
    """Phrases for each character, by text (rows) and language; infinite for texts without a letter."""
    symbols = [_symbols(x, model.letters) if x else np.zeros(0, np.int32) for x in texts]
    lengths = np.array([len(x) for x in symbols], np.int64)
    n_segments = -(-lengths // SEGMENT)
    grid = np.zeros((int(n_segments.sum()), SEGMENT), np.int32)
    text_of = np.repeat(np.arange(len(texts)), n_segments)
    first = np.cumsum(n_segments) - n_segments
    flat = grid.reshape(-1)
    for x, at in zip(symbols, (first * SEGMENT).tolist(), strict=True):
        flat[at : at + len(x)] = x
    longest_first = np.argsort(-(grid != _PAD).sum(axis=1), kind="stable")
    steps = np.ascontiguousarray(grid[longest_first].T)
    active = (steps != _PAD).sum(axis=1)
    rates = np.full((len(texts), len(model.names)), np.inf)
    some_letter = np.array([len(x) > 0 and bool((x > _GAP).any()) for x in symbols], bool)
    for k, table in enumerate(model.tables):
        state = np.zeros(len(grid), np.int32)
        phrases = np.ones(len(grid), np.int32)  # the last phrase of a segment
        for step, n in zip(steps, active.tolist(), strict=True):
            if not n:
                break
            moved = table[(state[:n] >> 1) + step[:n]]
            phrases[:n] += moved & 1
            state[:n] = moved & -2
        total = np.bincount(text_of[longest_first], phrases, len(texts))
        rates[some_letter, k] = total[some_letter] / lengths[some_letter]
    return rates


def with_language(docs: DataFrame, model: Languages, lang: str, score: str, text: str = "text") -> DataFrame:
    """``docs`` with the language of each text and a score between 0 and 1 in two new columns.

    The score is how much fewer phrases the language needs than the second best, as a share of
    the latter's; 1 if there is only one language. A text that is null or has no letter is
    ``und`` with score 0. Ties go to the first name in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for table in text_blocks(batches, text, BLOCK_BYTES):
            rates = parse(table.column(text).to_pylist(), model)
            known = np.isfinite(rates).any(axis=1) if rates.size else np.zeros(len(rates), bool)
            names = [model.names[k] if ok else UNKNOWN for k, ok in zip(rates.argmin(axis=1), known, strict=True)] if rates.size else [UNKNOWN] * len(rates)
            scores = np.zeros(len(rates))
            if len(model.names) == 1:
                scores[known] = 1.0
            elif len(model.names) > 1:
                best = np.partition(rates[known], 1, axis=1)
                scores[known] = 1 - best[:, 0] / best[:, 1]
            table = table.append_column(lang, pa.array(names, pa.string())).append_column(score, pa.array(scores, pa.float64()))
            yield from table.combine_chunks().to_batches()

    fields = [T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(named, T.StructType([*docs.schema.fields, *fields]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks a quarter of the documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", **sample) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row, learned from the rows that are not held out."""
    model = train(docs.where(~held_out(doc_id)), text, lang, **sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return with_language(rows, model, "lang_pred", "score").select(
        F.col("id").alias(doc_id), held_out("id").alias("held_out"), "lang_pred", "score"
    )


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang", **sample) -> DataFrame:
    """``docs`` without texts that have no letter and so no language; all columns stay.

    Without any label to learn from, all texts with a letter count as one language.
    """
    model = train(docs, text, lang, **sample)
    if not model.names:
        model = Languages(["any"], model.letters, [_table(_automaton([]), model.n_symbols)], model.n_symbols)
    predicted, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    return with_language(docs, model, predicted, score, text).where(F.col(predicted) != UNKNOWN).select(*docs.columns)
