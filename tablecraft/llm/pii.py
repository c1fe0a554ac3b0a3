"""Personal data in texts: patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in the usual
spelling. A bidirectional LSTM with CRF transitions learns from these spans, and from the same
data in other spellings, to find more, such as ``ann [at] mail [dot] com``. It reads overlapping
windows; where two of them see a character its scores are averaged, and one decoding of the whole
stretch settles the spans.

What the tagger finds must pass a check of its kind. No text can pass without a digit, an at sign
or an ``at`` that stands for one, so stretches of text that have none of these are not read.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.llm import spellings
from tablecraft.llm.spans import free_name, text_blocks
from tablecraft.llm.tagger import Tagger, best_tags

KINDS = ("email", "ip", "card", "phone")
BLOCK_BYTES = 8 << 20
WINDOW, STRIDE = 96, 72
#: Signs that the tagger tells apart, next to letters; brackets of all shapes count as round ones.
_SIGNS = "@.-_+%() :/,#\n"
#: At signs and dots as people spell them to hide an address from machines.
_AT = r"(?: ?@ ?| ?[\[({<] ?(?:at|@) ?[\])}>] ?)"
_DOT = r"(?: ?\. ?| ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_SPELLED_DOT = re.compile(_DOT, re.IGNORECASE)
_SPELLED_EMAIL = re.compile(rf"[^\s@]+(?:{_AT}[\w-]+(?:{_DOT}[\w-]+)+| at [\w-]+(?: dot [\w-]+)+)", re.IGNORECASE)
_SPELLED_IP = re.compile(rf"[0-9]+(?:{_DOT}[0-9]+){{3}}", re.IGNORECASE)
_WORD_START, _WORD_END = re.compile(r"\S{1,40}\Z"), re.compile(r"\S{0,40}")
_MARK = re.compile(r"[0-9@]|[\[({<] ?at ?[\])}>]| at (?=[\w-]+ dot )", re.IGNORECASE)
_NAME_BEFORE = re.compile(r"[^\s@]+(?: ?[\[({<]?| )\Z")
_DATE = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}([-./ ])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])")
_GROUPED = re.compile(r"\+?\(?[0-9](?:[ ()./_-]{0,3}[0-9])+")

Span = tuple[str, int, int]

_EMAIL_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_START = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts twice."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(_digits(text)) <= 19 and _luhn(_digits(text))


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) by kind and start. Of each kind, matches are the leftmost ones that do not
    overlap; one that fails its check (address range, checksum, number of digits) is dropped.
    """
    spans: list[Span] = []
    at = done = 0
    while (at := text.find("@", at)) >= 0:
        # Found from the at sign on, so that long words without one cost nothing.
        first = at
        while first > done and (before := _EMAIL_START.search(text, max(done, first - 64), first)):
            first = before.start()
        if first < at and (end := _EMAIL_END.match(text, at)):
            spans.append(("email", first, end.end()))
            done = at = end.end()
        else:
            at += 1
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return spans


def _symbol_table() -> np.ndarray:
    table = np.full(128, 1, np.uint8)  # other signs; 2 are digits, 3 letters outside ASCII
    table[ord("0") : ord("9") + 1] = 2
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(26) + 4
    table[[ord(c) for c in _SIGNS]] = np.arange(len(_SIGNS)) + 30
    table[[ord(c) for c in "[{<"]], table[[ord(c) for c in "]}>"]] = table[ord("(")], table[ord(")")]
    return table


_SYMBOLS = _symbol_table()


def _symbols(text: str) -> np.ndarray:
    """A symbol for each character: 0 is kept for padding."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _SYMBOLS[np.minimum(codes, 127)], np.uint8(3))


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, 2k + 1 for the first and 2k + 2 for further characters of kind k."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def _excerpts(docs: DataFrame, text: str, max_texts: int) -> list[str]:
    """Up to ``max_texts`` different excerpts, each around the first digit or at sign of a text."""
    first = F.greatest(F.regexp_instr(F.col(text), F.lit("[0-9@]")) - 200, F.lit(1))
    near = docs.where(F.col(text) != "").select(F.substring(F.col(text), first, F.lit(400)).alias("near"))
    chosen = near.select(F.xxhash64("near").alias("chosen_by"), "near")
    # Excerpts with data to learn from come first.
    order = [F.when(F.col("near").rlike("[0-9@]"), 0).otherwise(1), "chosen_by", "near"]
    return [r.near for r in chosen.distinct().orderBy(*order).limit(max_texts).collect()]


def examples(texts: list[str], n_windows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of windows with data in them, or with text that only looks like data.

    The data is what patterns find in ``texts``, or invented, and mostly in another spelling.
    """
    rng = random.Random(seed)
    found = [(x, span) for x in texts for span in pattern_spans(x)]
    symbols, tags = np.zeros((n_windows, WINDOW), np.int64), np.zeros((n_windows, WINDOW), np.int64)
    for row in range(n_windows):
        if found and rng.random() < 0.3:
            context, (kind, start, end) = rng.choice(found)
            before, data, after = context[:start], context[start:end], context[end:]
        else:
            context, kind = rng.choice(texts), rng.choice([*KINDS, "", ""])
            cut = rng.choice([m.end() for m in re.finditer(r"\s", context)] or [0])
            data = spellings.invented(rng, kind) if kind else spellings.look_alike(rng)
            before, after = context[:cut], rng.choice([" ", " ", ". ", ", ", "\n"]) + context[cut:]
        # Other numbers near by may be data that the patterns missed, so they don't teach what is none.
        before, after = re.sub("[0-9@+]", "", before), re.sub("[0-9@+]", "", after)
        if kind and rng.random() < 0.7:
            data = spellings.respelled(rng, kind, data)
        lead = rng.randrange(WINDOW)
        before = before[-lead:] if lead else ""
        line = (before + data + after)[:WINDOW]
        own = [(kind, len(before), min(len(line), len(before) + len(data)))] if kind else []
        symbols[row, : len(line)] = _symbols(line)
        tags[row, : len(line)] = _tags(len(line), own)
    return symbols, tags


def train(docs: DataFrame, text: str = "text", max_texts: int = 1000, n_windows: int = 8000, steps: int = 700) -> Tagger:
    """Learns from the pattern spans of a bounded sample of texts.

    The sample has up to ``max_texts`` different excerpts, chosen by a hash, so copies take one place.
    It is turned into ``n_windows`` windows of labelled characters.
    """
    tagger = Tagger.new(30 + len(_SIGNS), 2 * len(KINDS) + 1)
    tagger.fit(*examples(_excerpts(docs, text, max_texts) or ["and so on "], n_windows), steps, rows=32, rate=0.03)
    return tagger


def _checked(kind: str, text: str, start: int, end: int) -> Span | None:
    """The data of a kind in a tagged part of the text, or None if it can't be what the tagger says."""
    # The tagger may cut a word at either end, so whole words are searched.
    before = (_NAME_BEFORE if kind == "email" else _WORD_START).search(text, max(0, start - WINDOW), start)
    pattern = {"email": _SPELLED_EMAIL, "ip": _SPELLED_IP}.get(kind, _GROUPED)
    found = pattern.search(text, before.start() if before else start, _WORD_END.match(text, end).end())
    if found is None:
        return None
    data = found[0]
    if kind == "ip":
        good = _is_ip(_SPELLED_DOT.sub(".", data))
    elif kind == "card" or kind == "phone" and len(_digits(data)) > 15:  # too long for a phone number
        kind, good = "card", _is_card(data)
    else:
        good = kind == "email" or 10 <= len(_digits(data)) <= 15 and not data.isdigit() and _DATE.search(data) is None
    return (kind, found.start(), found.end()) if good else None


def _decoded(text: str, scores: np.ndarray, tagger: Tagger) -> Iterator[Span]:
    """The spans of the best tags of a stretch of text."""
    tags = best_tags(scores, tagger.transitions)
    inside = np.concatenate([[0], (tags + 1) // 2, [0]])
    first = np.concatenate([[False], tags % 2 == 1, [True]])
    edges = np.flatnonzero((inside[1:] != inside[:-1]) | first[1:])
    done = 0
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if inside[a + 1]:
            span = _checked(KINDS[inside[a + 1] - 1], text, a, b)
            if span and span[1] >= done:  # two parts of a word may lead to the same data
                yield span
                done = span[2]


def _stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that can hold data, with a stride of text around them."""
    parts: list[tuple[int, int]] = []
    for mark in _MARK.finditer(text):
        start = max(0, mark.start() // STRIDE - 1) * STRIDE
        end = min(len(text), (mark.start() // STRIDE + 2) * STRIDE)
        if parts and start <= parts[-1][1]:
            parts[-1] = (parts[-1][0], end)
        else:
            parts.append((start, end))
    return parts


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text; those that fail the checks of their kind are left out."""
    found: list[list[Span]] = [[] for _ in texts]
    parts = [(number, start, text[start:end]) for number, text in enumerate(texts) for start, end in _stretches(text)]
    if not parts:
        return found
    first = np.cumsum([0, *(-(-len(part) // STRIDE) for _, _, part in parts)])
    windows = np.zeros((first[-1], WINDOW), np.uint8)
    for (_, _, part), a, b in zip(parts, first[:-1], first[1:], strict=True):
        padded = np.zeros((b - a) * STRIDE + WINDOW, np.uint8)
        padded[: len(part)] = _symbols(part)
        windows[a:b] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[: (b - a) * STRIDE : STRIDE]
    scores = np.concatenate([tagger.emissions(windows[k : k + 1024]).astype(np.float32) for k in range(0, len(windows), 1024)])
    later = np.setdiff1d(np.arange(len(windows)), first)  # windows that begin inside the one before
    shared = WINDOW - STRIDE
    scores[later, :shared] = (scores[later, :shared] + scores[later - 1, STRIDE:]) / 2
    for (number, start, part), a, b in zip(parts, first[:-1], first[1:], strict=True):
        own = scores[a:b, :STRIDE].reshape(-1, scores.shape[2])[: len(part)]
        found[number] += [(kind, start + x, start + y) for kind, x, y in _decoded(part, own, tagger)]
    return found


def all_spans(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and these with the tagged ones that overlap none of them."""
    results = []
    for text, tagged in zip(texts, tagged_spans([x or "" for x in texts], tagger), strict=True):
        base = pattern_spans(text or "")
        more = [s for s in tagged if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        results.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **sample) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row.

    ``spans`` lists all spans as kind:start:end in characters, end exclusive, joined by commas.
    The counts and the digest, which has the same form, are those of the patterns' spans alone,
    so that they compare between versions of the tagger. Empty and null texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text, **sample))
    frame = docs.select(doc_id, text)
    names = [f"n_{kind}" for kind in KINDS]

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, text, BLOCK_BYTES):
            spans = all_spans(table.column(text).to_pylist(), shared.value)
            base, written = [own for own, _ in spans], [_written(every) for _, every in spans]
            columns = {doc_id: table.column(doc_id)}
            for name, kind in zip(names, KINDS, strict=True):
                columns[name] = pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(_written(own).encode()).hexdigest() for own in base], pa.string())
            yield from pa.table(columns | {"spans": pa.array(written, pa.string())}).combine_chunks().to_batches()

    fields = [frame.schema[doc_id], *(T.StructField(name, T.LongType()) for name in names)]
    fields += [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    return frame.mapInArrow(searched, T.StructType(fields))


def _redacted(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by its kind, as in <EMAIL>."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        elif end > at:  # overlaps the last one, whose mark stands for both
            pass
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text: str = "text", n_chars: str = "n_chars", **sample) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; the length in ``n_chars``, if there is
    such a column, follows. All rows and columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text, **sample))
    changed = free_name(docs, "changed")

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, text, BLOCK_BYTES):
            texts = table.column(text).to_pylist()
            new = [_redacted(old, spans) if spans else None for old, (_, spans) in zip(texts, all_spans(texts, shared.value), strict=True)]
            yield from table.append_column(changed, pa.array(new, pa.string())).combine_chunks().to_batches()

    frame = docs.mapInArrow(cleaned, T.StructType([*docs.schema.fields, T.StructField(changed, T.StringType())]))
    columns = {text: F.coalesce(changed, text)}
    if n_chars in docs.columns:
        kind = docs.schema[n_chars].dataType
        columns[n_chars] = F.when(F.col(changed).isNotNull(), F.char_length(changed).cast(kind)).otherwise(F.col(n_chars))
    return frame.select(*(columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns))
