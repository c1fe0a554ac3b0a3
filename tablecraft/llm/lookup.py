"""Joins the words of a corpus with a table about words, without a row for each occurrence.

A corpus has hundreds of words for each document. To look something up for all of them, each
task works on blocks of documents: it sends each distinct key of a block, packed with the
others of the same shard, to the shard that owns it. The shard sees the keys of the whole
corpus, answers each once, and the answers return to their block, where they are joined to
every position. Frequent keys arrive once a block, so no shard has a hot key. Only shards that
own a key of the block are asked, so a block never sends more messages than it has keys, however
many shards a large corpus needs.

Blocks are cut twice, for the questions and for the documents, and told apart by a digest of
their rows and a count of equal ones. That needs documents that read the same each time, such
as a stored table; if they do not, the job fails rather than mix up answers.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tablecraft.llm.spans import text_blocks

_MESSAGE = "block binary, shard int, n_asked int, body binary"
_DOCUMENTS = -1


def dump(value: Any) -> bytes:
    """Any value as compressed bytes; of arrays, bytes of equal significance come together."""
    if isinstance(value, np.ndarray):
        value = (value.dtype.str, value.view(np.uint8).reshape(-1, value.itemsize).T.tobytes())
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(value, 5))


def load(body: bytes) -> Any:
    value = pickle.loads(zstandard.ZstdDecompressor().decompress(body))
    if isinstance(value, tuple) and len(value) == 2 and isinstance(value[1], bytes):
        kind = np.dtype(value[0])
        planes = np.frombuffer(value[1], np.uint8).reshape(kind.itemsize, -1)
        return np.ascontiguousarray(planes.T).view(kind).reshape(-1)
    return value


def _messages(block: bytes, bodies: dict[int, bytes | None]) -> pa.RecordBatch:
    """The messages of a block by shard; each tells how many there are."""
    n = len(bodies)
    columns = [pa.array([block] * n, pa.binary()), pa.array(list(bodies), pa.int32()), pa.array([n] * n, pa.int32())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(list(bodies.values()), pa.binary())], ["block", "shard", "n_asked", "body"])


def _digest(rows: pa.Table, text: str) -> bytes:
    digest = xxhash.xxh3_128(repr(rows.drop_columns([text]).to_pydict()).encode())
    for value in rows.column(text).to_pylist():
        encoded = (value or "").encode()
        digest.update(len(encoded).to_bytes(8, "little"))
        digest.update(encoded)
    return digest.digest()


def keyed_blocks(batches: Iterable[pa.RecordBatch], text: str, block_bytes: int) -> Iterator[tuple[bytes, pa.Table]]:
    """The blocks of a task, each with a key that is the same at the next read.

    Blocks of copies of one text have different keys, so that they are not all finished in one place.
    """
    seen: Counter[bytes] = Counter()
    for table in text_blocks(batches, text, block_bytes):
        digest = _digest(table, text)
        seen[digest] += 1
        yield digest + seen[digest].to_bytes(8, "little"), table


def looked_up(
    docs: DataFrame,
    text: str,
    ask: Callable[[pa.ChunkedArray, int], list[bytes | None]],
    answer: Callable[[list[bytes]], list[bytes]],
    finish: Callable[[pa.Table, list[bytes | None]], pa.Table],
    schema: str,
    block_bytes: int,
    shards_per_partition: int = 1,
) -> DataFrame:
    """What ``finish`` makes of each block of ``docs`` and the answers to its questions.

    ``ask(texts, n_shards)`` returns one question for each shard, or None for a shard that need not be
    asked. ``answer`` gets the questions of all blocks to one shard and returns as many answers.
    ``finish`` gets the rows of a block and the answers in the order of the shards, with None from
    those not asked. A shard is held in memory as a whole, so the number of
    shards follows the number of shuffle partitions, which is set for the size of the data.
    """
    n_shards = shards_per_partition * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def questions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in keyed_blocks(batches, text, block_bytes):
            asked = {shard: body for shard, body in enumerate(ask(table.column(text), n_shards)) if body is not None}
            # A block without questions still reports, so that one gone missing is noticed.
            yield _messages(block, asked or {int.from_bytes(block[:4], "little") % n_shards: None})

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in keyed_blocks(batches, text, block_bytes):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.combine_chunks())
            yield _messages(block, {_DOCUMENTS: sink.getvalue().to_pybytes()})

    def answered(asked: pa.Table) -> pa.Table:
        questions = asked.column("body").to_pylist()
        answers = iter(answer([body for body in questions if body is not None]) if any(body is not None for body in questions) else [])
        bodies = [None if body is None else next(answers) for body in questions]
        return asked.drop_columns(["body"]).append_column("body", pa.array(bodies, pa.binary()))

    def finished(messages: pa.Table) -> pa.Table:
        shards, bodies = messages.column("shard").to_pylist(), messages.column("body").to_pylist()
        answers = dict(zip(shards, bodies, strict=True))
        answers.pop(_DOCUMENTS, None)
        expected = {n for n, shard in zip(messages.column("n_asked").to_pylist(), shards, strict=True) if shard != _DOCUMENTS}
        copies = [body for shard, body in zip(shards, bodies, strict=True) if shard == _DOCUMENTS]
        if expected != {len(answers)} or len(copies) * (len(answers) + 1) != len(shards):
            raise RuntimeError("the documents changed between two reads; store them as a table first")
        ordered = [answers.get(shard) for shard in range(n_shards)]
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(finish(pa.ipc.open_stream(body).read_all(), ordered) for body in copies)

    answers = docs.mapInArrow(questions, _MESSAGE).groupBy("shard").applyInArrow(answered, _MESSAGE)
    return docs.mapInArrow(documents, _MESSAGE).unionByName(answers).groupBy("block").applyInArrow(finished, schema)
