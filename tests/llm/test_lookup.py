"""Blocks of copies are told apart, have the same key at every read, and ask only shards with their keys."""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa

from tablecraft.llm.lookup import keyed_blocks, looked_up


def test_blocks_of_copies_have_their_own_keys():
    def keys(ids):
        rows = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": ["one text"] * len(ids)})
        return [key for key, _ in keyed_blocks(rows.to_batches(), "text", 40)]

    without_ids, first, second = keys([None] * 50), keys(range(50)), keys(range(50, 100))
    assert len(set(without_ids)) == len(without_ids) == 10
    assert len({*first, *second}) == 20
    assert keys(range(50)) == first


def test_messages_follow_the_keys_and_not_the_number_of_shards(spark):
    def ask(texts, n_shards):
        shards = {crc32(word.encode()) % n_shards for text in texts.to_pylist() for word in text.split()}
        return [b"?" if shard in shards else None for shard in range(n_shards)]

    def finish(rows, answers):
        heard = sum(answer is not None for answer in answers)
        return pa.table({"n_shards": [len(answers)] * rows.num_rows, "heard": [heard] * rows.num_rows})

    docs = spark.createDataFrame([("a few words",), ("",), ("more of few words",)], "text string").repartition(3, "text").checkpoint()
    before, heard = spark.conf.get("spark.sql.shuffle.partitions"), {}
    try:
        for n_shards in (50, 100):
            spark.conf.set("spark.sql.shuffle.partitions", n_shards)
            rows = looked_up(docs, "text", ask, lambda asked: asked, finish, "n_shards long, heard long", 1).collect()
            assert [r.n_shards for r in rows] == [n_shards] * 3
            heard[n_shards] = sorted(r.heard for r in rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert heard[50][0] == heard[100][0] == 0
    assert sum(heard[50]) <= 7 and sum(heard[100]) <= 7
