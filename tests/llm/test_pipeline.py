"""Every stage's decisions take effect. All documents are made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tablecraft.llm.bpe import default_vocabulary, vocabulary


def test_stages(spark):
    item = "seven small boats went out to sea before the storm came over the hill"
    filler = [f"word{k} of the long story number{k} about place{k}" for k in range(400)]
    story = lambda n: " ".join(filler[40 * n : 40 * n + 40])
    rows = [(0, story(0)), (1, story(0)), (2, story(0).upper()), (3, "12 34 !"), (4, None), (5, f"{story(2)} {item} {story(3)}")]
    rows += [(6, f"{story(4)} write to ann@mail.example.com now"), (7, story(5))]
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/made-up-corpus"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, fp int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found) == [0, 6, 7]
    for doc_id, text in ((0, story(0)), (6, f"{story(4)} write to <EMAIL> now"), (7, story(5))):
        assert found[doc_id].text == text
        ids = np.frombuffer(found[doc_id].ids, "<u4")
        assert vocabulary(default_vocabulary()).decode(ids, np.array([0, len(ids)])) == [text]


def test_empty_corpus(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/empty-corpus"
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
