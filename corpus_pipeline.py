"""From raw documents to training tokens in five stages.

Documents without a language go, one document of each group of near-duplicates stays,
documents with passages of the benchmark go, personal data is masked, and the rest is encoded
and decoded again.
Each stage is a function of (spark, docs, folder of tables) whose result is stored before the
next one reads it, so a lost executor costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm import bpe, decontaminate, language, pii, simhash
from tablecraft.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, which have no language."""
    return language.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group whose SimHashes are linked at two bits or fewer."""
    return simhash.one_of_each(docs, shingle_words=3, distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or all of a shorter one."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind, as in <EMAIL>."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, text): the token ids of each document and the text that they decode to.

    The ids are stored before they are decoded, so no task needs memory for both at once.
    """
    path = bpe.default_vocabulary()
    stored = scratch_path(spark, "ids")
    bpe.encode(docs, path).write.parquet(stored)
    return bpe.decode(spark.read.parquet(stored), path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
