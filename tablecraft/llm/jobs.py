"""The operators applied to the tables of a folder: ``job(spark, folder)`` returns a DataFrame.

Tables are Parquet files or folders named documents, benchmark and pages. Jobs that need the
byte-level BPE vocabulary find it in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import backoff, bpe, decontaminate, language, minhash, pii, simhash, url_filter
from tablecraft.llm.url_filter import Rule

SITE_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens, and digests of the ids and of the decoded text."""
    path = bpe.default_vocabulary()
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has e-mail addresses, IP addresses, payment cards and phone numbers."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, by trigrams with stupid backoff."""
    return backoff.score(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document, and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's url, by site rules and else by the words in it."""
    return url_filter.judge(read(spark, folder, "pages"), SITE_RULES)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from labelled documents of which a quarter is held out."""
    return language.identify(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    return decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words, and the one to keep of each."""
    return minhash.near_duplicates(read(spark, folder, "documents"), words=2, percent=80)
