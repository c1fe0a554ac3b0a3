"""URL filter: rules for known sites, and naive Bayes over words for the rest.

Host names run words together. Each name is cut into words by the most probable split under
the word counts of the pages' own text. Multinomial naive Bayes then scores the words of host
and path; it learns from the pages that a rule decides.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root

LONGEST_WORD = 20


@dataclass(frozen=True)
class Rule:
    """Decides urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ruling(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        applies = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(applies, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """(word, n): how often each word of up to 20 letters a-z stands in the text of the pages."""
    text = F.lower(F.regexp_replace(F.col(html), r"<[^>]*>|&[a-z]+;", " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The words whose counts make ``name`` most probable; an unknown word is ten times rarer with each letter."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end], 0)
            cost = -math.log(n / total) if n else math.log(max(total, 2)) + math.log(10) * (end - start - 1) + 1
            options.append((best[start] + cost, start))
        least = min(options)
        best.append(least[0])
        cut.append(least[1])
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for each of the distinct ``names``, letters a-z.

    Each name meets only the counts of its own substrings, so the word table may have any size.
    """
    total = int(counts.agg(F.sum("n")).first()[0] or 0)
    starts = F.sequence(F.lit(1), F.char_length("name"))
    pieces = names.select("name", F.explode(starts).alias("start")).select("name", F.explode(
        F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.char_length("name") - F.col("start") + 1)),
                    lambda n: F.substring(F.col("name"), F.col("start"), n))
    ).alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, known in batches:
            yield pd.Series([best_split(x, dict(k) if k is not None else {}, total) for x, k in zip(names, known, strict=True)])

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def judge(
    pages: DataFrame,
    rules: Sequence[Rule],
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for each row.

    The longest rule that fits decides. Else the verdict is ``block`` if the log odds in
    ``block_score`` are over 0. A url that is null or has no ``://`` is judged by how often pages
    are blocked at all. Pages without a rule's verdict teach nothing, so without rules all pass.
    """
    checkpoint_root(pages.sparkSession)
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    sites = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    names = sites.select("host").distinct().select("host", F.explode(F.split("host", "[^a-z]+")).alias("name")).where("name <> ''")
    words = segmented(names.select("name").distinct(), word_counts(pages, html).checkpoint())
    of_hosts = names.join(words, "name").select("host", F.explode("words").alias("word"))
    of_hosts = of_hosts.groupBy("host").agg(F.sort_array(F.collect_list("word")).alias("words"))
    in_path = F.transform(
        F.filter(F.split(F.lower(F.regexp_replace("path", "[0-9]+", "0")), r"[^\p{L}0]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit("/"), w),
    )
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path)
    sites = sites.join(of_hosts, "host", "left").select(
        "host", "path", "n", tokens.alias("tokens"), ruling(F.col("host"), F.col("path"), rules).alias("ruling")
    ).checkpoint()

    blocked = F.when(F.col("ruling.verdict") == "block", F.col("n")).otherwise(0)
    allowed = F.when(F.col("ruling.verdict") == "allow", F.col("n")).otherwise(0)
    decided = sites.where("ruling is not null")
    counts = decided.select(blocked.alias("blocked"), allowed.alias("allowed"), F.explode("tokens").alias("token"))
    counts = counts.groupBy("token").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).checkpoint()
    pages_of = decided.agg(F.sum(blocked), F.sum(allowed)).first()
    tokens_of = counts.agg(F.sum("blocked"), F.sum("allowed"), F.count(F.lit(1))).first()
    prior = math.log(((pages_of[0] or 0) + 1) / ((pages_of[1] or 0) + 1))
    n_block, n_allow = ((tokens_of[k] or 0) + tokens_of[2] + 1 for k in (0, 1))
    odds = F.log((F.coalesce("blocked", F.lit(0)) + 1) / n_block) - F.log((F.coalesce("allowed", F.lit(0)) + 1) / n_allow)

    scored = (
        sites.select("host", "path", F.explode("tokens").alias("token"))
        .join(counts, "token", "left")
        .groupBy("host", "path")
        .agg(F.sum(odds).alias("odds"))
    )
    verdicts = sites.select("host", "path", "ruling").join(scored, ["host", "path"], "left")
    score = F.round(F.lit(prior) + F.coalesce("odds", F.lit(0.0)), 9)
    by_words = F.when(score > 0, "block").otherwise("allow") if rules else F.lit("allow")
    return rows.join(verdicts, ["host", "path"]).select(
        F.col("id").alias(page_id),
        "host",
        "path",
        F.col("ruling.rule").alias("rule"),
        F.coalesce(F.col("ruling.verdict"), by_words).alias("verdict"),
        score.alias("block_score"),
    )
