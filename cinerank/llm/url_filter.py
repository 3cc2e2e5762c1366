"""Allow or block pages by their URL: host rules first, then a learned verdict.

Host names glue words together (``bestcasinogames.example``). A unigram Viterbi pass cuts
each distinct name into its likeliest words, with word counts from the pages themselves.
Multinomial naive Bayes then weighs the words of host and path. Its block examples are
the URLs that hold one of the given words, and those whose page's text is full of them; it
carries over to the words that go with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import written
from cinerank.operators.common import bounded_broadcast

LONGEST_WORD = 20
BROADCAST_WORDS = 200_000

BLOCK_WORDS = (
    *("bet", "bets", "betting", "casino", "casinos", "gamble", "gambling", "jackpot", "jackpots", "poker", "roulette"),
    *("adult", "escort", "escorts", "porn", "porno", "sex", "xxx"),
    *("cialis", "pill", "pills", "viagra"),
    *("ads", "spam", "torrent", "torrents", "track", "tracker", "trackers", "warez"),
)
#: A text is full of block words where it holds this many, and one in so many of its words is one.
TEXT_BLOCK_WORDS, TEXT_BLOCK_SHARE = 3, 50


class HostRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule] = HOST_RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest_first]
    return F.coalesce(*[F.when(f, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for f, r in zip(fits, longest_first, strict=True)])


def text_words(html: Column) -> Column:
    """The words of a page's visible text, in lower case."""
    visible = F.regexp_replace(html, r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    return F.regexp_extract_all(F.lower(visible), F.lit(r"\p{L}+"), F.lit(0))


def full_of_block_words(words: Column, block_words: Sequence[str]) -> Column:
    """Whether block words are frequent among ``words``; single mentions do not count."""
    found = F.size(F.filter(words, lambda w: w.isin(*block_words)))
    return F.coalesce((found >= TEXT_BLOCK_WORDS) & (found * TEXT_BLOCK_SHARE >= F.size(words)), F.lit(False))


def word_counts(html: Column, pages: DataFrame) -> DataFrame:
    """How often each word of up to ``LONGEST_WORD`` letters stands in the pages' text."""
    words = pages.select(F.explode(text_words(html)).alias("word"))
    return words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()


def best_split(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of a name. ``known`` has counts by (start, length); an unseen
    word is ten times less likely for each letter."""
    best, back = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            count = known.get((start, end - start), 0)
            chance = best[start] + (math.log(count / total) if count else -math.log(total) - (end - start) * math.log(10))
            if chance > best[end]:
                best[end], back[end] = chance, start
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for each distinct ``name``. Only counts of words that some name holds
    are looked up, so the word list may be of any size."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] + 1
    names = names.select("name").distinct()
    starts = F.sequence(F.lit(1), F.length("name"))
    spans = names.select("name", F.explode(starts).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size")
    )
    parts = spans.withColumn("word", F.expr("substring(name, start, size)"))
    found = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "size", "count")).alias("found"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [{} if f is None else {(s["start"] - 1, s["size"]): s["count"] for s in f} for f in frame["found"]]
            yield pd.DataFrame({"name": frame["name"], "words": [best_split(n, k, total) for n, k in zip(frame["name"], known, strict=True)]})

    return names.join(found, "name", "left").mapInPandas(run, "name string, words array<string>")


def url_words(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (host, path and others) with ``words``: those of the split host, then of the path.
    Digits count as one word ``0``."""
    hosts = urls.select("host").distinct()
    names = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"\p{L}+|\p{N}+"), F.lit(0))).alias("place", "name"))
    split = names.join(split_names(names.where(~F.col("name").rlike(r"\p{N}")), counts), "name", "left")
    words = F.coalesce("words", F.array(F.lit("0")))
    by_host = split.groupBy("host").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", words.alias("words")))), lambda x: x["words"])).alias("host_words"))
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+|\p{N}+"), F.lit(0))
    in_path = F.transform(in_path, lambda w: F.when(w.rlike(r"\p{N}"), "0").otherwise(w))
    none = F.array().cast("array<string>")
    return urls.join(by_host, "host", "left").select(*urls.columns, F.concat(F.coalesce("host_words", none), in_path).alias("words"))


def learned_verdicts(urls: DataFrame, counts: DataFrame, block_words: Sequence[str] = BLOCK_WORDS) -> DataFrame:
    """(host, path, learned) for each of the distinct ``urls`` (host, path, and ``full``: whether
    a page's text there is full of block words): ``block`` where its words speak more for
    the block examples than for the others, by naive Bayes with add-one smoothing."""
    marked = F.col("full") | F.arrays_overlap("words", F.array(*[F.lit(w) for w in block_words]))
    worded = written(url_words(urls, counts).withColumn("blocked", marked.cast("long")), "url-words")
    tokens = worded.select("host", "path", "blocked", F.explode("words").alias("word"))
    seen = tokens.groupBy("word").agg(F.sum("blocked").alias("bad"), F.sum(1 - F.col("blocked")).alias("good"))
    size = seen.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    rows = worded.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.count("*")).first()
    prior = math.log((rows[0] + 1) / (rows[1] - rows[0] + 1))
    lean = F.log((F.col("bad") + 1) / (size[1] + size[0])) - F.log((F.col("good") + 1) / (size[2] + size[0]))
    weights = seen.select("word", lean.alias("lean"))
    scored = tokens.join(bounded_broadcast(weights, BROADCAST_WORDS), "word").groupBy("host", "path").agg(F.sum("lean").alias("lean"))
    return scored.select("host", "path", F.when(F.col("lean") + prior > 0, "block").otherwise("allow").alias("learned"))


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    rules: Sequence[HostRule] = HOST_RULES,
    block_words: Sequence[str] = BLOCK_WORDS,
) -> DataFrame:
    """One row per input row: id, host, path, the rule that fits (or null) and the verdict.

    A rule's verdict counts before the learned one. A null URL or one without ``://`` has
    an empty host and path and is allowed, as is one without any word. Repeated rows are
    judged alike; other columns are not read, and an empty table gives an empty result.
    """
    url = F.col(url_column)
    parsed = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    counts = written(word_counts(F.col(html_column), pages), "word-counts")
    texts = pages.select(url_host(url).alias("host"), url_path(url).alias("path"), text_words(F.col(html_column)).alias("text"))
    full = F.max(full_of_block_words(F.col("text"), block_words)).alias("full")
    learned = learned_verdicts(texts.groupBy("host", "path").agg(full), counts, block_words)
    verdict = F.coalesce("fit.verdict", "learned", F.lit("allow"))
    return parsed.join(learned, ["host", "path"], "left").select(id_column, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
