"""Verdicts on page addresses: fixed rules first, then the words in host and path."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.llm.columns import ascii_lower
from rigledger.sources.storage import stored

# (verdict, host and path): a rule covers the host, its subdomains and all paths that begin with its own.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

# Words that mark a host as unwanted when the model is fitted.
UNWANTED = ["ads", "adult", "bet", "bets", "casino", "cheap", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx"]

# Common words of host names, so that joined names split well before any is seen apart.
COMMON = ["blog", "book", "city", "data", "free", "game", "home", "life", "mail", "music", "news", "online", "photo", "shop", "sport", "store", "travel", "video", "web", "world"]

LONGEST_WORD = 24


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely split of a name into words (Viterbi over word frequencies).

    A word that was never seen costs ten times as much for each of its letters.  Within a name
    words have at most ``LONGEST_WORD`` letters; the whole name may be one word of any length.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        starts = range(max(0, end - LONGEST_WORD), end)
        for start in {0, *starts} if end == len(name) else starts:
            n = counts.get(name[start:end], 0)
            chance = math.log(n / total) if n else -math.log(total) - (end - start) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _names(host: Column, path: Column) -> Column:
    """What stands between separators, with numbers as one sign; the last part of a host says little."""
    both = F.concat(F.regexp_extract(host, r"(?s)^(.*)\.", 1), F.lit("/"), F.lower(path))
    parts = F.array_remove(F.split(both, r"[^0-9a-z\x80-\x{10FFFF}]+"), "")
    return F.transform(parts, lambda part: F.when(part.rlike(r"^\p{Nd}+$"), "#").otherwise(part))


def _segmented(total: int):
    """Column function: a name split by the counts of the words that it holds."""

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([segment(n, {k["word"]: k["count"] for k in held}, total) for n, held in zip(names, known, strict=True)])

    return split


def _split_names(names: DataFrame, seen: DataFrame, listed: list[str]) -> DataFrame:
    """(name, words) of distinct names, split by the counts of all words in ``seen`` (word, count).

    Listed words count as often as the most frequent one, so that joined names are split at them.
    """
    most = seen.agg(F.coalesce(F.max("count"), F.lit(1)).alias("most"))
    added = names.sparkSession.createDataFrame([(w,) for w in sorted(set(listed))], "word string").crossJoin(F.broadcast(most))
    counts = stored(seen.union(added).groupBy("word").agg(F.max("count").alias("count")))
    total = counts.agg(F.sum("count")).first()[0]
    starts = F.sequence(F.lit(1), F.length("name"))
    cut = F.flatten(
        F.transform(
            starts,
            lambda at: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - at + 1)),
                lambda size: F.substring(F.col("name"), at, size),
            ),
        )
    )
    held = (
        names.select("name", F.explode(F.array_distinct(F.array_append(cut, F.col("name")))).alias("word"))
        .join(counts, "word")
        .groupBy("name")
        .agg(F.collect_list(F.struct("word", "count")).alias("known"))
    )
    known = F.coalesce("known", F.array().cast("array<struct<word:string,count:bigint>>"))
    return names.join(held, "name", "left").select("name", _segmented(total)("name", known).alias("words"))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]] | None = None, unwanted: list[str] | None = None, labels: DataFrame | None = None
) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides.  Other addresses are judged by their words: joined
    host and path names are split by word frequencies, counted over all pages, and a
    multinomial naive Bayes model gives the log-odds ``score`` of ``block``.  It is fitted on the
    pages that ``labels`` (``page_id``, ``unwanted`` as 1 or 0) covers; a page that has both labels counts as unwanted.
    Without labels it is fitted on all pages, those whose host has a word of the list ``unwanted`` being the
    examples of ``block``.  All words count, however rare: their statistics stay in tables, and each
    distinct name is split and weighed once.  An empty table gives no rows.

    A null address has an empty host and path, and is allowed like any without words.  Repeated
    rows and null ids stay; other columns are ignored.
    """
    unwanted = unwanted or UNWANTED
    marks = F.array(*map(F.lit, unwanted))
    host, path = address_parts(F.col("url"))
    parts = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path")))
    separate = F.explode(F.split(F.lower(F.concat_ws("/", "host", "path")), r"[^a-z\x80-\x{10FFFF}]+")).alias("word")
    seen = parts.select(separate).where("word <> ''").groupBy("word").count()
    places = parts.select("row", F.explode(_names(F.col("host"), F.col("path"))).alias("name"))
    names = stored(_split_names(stored(places.select("name").distinct()), seen, [*unwanted, *COMMON, "#"]))

    if labels is None:
        marked = names.where(F.arrays_overlap("words", marks)).select("name")
        in_host = parts.where(F.arrays_overlap(F.split("host", r"[^a-z]+"), marks)).select("row")
        bad = places.join(marked, "name").select("row").union(in_host).distinct().withColumn("bad", F.lit(1))
        examples = parts.join(bad, "row", "left").select("row", F.coalesce("bad", F.lit(0)).alias("bad"))
    else:
        known = labels.where("unwanted IN (0, 1)").groupBy("page_id").agg(F.max("unwanted").cast("int").alias("bad"))
        examples = parts.join(known, "page_id").select("row", "bad")
    examples = stored(examples)
    n_bad, n_examples = examples.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    prior = math.log((n_bad + 1) / (n_examples - n_bad + 1))

    name_counts = places.join(examples, "row").groupBy("name").agg(F.sum("bad").alias("block"), F.count("*").alias("n"))
    by_word = stored(
        name_counts.join(names, "name")
        .select(F.explode("words").alias("word"), "block", (F.col("n") - F.col("block")).alias("allow"))
        .groupBy("word")
        .agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    )
    sums = by_word.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("block", "allow"))).first()
    block, allow = (F.log((F.col(c) + 1) / F.lit(float(sums[c] + sums["words"] + 1))) for c in ("block", "allow"))
    # Decimal sums do not depend on the order of the rows.
    weights = by_word.select("word", (block - allow).cast("decimal(20,12)").alias("weight"))
    name_weights = stored(
        names.select("name", F.explode("words").alias("word")).join(weights, "word").groupBy("name").agg(F.sum("weight").alias("weight"))
    )
    scores = places.join(name_weights, "name").groupBy("row").agg(F.sum("weight").cast("double").alias("sum"))
    score = F.lit(prior) + F.coalesce("sum", F.lit(0.0))
    ruled = parts.join(scores, "row", "left").select(
        "*", matching_rule(F.col("host"), F.col("path"), rules or RULES).alias("ruled"), score.alias("score")
    )
    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", judged).alias("verdict"), "score")
