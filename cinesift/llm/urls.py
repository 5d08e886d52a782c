"""Decide by its address whether to keep a page: by rules where one fits, else by the words in it.

Names such as `bestcasinobets` are first split into words: of all splits the one with the highest
product of word frequencies is taken (Viterbi over a unigram model). Word frequencies come from the text
of the pages. They stay in a table, which is joined to the parts of the names, so a task holds only the
words inside the name that it splits.

A multinomial naive Bayes model then scores the words of host and path. It learns from labelled hosts. If
none are given, hosts in the table that name an unwanted trade (`UNWANTED`) are examples of what to block, and
the others of what to allow. So words that keep such company count against an address too, also where it
names a trade that is not listed. A word that only one unlisted host has then decides nothing, as that host is
no proof of its own worth. Each host counts once for a word, however many pages it has. Word rates are
smoothed towards their overall rate, so a word seen equally often in both classes decides nothing.

An address that is null or has no `://` has an empty host and path, fits no rule and is allowed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.config import shared_dir

# Trades that mark a host as unwanted.
UNWANTED = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling", "jackpot",
    "lottery", "malware", "nude", "phishing", "pill", "pills", "poker", "porn", "porno", "roulette", "sex", "slots", "spam",
    "tracker", "tracking", "viagra", "warez", "xxx",
)
LONGEST_WORD = 24  # of words inside a longer name; a whole name can be a word of any length
_PRIOR_WEIGHT = 20.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    prefix: str  # host, then path, as in example.com/news/


def host_and_path(url: str) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def matching_rule(rules: Iterable[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule (a struct with `prefix` and `verdict`) whose host is the page's or a parent of it
    and whose path starts the page's; null if none fits."""
    found = [F.lit(None).cast("struct<size:int,prefix:string,verdict:string>")] * 2
    for rule in rules:
        name, slash, rest = rule.prefix.partition("/")
        fits = ((F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))) & F.startswith(F.col(path), F.lit(slash + rest))
        hit = F.struct(F.lit(len(rule.prefix)).alias("size"), F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))
        found.append(F.when(fits, hit))
    return F.greatest(*found)


def names_in(addresses: DataFrame) -> DataFrame:
    """Each run of letters (`name`) in the hosts, without their last label, and paths of `addresses`."""
    letters = F.lit(r"\p{L}+")
    host = F.regexp_extract_all(F.regexp_replace("host", r"(^|\.)[^.]*\z", ""), letters, F.lit(0))
    path = F.regexp_extract_all(F.lower("path"), letters, F.lit(0))
    both = F.concat(
        F.transform(host, lambda n: F.struct(F.lit(True).alias("in_host"), n.alias("name"))),
        F.transform(path, lambda n: F.struct(F.lit(False).alias("in_host"), n.alias("name"))),
    )
    return addresses.select("host", "path", F.inline(both))


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """How often each `word` is in the text of all pages (`n`). Unwanted trades count as frequent words."""
    text = F.regexp_replace(F.lower(F.col(html_col)), "<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word") > 1).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    common = (counts.agg(F.max("n")).first()[0] or 1) // 10 + 1
    listed = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, UNWANTED))).alias("word"), F.lit(common).alias("n"))
    return counts.unionByName(listed).groupBy("word").agg(F.max("n").alias("n"))


def best_split(name: str, known: Iterable[tuple[int, int, float]], unknown: float) -> list[str]:
    """The cheapest way to cut `name` into words. `known` holds start, end and cost of known words in it; any
    other run of letters costs `unknown`, and more with every letter."""
    ending = defaultdict(list)
    for start, end, cost in known:
        ending[end].append((start, cost))
    best, run = [(0.0, 0)], (float("inf"), 0)  # cost up to here, and where the last word starts
    for end in range(1, len(name) + 1):
        run = min((best[-1][0] + unknown, end - 1), (run[0] + log(10), run[1]))
        best.append(min([run, *((best[start][0] + cost, start) for start, cost in ending[end])]))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Every different `name` with its `words`."""
    names = names.select("name").distinct().checkpoint()
    total = float((counts.agg(F.sum("n")).first()[0] or 0) + 1)
    size = F.length("name")
    starts = names.where(size > 1).select("name", F.explode(F.sequence(F.lit(0), size - 2)).alias("start"))
    ends = F.sequence(F.col("start") + 2, F.least(F.col("start") + LONGEST_WORD, size))
    ends = F.when((F.col("start") == 0) & (size > LONGEST_WORD), F.array_append(ends, size)).otherwise(ends)
    parts = starts.select("name", "start", F.explode(ends).alias("end"))
    parts = parts.withColumn("word", F.expr("substring(name, start + 1, end - start)")).join(counts, "word")
    cost = (F.lit(log(total)) - F.log("n")).alias("cost")
    known = parts.groupBy("name").agg(F.collect_list(F.struct("start", "end", cost)).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column("name").to_pylist(), batch.column("known").to_pylist(), strict=True)
            words = [best_split(name, [(k["start"], k["end"], k["cost"]) for k in known or ()], log(total)) for name, known in found]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(known, "name", "left").mapInArrow(run, "name string, words array<string>")


def listed_hosts(words: DataFrame) -> DataFrame:
    """Every `host`, and whether it names an unwanted trade (`bad`)."""
    return words.groupBy("host").agg(F.bool_or(F.col("in_host") & F.col("word").isin(*UNWANTED)).alias("bad"))


def score(addresses: DataFrame, words: DataFrame, labelled: DataFrame, fewest: int = 1) -> DataFrame:
    """`host`, `path` and `score` of addresses: how far their `words` speak for blocking, learned from the
    `labelled` hosts among them (`host`, `bad`). A word speaks for allowing if at least `fewest` hosts have it."""
    seen = words.select("host", "word").distinct().join(labelled, "host")
    counts = seen.groupBy("word").agg(F.count_if("bad").alias("block"), F.count_if(~F.col("bad")).alias("allow")).checkpoint()
    totals = counts.agg(F.sum("block"), F.sum("allow")).first()
    block, allow = (int(n or 0) for n in totals)
    if not block:
        return addresses.select("host", "path", F.lit(-1.0).alias("score"))
    prior = _PRIOR_WEIGHT * (F.col("block") + F.col("allow")) / (block + allow)
    weight = F.log((F.col("block") + prior) / (block + _PRIOR_WEIGHT)) - F.log((F.col("allow") + prior) / (allow + _PRIOR_WEIGHT))
    # Decimals add up to the same sum in any order.
    weights = counts.where((F.col("block") > 0) | (F.col("allow") >= fewest)).select("word", weight.cast("decimal(18,12)").alias("weight"))
    sums = words.join(weights, "word").groupBy("host", "path").agg(F.sum("weight").cast("double").alias("sum"))
    total = F.coalesce("sum", F.lit(0.0)) + F.lit(log(block + 1) - log(allow + 1))
    return addresses.join(sums, ["host", "path"], "left").select("host", "path", total.alias("score"))


def judge_pages(
    pages: DataFrame, rules: Iterable[Rule], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: id, host, path, the rule that decided (else null), the verdict, and the model's score
    (above 0 speaks for blocking). `labelled` holds hosts to learn from, one row each: `host` in lower case and
    `bad`, whether to block it; hosts without a page here are not used. Repeated pages are judged alike."""
    host, path = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.select("page_id", host.alias("host"), path.alias("path"))
    shared_dir(pages.sparkSession)
    addresses = rows.select("host", "path").distinct().checkpoint()
    names = names_in(addresses)
    split = split_names(names, word_counts(pages, html_col))
    words = names.join(split, "name").select("host", "path", "in_host", F.explode("words").alias("word")).checkpoint()
    if labelled is None:
        scores = score(addresses, words, listed_hosts(words), fewest=2)
    else:
        scores = score(addresses, words, labelled.select("host", "bad"))
    scored = rows.join(scores, ["host", "path"]).withColumn("_rule", matching_rule(rules))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("_rule.prefix").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "score"
    )
