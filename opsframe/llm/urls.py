"""URL filter: rules by host and path, and a word model for the URLs that no rule covers.

Names in URLs are often words written together. Each name is split into the words that explain it
best under a unigram model of the pages' texts (Viterbi), so that ``alphabet`` is not taken for a
``bet``. Multinomial naive Bayes then scores the words of host and path. Its examples of unwanted URLs
are those whose host holds a word of a given list, so it learns which other words go with these.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.session import ensure_checkpoint_dir

#: Words that mark gambling, adult, pharmacy, spam and advertising hosts.
UNWANTED = (
    "ads", "adult", "adware", "bet", "bets", "betting", "bingo", "casino", "cialis", "clickbait", "escort", "gambling", "jackpot",
    "lottery", "malware", "nude", "phishing", "pills", "poker", "porn", "roulette", "sex", "slots", "spam", "viagra", "warez", "xxx",
)
#: So many of the most frequent words are known to the models at most; others are unknown words.
VOCABULARY = 100_000
LONGEST_WORD = 24
REMEMBERED = 200_000
ADDED = 0.1

PARTS = r"^(?s).*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both are empty for null and without ``://``."""
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def first_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (``verdict``, ``host``, ``path``) that fits columns ``host`` and ``path``, as a struct."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda rule: (len(rule[1] + rule[2]), rule)):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class Segmenter:
    """Splits names into words of a unigram model given as costs (negative logarithms of shares)."""

    def __init__(self, words: list[str], counts: list[int]):
        total = math.log(sum(counts) + 1)
        self.costs = {word: total - math.log(count) for word, count in zip(words, counts)}
        self.longest = max(map(len, words), default=0)
        # An unknown letter costs more than any known word, so known words are used where they fit.
        self.unknown = total + math.log(10)

    def split(self, name: str) -> list[str]:
        """The words of least cost in total; unknown letters in a row form one word."""
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            cost, start = best[end - 1] + self.unknown, end - 1
            for begin in range(max(0, end - self.longest), end):
                own = self.costs.get(name[begin:end])
                if own is not None and best[begin] + own < cost:
                    cost, start = best[begin] + own, begin
            best.append(cost)
            back.append(start)
        words, end, joined = [], len(name), False
        while end:
            word, unknown = name[back[end] : end], name[back[end] : end] not in self.costs
            if unknown and joined:
                words[-1] = word + words[-1]
            else:
                words.append(word)
            end, joined = back[end], unknown
        return words[::-1]


def _names(rows: DataFrame) -> DataFrame:
    """Runs of letters in host and path, in lower case, as ``host_names`` and ``path_names``."""
    runs = lambda column: F.regexp_extract_all(F.lower(column), F.lit(r"(\p{L}+)"), 1)
    return rows.withColumns({"host_names": runs("host"), "path_names": runs("path")})


def _flat(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct values of some lists, the number of each value in its place, and its row."""
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _count_words(names: DataFrame, segmenter, unwanted: frozenset[str]) -> DataFrame:
    """How often each word stands in URLs with unwanted words in the host (``bad``) and in others (``good``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = segmenter.value.split
        for batch in batches:
            hosts, paths = _flat(batch.column("host_names")), _flat(batch.column("path_names"))
            words = [[split(name) for name in values.to_pylist()] for values, _, _ in (hosts, paths)]
            marked = np.array([not unwanted.isdisjoint(own) for own in words[0]], bool)
            bad = np.bincount(hosts[2], marked[hosts[1]] if len(marked) else None, batch.num_rows) > 0
            sums: dict[str, list[int]] = {"": [int(bad.sum()), int((~bad).sum())]}
            for own, (_, place, row) in zip(words, (hosts, paths)):
                counts = [np.bincount(place[chosen], minlength=len(own)).tolist() for chosen in (bad[row], ~bad[row])]
                for split_name, *numbers in zip(own, *counts):
                    for word in split_name:
                        held = sums.setdefault(word, [0, 0])
                        held[0] += numbers[0]
                        held[1] += numbers[1]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), *[pa.array(list(n)) for n in zip(*sums.values())]], ["word", "bad", "good"])

    counted = names.select("host_names", "path_names").mapInArrow(count, "word string, bad long, good long")
    return counted.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


class UrlModel(NamedTuple):
    """A splitter of names, how much each word speaks for an unwanted URL, and the share of these (as logarithms)."""

    segmenter: Segmenter
    weights: dict[str, float]
    prior: float


def fit_urls(pages: DataFrame, unwanted: Iterable[str] = UNWANTED, vocabulary: int = VOCABULARY, url: str = "url", html: str = "html") -> UrlModel:
    """Learn words from the texts of all pages and what they tell from all URLs.

    The ``vocabulary`` most frequent words are kept, so the model has the same size for any table.
    """
    spark, unwanted = pages.sparkSession, frozenset(unwanted)
    ensure_checkpoint_dir(spark)
    shown = F.lower(F.regexp_replace(F.col(html), "<[^>]*>", " "))
    seen = pages.select(F.explode(F.regexp_extract_all(shown, F.lit(r"(\p{L}+)"), 1)).alias("word")).where(F.length("word") <= LONGEST_WORD)
    known = seen.groupBy("word").count().orderBy(F.desc("count"), "word").limit(vocabulary).toArrow().to_pydict()
    counts = dict.fromkeys(sorted(unwanted), 1) | dict(zip(known["word"], known["count"]))
    segmenter = Segmenter(list(counts), list(counts.values()))

    host, path = url_parts(F.col(url))
    names = _names(pages.select(host.alias("host"), path.alias("path")))
    counted = _count_words(names, spark.sparkContext.broadcast(segmenter), unwanted).checkpoint()
    # The empty word counts the URLs themselves.
    words = counted.where("word <> ''")
    bad_urls, good_urls = next(iter(counted.where("word = ''").select("bad", "good").collect()), (0, 0))
    totals = words.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("word").alias("n")).first()
    most = words.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(vocabulary).toArrow().to_pydict()
    share = lambda count, total: math.log((count + ADDED) / (total + ADDED * totals["n"]))
    weights = {word: share(bad, totals["bad"]) - share(good, totals["good"]) for word, bad, good in zip(most["word"], most["bad"], most["good"])}
    return UrlModel(segmenter, weights, math.log((bad_urls + ADDED) / (good_urls + ADDED)) if bad_urls else math.nan)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], fitted: UrlModel, id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score`` of every row.

    A rule is a verdict, a host and the beginning of a path; it holds for the host's subdomains too,
    and the longest one that fits decides. Without a rule, ``score`` does: the logarithm of how much
    more likely the URL's words are among unwanted URLs, which block it above zero. It is null for URLs
    without any word, and for all where the model has seen no unwanted ones; these are allowed.

    A URL that is null or has no ``://`` has an empty host and path. Rows that share an id are judged
    one by one. Other columns are left out.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(id).alias("page_id"), host.alias("host"), path.alias("path"))
    model = pages.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, weights, prior = model.value
        remembered: dict[str, float] = {}
        for batch in batches:
            values, place, row = _flat(batch.column("names"))
            if len(remembered) > REMEMBERED:
                remembered.clear()
            for name in values.to_pylist():
                if name not in remembered:
                    remembered[name] = sum(weights.get(word, 0.0) for word in segmenter.split(name))
            own = np.array([remembered[name] for name in values.to_pylist()])
            sums = np.bincount(row, own[place] if len(own) else None, batch.num_rows)
            scores = np.where(np.bincount(row, minlength=batch.num_rows) > 0, prior + sums, np.nan)
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["names"]).columns, pa.array(scores, from_pandas=True)], ["page_id", "host", "path", "score"])

    listed = _names(rows).select("page_id", "host", "path", F.concat("host_names", "path_names").alias("names"))
    scored = listed.mapInArrow(score, f"page_id {dict(rows.dtypes)['page_id']}, host string, path string, score double")
    judged = scored.withColumn("found", first_rule(rules))
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"), "score")
