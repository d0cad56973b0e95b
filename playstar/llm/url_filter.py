"""Allow and block rules for urls, held in a Bloom filter cascade.

A rule names a host and the start of a path, and fits the host, its
subdomains and every path that starts so. A url's keys are all hosts and path
starts that a rule for it could have, longest first; the first listed one
decides.

Which keys are listed is answered without joins. The first filter holds the
listed keys. All keys of the corpus are known, so those it wrongly reports
are too: the second filter holds them, the third the listed keys that the
second wrongly reports, and so on until none is left. The level at which a
key is first missing tells exactly whether it is listed. The filters' size
follows from the listed keys, not from the corpus, but for a logarithm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.session import cut_lineage

_HASHES = 4
_BITS_PER_KEY = 8  # 4 hashes over 8 bits a key: one in forty other keys is wrongly reported
MAX_FILTER_BYTES = 64 << 20
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in
    lower case; empty for null and for texts without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """From the host's end up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def candidate_keys(host: Column, path: Column, host_labels: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Host and path start of every rule that could fit, longest first; of
    equally long ones, the longer host first. ``host_labels`` and
    ``path_lengths``: how many dot-separated labels and how long a path rules
    have."""
    labels = F.size(F.split(host, r"\.", -1))
    hosts = F.array_compact(
        F.array(*[F.when(labels >= n, F.substring_index(host, ".", -n)) for n in host_labels])
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(
        F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substr(path, F.lit(1), n))))
    )

    def longest_first(a: Column, b: Column) -> Column:
        # Hosts hold no slash, so of two keys of one length the later slash has the longer host.
        by_length = F.length(b) - F.length(a)
        return F.when(by_length != 0, by_length).otherwise(F.instr(b, "/") - F.instr(a, "/"))

    return F.array_sort(keys, longest_first)


def _bits(key: Column, level: int, size: int) -> list[Column]:
    """The key's places among ``size`` bits: each level hashes anew."""
    return [F.pmod(F.xxhash64(F.lit(1000 * level + i), key), F.lit(size)) for i in range(_HASHES)]


@dataclass(frozen=True)
class Level:
    """One Bloom filter: bit ``b`` is bit ``b % 64`` of word ``b // 64``."""

    number: int
    words: tuple[int, ...]

    def reports(self, key: Column) -> Column:
        words = F.array(*[F.lit(w).cast("long") for w in self.words]) if len(self.words) < 64 else F.from_json(
            F.lit("[" + ",".join(map(str, self.words)) + "]"), "array<long>"
        )
        hit = F.lit(True)
        for b in _bits(key, self.number, 64 * len(self.words)):
            word = F.get(words, F.floor(b / 64).cast("int"))
            hit = hit & (F.getbit(word, F.pmod(b, F.lit(64)).cast("int")) == 1)
        return hit


@dataclass(frozen=True)
class Cascade:
    """Filters for listed and unlisted keys in turn, the first for listed."""

    levels: tuple[Level, ...]

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.reports(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def _build_level(keys: DataFrame, number: int, n: int) -> Level:
    words = max(1, math.ceil(n * _BITS_PER_KEY / 64))
    if 8 * words > MAX_FILTER_BYTES:
        raise ValueError(f"a filter for {n} keys takes more than {MAX_FILTER_BYTES} bytes; split the rules by host")
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), number, 64 * words))).alias("bit"))
    word = F.floor(F.col("bit") / 64)
    mask = F.expr("shiftleft(1L, cast(pmod(bit, 64) as int))")
    set_words = {r.word: r.mask for r in bits.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask")).collect()}
    return Level(number, tuple(set_words.get(i, 0) for i in range(words)))


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """``universe`` and ``listed``: keys in a column ``key``; null keys and
    repetitions do not count. Exact for all keys of both."""
    both = universe.select("key", F.lit(0).alias("listed")).unionByName(listed.select("key", F.lit(1).alias("listed")))
    keys = cut_lineage(both.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
    levels: list[Level] = []
    mine, others = keys.where("listed = 1"), keys.where("listed = 0")
    n = mine.count()
    while n:
        level = _build_level(mine, len(levels), n)
        levels.append(level)
        # Next, the other side's keys that this filter wrongly reports.
        mine, others = others.where(level.reports(F.col("key"))), mine
        n = mine.count()
    return Cascade(tuple(levels))


@dataclass(frozen=True)
class Rule:
    """``host`` without a leading dot; ``path`` starts with a slash."""

    host: str
    path: str
    verdict: str  # allow or block


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule (the longest that
    fits, or null) and verdict (the rule's, else ``otherwise``: a url on no
    list is not blocked). A null url, or one without ``://``, has an empty
    host and path and fits no rule. Other columns are ignored."""
    host, path = url_host("url"), url_path("url")
    own = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return own.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    labels, lengths = sorted({r.host.count(".") + 1 for r in rules}), sorted({len(r.path) for r in rules})
    keyed = own.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), labels, lengths))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    spark: SparkSession = pages.sparkSession
    cascades = {}
    universe = cut_lineage(universe)
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string")
        cascades[verdict] = build_cascade(universe, listed)

    def verdict_of(key: Column) -> Column:
        out = F.lit(None).cast("string")
        for verdict, cascade in cascades.items():
            out = F.when(cascade.lists(key), F.lit(verdict)).otherwise(out)
        return out

    judged = F.transform("keys", lambda k: F.struct(k.alias("rule"), verdict_of(k).alias("verdict")))
    found = F.get(F.filter(judged, lambda x: x["verdict"].isNotNull()), F.lit(0))
    return keyed.withColumn("found", found).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )
