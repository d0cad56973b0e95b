"""Document fingerprints from closed syncmers over words.

Of every five words in a row, those are kept whose smallest hash of two
neighbouring words is at either end. Whether five words are kept depends on
them alone, so an edit changes the anchors near it and no others, and copied
passages keep theirs wherever they stand. About half of all places are kept,
and no long stretch goes without.

A fingerprint is all anchors with their places. The likeness of two is the
share of their different anchors that both have in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.sequence import position_rows, with_neighbour

WORDS = 5
_HASH = 1 << 31  # in a fingerprint, a hash counts so many times, and its place is added
_OTHER = 1 << 30  # above all places
_BANDS = 64  # of a text, for comparing the order of anchors
_SPACE = " \t\n\r\f\x0b"


def with_anchors(df: DataFrame, text: str, anchors: str) -> DataFrame:
    """Adds ``anchors``, an array of (word, hash): the number of each anchor's
    last word, from 0, and its hash. Words are split at white space and
    lower-cased. The text's start counts as four empty words, so that short
    texts have anchors too; null, empty and blank texts have none."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE))
    words = F.when(trimmed != "", F.split(trimmed, r"\s+")).otherwise(F.array().cast("array<string>"))
    start = F.array_repeat(F.lit(0).cast("long"), WORDS - 1)
    # Columns of their own: a lambda would work an expression out for every element.
    out = df.withColumn("_hashes", F.concat(start, F.transform(words, lambda w: F.xxhash64(w))))
    following = F.slice("_hashes", F.lit(2), F.size("_hashes") - 1)
    both = F.zip_with("_hashes", following, lambda a, b: F.xxhash64(a, b))
    out = out.withColumn("_pairs", F.slice(both, F.lit(1), F.size("_hashes") - 1))

    def anchor(i: Column) -> Column:
        first, second, third, last = (F.get("_pairs", i + k) for k in range(4))
        inner = F.least(second, third)
        closed = (F.least(first, last) <= inner)
        own = F.xxhash64(first, third, last).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(closed, F.struct(i.alias("word"), own.alias("hash")))

    places = F.sequence(F.lit(0), F.size("_pairs") - WORDS + 1)
    found = F.when(F.size("_pairs") >= WORDS - 1, F.array_compact(F.transform(places, anchor)))
    none = F.array().cast("array<struct<word: int, hash: bigint>>")
    return out.withColumn(anchors, F.coalesce(found, none)).drop("_hashes", "_pairs")


def sketch(anchors: str) -> Column:
    """All anchors, each as one number of its hash and its place, in order of
    the hashes."""
    return F.sort_array(F.transform(anchors, lambda a: a["hash"] * _HASH + a["word"]))


def as_text(sketch: str) -> Column:
    """A sketch as hex digits, 16 for each anchor; empty without anchors."""
    return F.array_join(F.transform(sketch, lambda a: F.lower(F.lpad(F.hex(a), 16, "0"))), "")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _same_hash(a: Column, b: Column) -> Column:
    return F.shiftright(a, 31) == F.shiftright(b, 31)


def _place(a: Column) -> Column:
    return a.bitwiseAND(F.lit(_OTHER - 1))


def _in_order(pairs: Column) -> Column:
    """``pairs``: places of shared anchors in both texts, in order of the
    first. How many are in the stretches that, taken together, hold the most
    anchors in the same order in both texts.

    The second text is cut into 64 bands. For each band the most anchors of a
    selection that ends there or before is kept, so the work grows with the
    text and not with its square. Order within a band doesn't count."""

    def shift(pair: Column) -> Column:
        return F.shiftright(pair, 30) - _place(pair)

    def longest(starts: Column, words: Column) -> Column:
        def band(pair: Column) -> Column:
            return F.floor(_place(pair) * _BANDS / words).cast("int")

        def stretch(at: Column, k: Column) -> Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(pairs))
            first, last = band(F.get(pairs, at)), band(F.get(pairs, end - 1))
            return F.struct(first.alias("first"), last.alias("last"), (end - at).cast("long").alias("n"))

        def add(most: Column, s: Column) -> Column:
            longer = F.get(most, s["first"]) + s["n"]
            return F.transform(most, lambda n, i: F.when(i >= s["last"], F.greatest(n, longer)).otherwise(n))

        none = F.array_repeat(F.lit(0).cast("long"), _BANDS)
        return F.aggregate(F.transform(starts, stretch), none, add, lambda most: F.get(most, F.lit(_BANDS - 1)))

    new = F.transform(pairs, lambda p, i: F.when((i == 0) | (shift(p) != shift(F.get(pairs, i - 1))), i))
    words = F.array_max(F.transform(pairs, _place)) + 1
    return F.when(F.size(pairs) == 0, F.lit(0).cast("long")).otherwise(
        _with(F.struct(F.array_compact(new).alias("starts"), words.alias("words")), lambda v: longest(v["starts"], v["words"]))
    )


def likeness(a: str, b: str) -> Column:
    """0 to 1: of the different anchors of both sketches together, the share
    that both have in the same order. An anchor that a text repeats counts
    where it is first. Two texts without anchors are alike."""

    def firsts(sketch: str) -> Column:
        return F.filter(sketch, lambda m, i: (i == 0) | ~_same_hash(m, F.get(sketch, i - 1)))

    def compare(both: Column) -> Column:
        def pair(m: Column, i: Column) -> Column:
            after = F.get(both, i + 1)
            return F.when(_same_hash(m, after), _place(m) * _OTHER + _place(after))

        pairs = F.sort_array(F.array_compact(F.transform(both, pair)))
        share = _with(pairs, lambda p: _in_order(p) / (F.size(both) - F.size(p)))
        return F.when(F.size(both) == 0, 1.0).otherwise(share)

    return _with(F.sort_array(F.concat(firsts(a), F.transform(firsts(b), lambda m: m + _OTHER))), compare)


_IDS = 1024  # neighbouring ids that are put in order together


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` (doc_id and ``columns``) with ``next_<column>`` of the next
    document in descending doc_id order; the first follows the last.

    Documents are put in order within ranges of ids, of at most 1024
    documents each, and each range also gets a copy of the document that
    follows it, so no row travels twice. A missing doc_id counts as the
    smallest; documents that share one are in no set order.
    """
    lowest = -(1 << 63)
    keyed = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("_id"), "doc_id", *columns)
    span = F.floor(F.col("_id") / _IDS)
    tops = keyed.groupBy(span.alias("_span")).agg(F.max("_id").alias("_top"))
    highest = keyed.agg(F.max("_id")).first()[0]
    below = with_neighbour(position_rows(tops, (), ["_span"]), (), ["_top"])
    after = below.select("_span", F.coalesce("prev__top", F.lit(highest).cast("long")).alias("_id"))
    own = keyed.select(span.alias("_span"), "_id", F.lit(True).alias("_own"), "doc_id", *columns)
    copies = keyed.join(after, "_id").select("_span", "_id", F.lit(False).alias("_own"), "doc_id", *columns)
    order = Window.partitionBy("_span").orderBy(F.desc("_own"), F.desc("_id"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return own.unionByName(copies).select("_own", "doc_id", *columns, *following).where("_own").drop("_own")
