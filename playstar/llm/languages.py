"""The language of a text: the one whose sample helps most to compress it.

Each language has a raw-content dictionary for zstandard, made of a sample of
its texts. A text is compressed with every dictionary and belongs to the
language with the smallest result. It is compressed in short pieces, so that a
long text leans on the dictionaries to its end and not on its own beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_PIECE = 1000  # bytes compressed at a time


@dataclass(frozen=True)
class LanguageModel:
    """A dictionary per language, the most common language first."""

    dictionaries: dict[str, bytes]

    def scorer(self):
        import zstandard as z

        # Short matches and a thorough search: words are short, and so are the pieces.
        how = z.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=4, strategy=z.STRATEGY_LAZY,
            write_content_size=False,
        )
        by_language = []
        for sample in self.dictionaries.values():
            own = z.ZstdCompressionDict(sample, dict_type=z.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=how)
            by_language.append(z.ZstdCompressor(dict_data=own, compression_params=how).compress)
        names = list(self.dictionaries)

        def score(text: str | None) -> tuple[str, float, float]:
            """Language, certainty, and the margin to the second best as a
            share of its size."""
            if not names or not text or not _LETTER.search(text):
                return UNKNOWN, 0.0, 0.0
            raw = text.lower().encode()
            pieces = [raw[i : i + _PIECE] for i in range(0, len(raw), _PIECE)]
            sizes = np.array([sum(len(compress(p)) for p in pieces) for compress in by_language])
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            margin = float(1 - sizes[best] / others.min()) if len(others) else 1.0
            return names[best], float(1 / np.exp(np.minimum(sizes[best] - sizes, 0)).sum()), margin

        return score


def fit_languages(docs: DataFrame, sample_bytes: int = 30_000, per_language: int = 200,
                  excerpt: int = 1000) -> LanguageModel:
    """Dictionaries of ``sample_bytes`` from at most ``per_language``
    documents (doc_id, text, lang) of each language, picked by a hash of
    their id, with at most ``excerpt`` characters of each. Rows without text
    or lang are ignored."""
    known = docs.where("lang is not null and text is not null and text != ''")
    common = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    # Spark keeps the first rows of each language in every task, so a common one is never sorted whole.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("lang", "doc_id", F.substring("text", 1, excerpt).alias("text"))
    picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    texts: dict[str, list[str]] = {lang: [] for lang in common}
    for r in sorted(picked.collect(), key=lambda r: (r.lang, r.place)):
        texts[r.lang].append(r.text.lower())
    return LanguageModel({lang: "\n".join(own).encode()[:sample_bytes] for lang, own in texts.items()})


def language_of(text: str, model: LanguageModel, spark: SparkSession, min_margin: float = 0.01) -> Column:
    """A text column's ``lang``, ``score`` (certainty, 0 to 1) and
    ``rejected``: whether the second best language comes within
    ``min_margin`` of the best, so that the answer should not be relied on.
    Texts that are null or have no letter are ``und``, as are all texts if the
    model knows no language. Equal sizes go to the more common language."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value.scorer()
        for texts in batches:
            found = pd.DataFrame([own(t) for t in texts], columns=["lang", "score", "margin"])
            yield found.assign(rejected=found.pop("margin") < min_margin)

    return score(text)


def identify_languages(docs: DataFrame, model: LanguageModel, min_margin: float = 0.01) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, score and rejected (see
    ``language_of``). Other columns are ignored."""
    found = language_of("text", model, docs.sparkSession, min_margin)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
