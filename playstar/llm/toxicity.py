"""Toxic documents, and the sentences that make them so, learned from
document labels (multiple-instance learning).

Labels say whether a document is toxic, not where. Each telling sentence gets
a probability from its words, and the document is toxic if any of them is
(noisy-or). Sentences without a telling part add nothing, so that a long clean
document stays clean. Fitting that to the labels puts the weight on what toxic
documents have and others lack, so the same scores point to the sentences.

A word counts by itself and by its five-letter parts, so unseen forms of a
known stem score too. Only parts that occur in clearly more toxic documents
than chance allows get a weight.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 3000
_SENTENCE_END = re.compile(r"[.!?\n]+")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_EDGE = re.compile(r"^\W+|\W+$")


def parts(word: str) -> set[str]:
    """The word between marks, and its parts of five characters, marks included."""
    own = f"^{_EDGE.sub('', word)}$"
    return {own} | {own[i : i + 5] for i in range(len(own) - 4)} if len(own) > 2 else set()


class _Weights(dict):
    """A word's weight, worked out when it first occurs."""

    def __init__(self, of_parts: dict[str, float]):
        super().__init__()
        self._of = of_parts

    def __missing__(self, word: str) -> float:
        weight = sum(self._of.get(p, 0.0) for p in parts(word))
        if len(word) < 100 and len(self) < 300_000:  # at most 50 MB
            self[word] = weight
        return weight


@dataclass(frozen=True)
class ToxicityModel:
    """Chance that a telling sentence is toxic: ``bias`` plus the weights of
    its words' parts, through a logistic function. Sentences whose words
    weigh nothing have none."""

    bias: float
    weights: dict[str, float]

    def scorer(self):
        known = _Weights(self.weights)

        def sentence(text: str) -> float:
            words = [x for x in map(known.__getitem__, text.split()) if x]
            return self.bias + sum(words) if words else -np.inf

        def score(text: str) -> tuple[float, list[dict]]:
            """The document's score and its offending sentences' places."""
            z = np.array([x for s in _SENTENCE_END.split(text.lower()) if (x := sentence(s)) > -np.inf])
            own = float(-np.expm1(-np.logaddexp(0, z).sum()))
            found = []
            if own >= 0.5:
                worst = min(z.max(), 0)  # where none is toxic by itself, the worst stands for them
                for m in _SENTENCE.finditer(text):
                    here = sentence(_SENTENCE_END.sub("", m[0].lower()))
                    if here >= worst:
                        found.append({"start": m.start(), "end": m.end(), "score": float(1 / (1 + np.exp(-here)))})
            return own, found

        return score


def _telling_parts(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Parts in more toxic documents than chance explains (5 deviations)."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic.tolist()):
        words = set(text.lower().split())
        seen[label].update(set().union(*map(parts, words)) if words else ())
    share = toxic.mean()
    out = []
    for part, n in seen[1].items():
        total = n + seen[0][part]
        if n >= 5 and n - total * share > 5 * np.sqrt(total * share * (1 - share)):
            out.append(part)
    return sorted(out)


def fit(texts: list[str], toxic: np.ndarray, clean_weight: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit to labelled texts in memory. ``clean_weight``: how many clean
    documents each one given stands for."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(0.0, {})
    names = _telling_parts(texts, toxic)
    number = {p: i for i, p in enumerate(names)}
    word_parts: dict[str, list[int]] = defaultdict(list)
    doc, row, col = [], [], []  # each telling sentence's document; sentences and their telling parts
    for d, text in enumerate(texts):
        for sentence in _SENTENCE_END.split(text.lower()):
            own: list[int] = []
            for word in sentence.split():
                if word not in word_parts:
                    word_parts[word] = [number[p] for p in parts(word) if p in number]
                own += word_parts[word]
            if own:
                row += [len(doc)] * len(own)
                col += own
                doc.append(d)
    row, col, doc = (np.array(x, dtype=np.int64) for x in (row, col, doc))
    if not len(doc):
        return ToxicityModel(0.0, {})
    there, place = np.unique(doc, return_inverse=True)
    label = toxic[there]
    weight = np.where(label == 1, 1.0, clean_weight)
    weight /= weight.sum()
    w, bias = np.zeros(len(names)), -6.0
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, w[col], minlength=len(doc))
        # A document is clean with a chance of exp(-doubt).
        doubt = np.maximum(np.bincount(place, np.logaddexp(0, z)), 1e-9)
        slope = weight * np.where(label == 1, -1 / np.expm1(np.minimum(doubt, 500)), 1.0)
        by_z = slope[place] / (1 + np.exp(-z))
        grad = np.append(np.bincount(col, by_z[row], minlength=len(names)) + 3e-5 * w, by_z.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), {p: float(x) for p, x in zip(names, w) if x})


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit to ``labels`` (doc_id, toxic 0 or 1; others are ignored) of
    ``docs``, on at most ``per_class`` documents of either label, picked by a
    hash of their id. Without both labels nothing tells them apart, and every
    score is 0."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    there = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(per_class) for t in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * per_class ids
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    toxic = rows.toxic.to_numpy(dtype=np.int64)
    each = there.get(0, 0) / max(min(there.get(0, 0), per_class), 1)
    each /= max(there.get(1, 0) / max(min(there.get(1, 0), per_class), 1), 1)
    return fit([t or "" for t in rows.text], toxic, clean_weight=each)


def toxicity_of(text: str, model: ToxicityModel, spark: SparkSession) -> Column:
    """A text column's ``score`` (0 to 1) and ``offending`` sentences, those
    toxic by themselves, as start, end (characters) and score. Null and empty
    texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value.scorer()
        for texts in batches:
            yield pd.DataFrame([own(t or "") for t in texts], columns=["score", "offending"])

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: doc_id, score and offending (see
    ``toxicity_of``). Other columns are ignored."""
    return docs.select("doc_id", toxicity_of("text", model, docs.sparkSession).alias("found")).select("doc_id", "found.*")
