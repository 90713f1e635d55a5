"""Toxic passages as maximum-scoring segments of word log-odds.

Training counts, for toxic and clean documents, the distinct contexts that each word follows;
copies of a document therefore add nothing. The counts are summed for whole words and for their
first letters, since languages inflect. The weight of either is its log-odds between the classes
under a Dirichlet prior drawn from all words. Words without a significant weight cost a little, so
a scan that is linear in the text finds every passage that scores more than any part of it. An
extreme-value tail turns a passage's score into evidence against chance in a text of that length,
and a logistic curve fitted on the training documents turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.storage import stored
from spikewatch.llm.texts import id_and_text, map_texts

WORD = re.compile(r"[^\W\d_]+")
#: Cost of a word without significant weight; the mean score of clean text must be negative.
DRIFT = 0.25
#: Weight of the prior relative to the counts.
PRIOR = 0.1
#: Least standardised log-odds of a word that counts as a sign of toxicity. This and the next value gave
#: the least log loss in threefold cross-validation on training documents.
SIGNIFICANCE = 2.3
#: Least log-odds; weaker signs are common in clean text.
LEAST_ODDS = 2.75
#: Lengths of the word beginnings that have weights of their own, written with a star.
STEMS = (6, 5, 4)


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    starts: frozenset[str]  # first letters of everything that has a weight
    decay: float  # of the tail of segment scores in clean text
    slope: float
    intercept: float


def segments(positions: list[int], gains: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in linear time.

    ``positions`` are the words that gain something; every other word costs ``drift``.
    Each candidate keeps the totals before and after it and the last candidate that started lower,
    so that a step only visits candidates that it merges.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, before, after, lower
    total, last = 0.0, -1
    for position, gain in zip(positions, gains, strict=True):
        total -= drift * (position - last - 1)
        last = position
        first, before, total = position, total, total + gain
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            # The candidate that started lower also ended lower: both and all between are one.
            first, before, next_lower = found[lower][0], found[lower][2], found[lower][4]
            del found[lower:]
            lower = next_lower
        found.append((first, position, before, total, lower))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def word_gain(word: str, weights: dict[str, float]) -> float:
    """Weight of the word, or else of its longest weighted beginning."""
    if word in weights:
        return weights[word]
    return next((weights[s] for n in STEMS if (s := word[:n] + "*") in weights), 0.0)


def passages(text: str, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """Evidence of toxicity, and the passages that are significant in this text."""
    words = WORD.findall(text.lower())
    hits, gains = [], []
    for i, word in enumerate(words):
        if word[: STEMS[-1]] in model.starts and (gain := word_gain(word, model.weights)):
            hits.append(i)
            gains.append(gain)
    if not hits:
        return 0.0, []
    found = [s for s in segments(hits, gains) if model.decay * s[2] > 1]
    # Scores of chance passages have an exponential tail whose reach grows with the log of the
    # text's length. What the passages together score beyond it is evidence, on a log scale,
    # since the first clear passage tells more than the tenth.
    beyond = model.decay * sum(s[2] for s in found) - math.log(len(words))
    return math.log1p(max(0.0, beyond)), found


def word_weights(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Significant log-odds of words, from their contexts in toxic and in clean documents."""
    scored = []
    for word, a, b in counts:
        prior = PRIOR * (a + b)
        odds = math.log((a + prior) / (toxic * (1 + PRIOR) + PRIOR * clean - a - prior + 1)) - math.log(
            (b + prior) / (clean * (1 + PRIOR) + PRIOR * toxic - b - prior + 1)
        )
        if odds >= LEAST_ODDS and odds / math.sqrt(1 / (a + prior) + 1 / (b + prior)) >= SIGNIFICANCE:
            scored.append((odds, word))
    return {word: odds for odds, word in sorted(scored, reverse=True)}


def tail_decay(weights: dict[str, float], chance: dict[str, float]) -> float:
    """The positive solution of ``E[exp(decay * score)] = 1`` for the words of clean text."""
    gains = np.array([weights[w] for w in weights])
    rates = np.array([chance[w] for w in weights])
    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (rates * np.exp(np.minimum(middle * gains, 500))).sum() + (1 - rates.sum()) * math.exp(-middle * DRIFT)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 0.05)


def calibration(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, with targets held off 0 and 1."""
    ones, zeros = toxic.sum(), (1 - toxic).sum()
    target = np.where(toxic == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    scale = max(float(evidence.max(initial=0)), 1.0)
    x, slope, intercept = evidence / scale, 1.0, -1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30)))
        w, error = np.maximum(p * (1 - p), 1e-9), p - target
        g, h = (error * x).sum() + 1e-3 * slope, (w * x * x).sum() + 1e-3
        g0, h0, c = error.sum(), w.sum() + 1e-6, (w * x).sum()
        det = h * h0 - c * c
        slope, intercept = slope - (h0 * g - c * g0) / det, intercept - (h * g0 - c * g) / det
    return slope / scale, intercept


def train_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, max_labelled: int = 10_000) -> ToxicityModel:
    """Learn from up to ``max_labelled`` labelled documents for which ``allowed`` holds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are skipped). The sample is taken
    by a hash of the id, so it is the same in every run. Without both classes the model finds
    nothing toxic.
    """
    sample = (
        labels.where(allowed & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    chosen = stored(
        id_and_text(docs).join(F.broadcast(sample), "doc_id").select("toxic", "text"), "toxicity-sample"
    )

    def contexts(classes: list, texts: list) -> dict[str, list]:
        seen = set()
        for toxic, text in zip(classes, texts, strict=True):
            words = WORD.findall(text.lower())
            seen.update(zip([toxic] * len(words), words, ["", *words], strict=False))
        rows = [(c, w, xxhash.xxh3_64_intdigest(before) >> 1) for c, w, before in seen]
        return {"toxic": [r[0] for r in rows], "word": [r[1] for r in rows], "before": [r[2] for r in rows]}

    seen = map_texts(chosen, contexts, "toxic int, word string, before bigint").distinct()
    words = stored(
        seen.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")), "toxicity-words"
    )
    toxic, clean = words.agg(F.sum("a"), F.sum("b")).first()
    if not toxic or not clean:
        return ToxicityModel({}, frozenset(), 1.0, 1.0, -5.0)
    units = F.array("word", *(F.concat(F.substring("word", 1, n), F.lit("*")) for n in STEMS))
    units = F.filter(units, lambda u: (u == F.col("word")) | (F.length(u) <= F.length("word")))
    counted = (
        words.select(F.explode(units).alias("word"), "a", "b")
        .groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    # Only words that lean to the toxic class can gain; the bounded sample bounds their number.
    leaning = counted.where(F.col("a") * clean > 2 * F.col("b") * toxic).where("a >= 3").collect()
    weights = word_weights([tuple(r) for r in leaning], toxic, clean)
    rates = {r["word"]: (r["b"] + 0.5) / (clean + 1) for r in leaning}
    starts = frozenset(w.rstrip("*")[: STEMS[-1]] for w in weights)
    model = ToxicityModel(weights, starts, tail_decay(weights, rates) if weights else 1.0, 1.0, 0.0)

    def evidence(classes: list, texts: list) -> dict[str, list]:
        return {"toxic": classes, "evidence": [passages(t, model)[0] for t in texts]}

    fitted = map_texts(chosen, evidence, "toxic int, evidence double").toPandas()
    slope, intercept = calibration(fitted["evidence"].to_numpy(), fitted["toxic"].to_numpy())
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (probability of toxicity), ``predicted`` and the toxic ``passages``.

    A passage has its first and last word (runs of letters, from 0) and its score. Null and empty
    texts get the score of a text without any sign. Each row gets a row, also where ids repeat or
    are null; no column but the text affects the score.
    """

    def work(doc_ids: list, texts: list) -> dict[str, list]:
        found = [passages(t, model) for t in texts]
        scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * e + model.intercept)))) for e, _ in found]
        return {
            "doc_id": doc_ids, "score": scores, "predicted": [int(s >= threshold) for s in scores],
            "passages": [[{"first_word": a, "last_word": b, "score": s} for a, b, s in p] for _, p in found],
        }

    schema = "doc_id bigint, score double, predicted int, passages array<struct<first_word:bigint,last_word:bigint,score:double>>"
    return map_texts(id_and_text(docs), work, schema)
