"""Document quality from the text and from the site that it comes from.

A logistic classifier judges each text by its shape. Hierarchical empirical Bayes adds what the
documents of a host, and of a path within it, have in common: a path's mean verdict is shrunk
towards its host's, a host's towards the global mean, and the fewer documents a site has the more
it is shrunk. How far sites really differ is estimated from the corpus itself. Grouped
aggregation does all of this; only totals over all sites reach the driver.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from spikewatch.llm.storage import stored
from spikewatch.llm.texts import text_of

UPPER = bytes(range(65, 91))
SYMBOLS = b"#*$%&|<>!~^=_{}[]\\@+"
#: Share of a site's log-odds that counts towards a document's.
SITE_WEIGHT = 0.5


def text_shape(text: str) -> list[float]:
    """What the classifier sees of a text; all zero without words."""
    octets = text.encode()
    words = octets.split()
    if not words:
        return [0.0] * 8
    n, size = len(words), len(octets)
    lines = [s for s in octets.split(b"\n") if s.strip()]
    return [
        np.log1p(n),
        1.0 if n < 10 else 0.0,
        min(1.0, (size - len(octets.translate(None, SYMBOLS))) / n),
        (size - len(octets.translate(None, UPPER))) / size,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        min(40.0, size / n) / 10,
        1 - len(set(lines)) / len(lines),
    ]


class QualityModel(NamedTuple):
    """Logistic regression on standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the intercept

    def predict(self, shapes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.einsum("ij,j->i", self.inputs(shapes), self.weights), -30, 30)))

    def inputs(self, shapes: np.ndarray) -> np.ndarray:
        x = np.clip((shapes - self.mean) / self.scale, -5, 5)
        return np.column_stack([x, x * x, np.ones(len(x))])


def fit(shapes: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> QualityModel:
    """Newton's method with both classes weighted by their share."""
    model = QualityModel(shapes.mean(axis=0), shapes.std(axis=0) + 1e-6, np.zeros(2 * shapes.shape[1] + 1))
    x = model.inputs(shapes)
    for _ in range(25):
        p = model.predict(shapes)
        gradient = np.einsum("ij,i->j", x, p - good) + ridge * model.weights
        curvature = np.einsum("ij,i,ik->jk", x, np.maximum(p * (1 - p), 1e-6), x) + ridge * np.eye(x.shape[1])
        model = model._replace(weights=model.weights - np.linalg.solve(curvature, gradient))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 5_000) -> QualityModel:
    """Learn ``quality`` (1 good, 0 poor) from up to ``max_labelled`` labelled documents.

    The sample is taken by a hash of the id. Null labels are skipped; without both classes every
    text counts as good.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # Only the sampled texts are measured.
    rows = docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(sample), "doc_id")
    found = rows.select(shape_of("text").alias("shape"), "quality").toPandas()
    good = found["quality"].to_numpy(float)
    width = len(text_shape(""))
    if len(set(good)) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.eye(2 * width + 1)[-1] * 5)
    return fit(np.stack(found["shape"].to_numpy()), good)


@F.pandas_udf(ArrayType(DoubleType()))
def shape_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_shape)


def text_quality(text: Column, model: QualityModel) -> Column:
    """Probability that the text is good, by its shape alone."""

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        shapes = np.array([text_shape(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.predict(shapes) if len(texts) else [], dtype=float)

    return predict(text)


def log_odds(share: Column) -> Column:
    held = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


def prior_strength(groups: DataFrame, center: Column) -> float:
    """Documents that the prior of a group counts for: variance within groups over that between.

    Groups have ``n`` documents with a ``total`` and a sum of ``squares`` of their quality;
    ``center`` is what their means are shrunk towards.
    """
    n, total = F.col("n"), F.col("total")
    count, documents, inner, outer = groups.agg(
        F.count(F.lit(1)), F.sum("n"),
        F.sum(F.col("squares") - total * total / n), F.sum(n * F.pow(total / n - center, 2)),
    ).first()
    if not documents or documents <= count:
        return 100.0
    within = max(inner / (documents - count), 1e-6)
    # Means of groups that do not differ still scatter by the variance within.
    between = max((outer - count * within) / documents, within / 1e4)
    return within / between


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Posterior mean quality of every ``host`` and ``path``, and the global mean.

    ``scored`` has ``host``, ``path`` and ``quality``. Nulls are groups of their own.
    """
    paths = stored(
        scored.groupBy("host", "path").agg(
            F.count(F.lit(1)).alias("n"), F.sum("quality").alias("total"),
            F.sum(F.col("quality") * F.col("quality")).alias("squares"),
        ),
        "site-paths",
    )
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.5
    strength = prior_strength(hosts, F.lit(mean))
    host_means = hosts.select(
        F.col("host").alias("_host"), ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("host_quality")
    )
    placed = paths.join(host_means, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    path_strength = prior_strength(placed, F.col("host_quality"))
    posterior = (F.col("total") + path_strength * F.col("host_quality")) / (F.col("n") + path_strength)
    return stored(placed.select("host", "path", "host_quality", posterior.alias("path_quality")), "site-quality"), mean


def judged(docs: DataFrame, model: QualityModel, host: str, path: str, threshold: float) -> DataFrame:
    """Each ``row`` of ``docs`` as one value, so that its columns cannot clash, with its ``verdict``."""
    own = text_quality(text_of(docs), model)
    sites, mean = site_posteriors(docs.select(F.col(host).alias("host"), F.col(path).alias("path"), own.alias("quality")))
    rows = docs.select(F.struct("*").alias("row"), own.alias("text_quality"))
    score = 1 / (1 + F.exp(-(
        log_odds(F.col("text_quality")) + SITE_WEIGHT * (log_odds(F.col("path_quality")) - log_odds(F.lit(mean)))
    )))
    matches = F.col("row")[host].eqNullSafe(sites["host"]) & F.col("row")[path].eqNullSafe(sites["path"])
    return rows.join(sites, matches, "left").withColumn("score", score).select(
        "row", F.struct("text_quality", "host_quality", "path_quality", "score", (F.col("score") >= threshold).alias("kept")).alias("verdict")
    )


def judge_sites(docs: DataFrame, model: QualityModel, host: str, path: str, threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``_verdict`` of ``text_quality, host_quality, path_quality, score, kept``.

    ``host`` and ``path`` name the columns that place a document. Null and empty texts have the
    shape of no words at all. Every row keeps its columns and gets its own verdict, also where ids
    repeat.
    """
    return judged(docs, model, host, path, threshold).select("row.*", F.col("verdict").alias("_verdict"))


def keep_good_documents(docs: DataFrame, model: QualityModel, host: str, path: str, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_sites` keeps, with their own columns only, whatever their names."""
    return judged(docs, model, host, path, threshold).where("verdict.kept").select("row.*")
