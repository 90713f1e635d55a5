"""Group alerts that tell of one event.

An event sets off many words at once, and keeps them set off over several windows. Two alerts belong
together if one follows the other for the same word, or if they are of one window and share at least
half the posts of the smaller one. An incident is all that such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.operators.components import connected_components
from spikewatch.session import materialize

ALERT = ["window_start", "word"]


def _alert(word: str = "word") -> F.Column:
    """An alert as one value; the least one of an incident has its earliest window and first word."""
    return F.struct("window_start", F.col(word).alias("word"))


def following_links(alerts: DataFrame) -> DataFrame:
    """Links between alerts of one word in windows that touch."""
    earlier = alerts.select("word", F.col("window_end").alias("window_start"), _alert().alias("a"))
    return alerts.join(earlier, ["word", "window_start"]).select("a", _alert().alias("b"))


def _sharing_half(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """The ``pairs`` (``window_start``, ``small``, ``large``, ``n``) that share half the ``n`` posts of ``small``."""
    first = posts.select("window_start", F.col("word").alias("small"), "post_id")
    other = posts.select("window_start", F.col("word").alias("large"), "post_id")
    return (
        pairs.join(first, ["window_start", "small"]).join(other, ["window_start", "large", "post_id"])
        .groupBy("window_start", "small", "large", "n").count().where("2 * count >= n")
        .select(_alert("small").alias("a"), _alert("large").alias("b"))
    )


def sharing_links(posts: DataFrame) -> DataFrame:
    """Links that connect all alerts of one window which share half the posts of the smaller one.

    ``posts`` holds the distinct posts of each alert: ``window_start``, ``word``, ``post_id``. A post
    may be in very many alerts, so its alerts are not simply paired:

    1. alerts with the same posts are linked in a star, and one of them stands for all;
    2. each alert is compared with the largest alert of each of its posts, which connects most of
       what an event set off;
    3. only alerts that are still apart are paired, and only over the rarer half of the smaller one's
       posts, of which any alert with half its posts must have one.
    """
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("post_id").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("post_id", F.lit(1)))]
    sizes = posts.groupBy(*ALERT).agg(*(d.alias(name) for d, name in zip(digest, ("n", "sum", "xor"), strict=True)))
    same = sizes.groupBy("window_start", "n", "sum", "xor").agg(F.min("word").alias("first"))
    sets = materialize(sizes.join(same, ["window_start", "n", "sum", "xor"]).select(*ALERT, "n", "first"))
    equal = sets.where("word != first").select(_alert("first").alias("a"), _alert().alias("b"))
    own = materialize(posts.join(sets.where("word = first").select(*ALERT, "n"), ALERT))

    largest = own.groupBy("window_start", "post_id").agg(
        F.max(F.struct("n", "word")).alias("top"), F.count(F.lit(1)).alias("alerts")
    )
    spread = materialize(own.join(largest.where("alerts > 1"), ["window_start", "post_id"]))
    to_largest = spread.where("word != top.word").select("window_start", F.col("word").alias("small"), F.col("top.word").alias("large"), "n")
    links = materialize(equal.union(_sharing_half(to_largest.distinct(), own)))

    groups = connected_components(links).select(F.col("node.*"), "component")
    placed = spread.join(groups, ALERT, "left").withColumn("component", F.coalesce("component", _alert()))
    # Posts in one alert only come first among the rare ones; they are not in `spread`.
    by_rarity = Window.partitionBy(*ALERT).orderBy(F.col("alerts").desc())
    enough = (
        spread.groupBy(*ALERT, "n", "alerts").count()
        .withColumn("commoner", F.sum("count").over(by_rarity) - F.col("count"))
        .where("commoner < n - floor(n / 2)").groupBy(*ALERT).agg(F.min("alerts").alias("most"))
    )
    rare = placed.join(enough, ALERT).where("alerts <= most").select(
        "window_start", "post_id", F.col("word").alias("small"), "n", F.col("component").alias("own")
    )
    other = placed.select("window_start", "post_id", F.col("word").alias("large"), F.col("n").alias("m"), "component")
    apart = rare.join(other, ["window_start", "post_id"]).where(
        "own != component AND (m > n OR (m = n AND large > small))"
    )
    return links.union(_sharing_half(apart.select("window_start", "small", "large", "n").distinct(), own))


def group_incidents(alerts: DataFrame, posts: DataFrame) -> DataFrame:
    """``alerts`` with ``incident_start``, ``incident_word`` and ``incident_alerts``.

    The first two name the incident by its earliest window and the smallest word in it; the last one
    counts its alerts. An alert without links is an incident of its own.
    """
    groups = connected_components(following_links(alerts).union(sharing_links(posts))).select(F.col("node.*"), "component")
    placed = materialize(alerts.join(groups, ALERT, "left").withColumn("component", F.coalesce("component", _alert())))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("incident_alerts"))
    return placed.join(sizes, "component").select(
        *alerts.columns, F.col("component.window_start").alias("incident_start"),
        F.col("component.word").alias("incident_word"), "incident_alerts",
    )
