"""Decide which URLs to crawl or keep: host rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path.  It is trained on a small labelled table of URLs; :data:`SEED_URLS` is
one to start from.

Only built-in Spark expressions and Spark's own model training are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14
BLOCK_PROBABILITY = 0.6


class Rule(NamedTuple):
    """Applies to ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Invented URLs of unwanted and of ordinary sites.
SEED_URLS = {
    BLOCK: """
        casino-win.test/play casino-royal.test/slots online-casino.test/bonus free-bets.test/today
        best-bets.test/odds sports-betting.test/live poker-room.test/join lucky-slots.test/spin
        jackpot-win.test/now lottery-win.test/claim cheap-pills.test/order pills-shop.test/buy
        online-pharmacy.test/viagra cheap-meds.test/cialis diet-pills.test/offer adult-x.test/videos
        adult-video.test/watch xxx-tube.test/free porn-hub.test/hd sex-cams.test/live
        hot-escorts.test/city adult-dating.test/chat spam-farm.test/page link-farm.test/links
        seo-spam.test/backlinks buy-followers.test/cheap ads-track.test/click ad-server.test/banner
        track-click.test/redirect pop-ads.test/show click-tracker.test/pixel adserver-track.test/imp
        free-crack.test/keygen warez-download.test/serial torrent-crack.test/full
        malware-host.test/setup phish-login.test/verify fake-rolex.test/replica
        payday-loans.test/apply quick-cash.test/loan get-rich.test/crypto free-iphone.test/winner
        www.casino-bonus.test/free blog.cheap-viagra.test/buy m.adult-cams.test/live
        www.spam-links.test/seo m.free-betting.test/tips blog.ads-click.test/track
    """.split(),
    ALLOW: """
        news-daily.test/world city-library.test/books open-science.test/papers weather.test/today
        history-museum.test/visit garden-notes.test/roses cooking-at-home.test/bread
        travel-diary.test/norway physics-forum.test/optics school-board.test/agenda
        town-council.test/minutes hiking-trails.test/alps music-archive.test/bach
        film-review.test/drama code-docs.test/python data-guide.test/tables health-advice.test/sleep
        bird-watch.test/spring art-gallery.test/prints chess-club.test/openings
        railway-times.test/north farm-market.test/cheese astronomy.test/planets
        language-school.test/french tennis-club.test/courts bike-repair.test/brakes
        poetry-corner.test/autumn law-review.test/cases university.test/courses
        hospital.test/departments theatre.test/season newspaper.test/opinion
        encyclopedia.test/rivers recipes.test/soup letters.test/archive thought.test/essays
        other-stories.test/three then-and-now.test/there research-institute.test/energy
        engineering.test/bridges www.national-park.test/maps www.teachers.test/lessons
        blog.woodwork.test/chairs blog.thinking.test/notes m.timetable.test/bus
        m.reader.test/novels www.threads.test/knitting blog.nature.test/forest
    """.split(),
}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` text and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        said = F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        found = F.when(fits, said).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with where it stands."""

    def of(text: Column, mark: str, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    # The last label (.com) says nothing about the content.
    name = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.concat(*[of(t, m, n) for n in GRAM_SIZES for t, m in ((name, "h"), (path, "p"))])


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` with n-gram counts of its ``host`` and ``path`` in ``features``."""
    grams = urls.withColumn("grams", _grams(F.col("host"), F.col("path")))
    hashing = HashingTF(numFeatures=BUCKETS, inputCol="grams", outputCol="features", binary=True)
    return hashing.transform(grams).drop("grams")


def seed_table(spark: SparkSession) -> DataFrame:
    """The labelled URLs to start from: ``url`` and ``verdict``."""
    tables = [
        spark.range(1).select(
            F.explode(F.array(*[F.lit(f"https://{url}") for url in urls])).alias("url"),
            F.lit(verdict).alias("verdict"),
        )
        for verdict, urls in SEED_URLS.items()
    ]
    return tables[0].unionByName(tables[1])


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on ``url`` and ``verdict``; rows with another verdict or none are left out."""
    host, path = url_parts(F.col("url"))
    known = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        host.alias("host"),
        path.alias("path"),
        (F.col("verdict") == BLOCK).cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.05, maxIter=60, standardization=False).fit(_features(known))


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Per row: id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest rule that fits decides; without one, the model trained on
    ``labelled`` does.  A null URL or one without ``://`` has an empty host and
    path, fits no rule and is allowed.  Repeated rows stay repeated.
    """
    model = train_url_model(labelled)
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    scored = model.transform(_features(parts))
    risk = F.when(F.col("host") == "", 0.0).otherwise(
        F.get(vector_to_array("probability"), F.lit(1))
    )
    said = F.when(F.col("risk") >= BLOCK_PROBABILITY, BLOCK).otherwise(ALLOW)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select(id_col, "host", "path", rule.alias("found"), risk.alias("risk")).select(
        id_col,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", said).alias("verdict"),
        F.col("risk").alias("block_probability"),
    )
