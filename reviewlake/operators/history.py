"""Versions over time: every text a review has had, and the app version it was written about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import parse_review_time
from reviewlake.operators.google import version_ratings
from reviewlake.operators.ranking import join_null_safe

HISTORY = "reviewId string, app_id string, content string, score int, at timestamp, replyContent string, valid_from timestamp, valid_to timestamp"
_SHOWN = ("app_id", "content", "score", "at", "replyContent")
_COMPARED = ("content", "score", "replyContent")


def crawled_reviews(rows: DataFrame) -> DataFrame:
    """One row for each reviewId of a crawl: of several, the greatest in time, text, score, reply and app."""
    order = ("at", "content", "score", "replyContent", "app_id")
    at = F.col("at") if dict(rows.dtypes)["at"] == "timestamp" else parse_review_time("at")
    return (rows.where(F.col("reviewId").isNotNull()).withColumn("at", at)
            .groupBy("reviewId").agg(F.max(F.struct(*order)).alias("r")).select("reviewId", *[f"r.{c}" for c in _SHOWN]))


def add_crawl(history: DataFrame, crawl: DataFrame, time: str) -> DataFrame:
    """`history` after a crawl (`crawled_reviews`) made at `time`, such as "2025-01-03 00:00:00".

    A review whose text, score or reply differs from its open version gets a new one; the old
    one ends at `time`. So does that of a review that the crawl no longer shows, if the crawl
    fetched its app. History that already holds a crawl of this time or a later one stays as it is.
    """
    time = F.lit(time).cast("timestamp")
    if not history.where(F.greatest("valid_from", "valid_to") >= time).isEmpty():
        return history
    is_open = F.col("valid_to").isNull()
    apps = crawl.select(F.col("app_id").alias("fetched_app")).distinct()
    before = history.where(is_open).join(apps, F.col("app_id") == F.col("fetched_app"), "left")
    now = crawl.select("reviewId", F.struct(*_SHOWN).alias("now"))
    both = before.join(now, "reviewId", "full")
    same = F.lit(True)
    for c in _COMPARED:
        same &= F.col(c).eqNullSafe(F.col(f"now.{c}"))
    known, shown = F.col("valid_from").isNotNull(), F.col("now").isNotNull()
    ends = known & F.when(shown, ~same).otherwise(F.col("fetched_app").isNotNull())
    old = F.struct(*_SHOWN, "valid_from", F.when(ends, time).alias("valid_to"))
    new = F.struct(*[F.col(f"now.{c}").alias(c) for c in _SHOWN], time.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    versions = F.array_compact(F.array(F.when(known, old), F.when(shown & (~known | ~same), new)))
    changed = both.select("reviewId", F.explode(versions).alias("v")).select("reviewId", "v.*")
    return history.where(~is_open).unionByName(changed)


def fill_review_versions(stored: DataFrame) -> DataFrame:
    """Google reviews with the app version they are about: (reviewId, app_id, at_ts, score, version, inferred).

    A review that names no version gets the one current when it was written: of those first
    seen by then in reviews of the same app, the latest, of several the greatest by name. Each
    version is laid out over the days on which it was current, so reviews find it by app and
    day, and a frequent app is spread over many tasks.
    """
    rows = stored.withColumn("at_ts", parse_review_time("at")).select("reviewId", "app_id", "at_ts", "score", "appVersion")
    unnamed = F.col("appVersion").isNull() & F.col("at_ts").isNotNull()
    releases = (version_ratings(stored).where("first_at IS NOT NULL")
                .groupBy("app_id", "first_at").agg(F.max("appVersion").alias("version")))
    last_day = rows.where(unnamed).groupBy("app_id").agg(F.max(F.to_date("at_ts")).alias("last_day"))
    until = F.lead("first_at").over(Window.partitionBy("app_id").orderBy("first_at"))
    current = join_null_safe(releases.withColumn("until", until), last_day, ["app_id"])
    first, last = F.to_date("first_at"), F.least(F.to_date("until"), F.col("last_day"))
    days = (current.where(first <= last).withColumn("day", F.explode(F.sequence(first, last)))
            .select("app_id", "day", "version", "first_at", "until"))
    # A day has several versions if one was released on it; together they are few.
    by_day = days.groupBy("app_id", "day").agg(F.collect_list(F.struct("first_at", "until", "version")).alias("versions"))
    asked = join_null_safe(rows.where(unnamed).withColumn("day", F.to_date("at_ts")), by_day, ["app_id", "day"], "left")
    found = F.filter("versions", lambda v: (v["first_at"] <= F.col("at_ts")) & (v["until"].isNull() | (F.col("at_ts") < v["until"])))
    filled = asked.withColumn("version", F.get(found, F.lit(0))["version"])
    columns = ["reviewId", "app_id", "at_ts", "score", "version"]
    return (rows.where(~unnamed).select(*columns[:-1], F.col("appVersion").alias("version"), F.lit(False).alias("inferred"))
            .unionByName(filled.select(*columns, F.col("version").isNotNull().alias("inferred"))))
