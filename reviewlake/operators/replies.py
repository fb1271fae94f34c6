"""Developer reply reports over the Apple API and Google snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import is_star_rating, parse_review_time, trim_whitespace, week_start
from reviewlake.operators.ranking import first_reaching, join_null_safe

_HOUR_MICROS = 3_600_000_000


def reply_facts(api: DataFrame, google: DataFrame) -> DataFrame:
    """(store, app_id, rating, replied, reply_text, review_time, reply_time, stamped_reply_time).

    `reply_time` counts only an actual reply (Google needs reply text);
    `stamped_reply_time` is the stored reply time whatever the text.
    """
    apple = api.select(
        F.lit("apple").alias("store"), "app_id",
        F.col("attributes.rating").alias("rating"),
        F.col("attributes.developerResponse").isNotNull().alias("replied"),
        F.col("attributes.developerResponse.body").alias("reply_text"),
        F.col("attributes.date").alias("review_time"),
        F.col("attributes.developerResponse.modified").alias("reply_time"),
        F.col("attributes.developerResponse.modified").alias("stamped_reply_time"))
    replied = F.col("replyContent").isNotNull()
    play = google.select(
        F.lit("google").alias("store"), "app_id",
        F.col("score").alias("rating"),
        replied.alias("replied"),
        F.col("replyContent").alias("reply_text"),
        parse_review_time("at").alias("review_time"),
        F.when(replied, parse_review_time("repliedAt")).alias("reply_time"),
        parse_review_time("repliedAt").alias("stamped_reply_time"))
    return apple.unionByName(play)


def reply_rate(api: DataFrame, google: DataFrame) -> DataFrame:
    """Per app: reviews, replied reviews, reply rate overall and among 1-2 star reviews."""
    low = F.col("rating").isin(1, 2)
    return reply_facts(api, google).groupBy("store", "app_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("replied"), 1)).alias("n_replied"),
        (F.count(F.when(F.col("replied"), 1)) / F.count(F.lit(1))).alias("reply_rate"),
        F.try_divide(F.count(F.when(low & F.col("replied"), 1)),
                     F.count(F.when(low, 1))).cast("double").alias("low_reply_rate"))


def _delay_hours() -> F.Column:
    return ((F.unix_micros("stamped_reply_time") - F.unix_micros("review_time"))
            / F.lit(float(_HOUR_MICROS)))


def reply_latency(api: DataFrame, google: DataFrame) -> DataFrame:
    """Per app: replies with a valid delay, median and 90th percentile delay in hours (exact)."""
    delays = (reply_facts(api, google)
              .where(F.col("stamped_reply_time").isNotNull() & F.col("review_time").isNotNull())
              .select("store", "app_id", _delay_hours().alias("delay"))
              .where(F.col("delay") >= 0))
    return first_reaching(delays, ["store", "app_id"], "delay", {"p50_hours": 0.5, "p90_hours": 0.9})


def reply_within_48h(api: DataFrame, google: DataFrame, hours: int = 48) -> DataFrame:
    """Weekly share of 1-2 star reviews answered within `hours`."""
    facts = reply_facts(api, google).where(
        F.col("rating").isin(1, 2) & F.col("review_time").isNotNull())
    micros = F.unix_micros("reply_time") - F.unix_micros("review_time")
    fast = F.col("replied") & micros.between(0, hours * _HOUR_MICROS)
    return (facts.groupBy("store", "app_id", week_start("review_time").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_low"),
                 F.count(F.when(fast, 1)).alias("n_fast"))
            .withColumn("fast_share", F.col("n_fast") / F.col("n_low")))


def reply_templates(api: DataFrame, google: DataFrame) -> DataFrame:
    """Reply texts per app (trimmed, case kept), with their share of the app's replies."""
    replies = (reply_facts(api, google).where(F.col("reply_text").isNotNull())
               .select("store", "app_id", trim_whitespace("reply_text").alias("reply_text")))
    counts = replies.groupBy("store", "app_id", "reply_text").agg(F.count(F.lit(1)).alias("n"))
    totals = replies.groupBy("store", "app_id").agg(F.count(F.lit(1)).alias("total"))
    return (join_null_safe(counts, totals, ["store", "app_id"])
            .select("store", "app_id", "reply_text", "n", (F.col("n") / F.col("total")).alias("share")))


def reply_effect_on_rating_trend(api: DataFrame, google: DataFrame) -> DataFrame:
    """Weekly mean rating of an app, counted from the week in which its developer
    first replied to a review of one or two stars.

    Reviews with and without a reply count alike. Apps without such a reply have no rows.
    """
    week = week_start("review_time")
    rated = F.when(is_star_rating("rating") & F.col("review_time").isNotNull(), F.col("rating"))
    weekly = reply_facts(api, google).groupBy("store", "app_id", week.alias("week")).agg(
        F.count(rated).alias("n"), F.avg(rated).alias("mean_rating"),
        F.min(F.when(F.col("rating").isin(1, 2), F.col("reply_time"))).alias("first_reply"))
    start = week_start(F.min("first_reply").over(Window.partitionBy("store", "app_id")))
    weeks = (F.datediff("week", "start") / 7).cast("int")
    return (weekly.withColumn("start", start).where("n > 0 AND start IS NOT NULL")
            .select("store", "app_id", "week", weeks.alias("weeks_from_start"), "n", "mean_rating"))
