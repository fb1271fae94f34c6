"""Apple feed reports: edits, feed overlap and reviews new in this crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import trim_whitespace


def edited_share(api: DataFrame) -> DataFrame:
    """Per app, share of distinct API reviews edited after posting."""
    one = (api.where(F.col("id").isNotNull())
           .groupBy("app_id", "id")
           .agg(F.any_value(F.struct(F.col("attributes.isEdited").alias("edited"),
                                     F.col("attributes.rating").alias("rating"))).alias("r")))
    edited = F.coalesce(F.col("r.edited"), F.lit(False))
    return one.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(edited, 1)).alias("n_edited"),
        (F.count(F.when(edited, 1)) / F.count(F.lit(1))).alias("edited_share"),
        F.avg(F.when(edited, F.col("r.rating"))).alias("edited_mean_rating"))


def apple_feed_overlap(api: DataFrame, web: DataFrame) -> DataFrame:
    """Reviews stored by both Apple feeds (same app, user, time and trimmed text).

    Each side is first reduced to counts per (app, user, time, text), so a
    review repeated on many rows never multiplies into pairs.
    """
    a = (api.select("app_id", F.col("attributes.userName").alias("user_name"),
                    F.col("attributes.date").alias("review_date"),
                    trim_whitespace("attributes.review").alias("text"))
         .where(F.col("app_id").isNotNull() & F.col("user_name").isNotNull()
                & F.col("review_date").isNotNull() & F.col("text").isNotNull())
         .groupBy("app_id", "user_name", "review_date", "text").agg(F.count(F.lit(1)).alias("n_api")))
    w = (web.select("app_id", "user_name", "review_date", trim_whitespace("review").alias("text"))
         .where(F.col("app_id").isNotNull() & F.col("user_name").isNotNull()
                & F.col("review_date").isNotNull() & F.col("text").isNotNull())
         .groupBy("app_id", "user_name", "review_date", "text").agg(F.count(F.lit(1)).alias("n_web")))
    return (a.join(w, ["app_id", "user_name", "review_date", "text"])
            .groupBy("app_id", "user_name", "review_date")
            .agg(F.sum("n_api").alias("n_api"), F.sum("n_web").alias("n_web")))


def new_apple_reviews(crawl_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Crawled API reviews whose (app, id) the stored API snapshot lacks."""
    known = stored.where(F.col("id").isNotNull()).select("app_id", "id").distinct()
    return (crawl_rows.where(F.col("id").isNotNull())
            .join(known, ["app_id", "id"], "left_anti")
            .groupBy("app_id", "id")
            .agg(F.max(F.struct(F.col("attributes.date").alias("review_date"),
                                F.col("attributes.rating").alias("rating"))).alias("r"))
            .select("app_id", "id", "r.review_date", "r.rating"))
