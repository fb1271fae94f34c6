"""Conform the three feeds to the unified six-column review table.

One lazy plan: three projections over the scans, a store tag, UNION ALL by
column name, and text cleaning. Nothing shuffles; every row in gives one row
out, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import clean_review, parse_review_time, rating_to_int

COMMON_COLUMNS = ("review", "rating", "user_name", "review_date", "app_id")


def conform_apple_api(rows: DataFrame) -> DataFrame:
    """Lift review, rating, user name and date out of `attributes`."""
    return rows.select(
        F.col("attributes.review").alias("review"),
        F.col("attributes.rating").alias("rating"),
        F.col("attributes.userName").alias("user_name"),
        F.col("attributes.date").alias("review_date"),
        F.col("app_id"))


def conform_apple_web(rows: DataFrame) -> DataFrame:
    """Cast the text rating leniently to int and drop the title."""
    return rows.select(
        F.col("review"),
        rating_to_int("rating").alias("rating"),
        F.col("user_name"),
        F.col("review_date"),
        F.col("app_id"))


def conform_google(rows: DataFrame) -> DataFrame:
    """Rename the Google fields and parse the review time as UTC."""
    return rows.select(
        F.col("content").alias("review"),
        F.col("score").alias("rating"),
        F.col("userName").alias("user_name"),
        parse_review_time("at").alias("review_date"),
        F.col("app_id"))


def tag_store(rows: DataFrame, label: str) -> DataFrame:
    return rows.withColumn("store", F.lit(label))


def union_apple_feeds(api: DataFrame, web: DataFrame) -> DataFrame:
    return api.unionByName(web)


def union_stores(apple: DataFrame, google: DataFrame) -> DataFrame:
    return apple.unionByName(google)


def clean_reviews(rows: DataFrame) -> DataFrame:
    """Clean only the review column; other columns keep their case."""
    return rows.withColumn("review", clean_review("review"))


def unify(api: DataFrame, web: DataFrame, google: DataFrame, clean: bool = True) -> DataFrame:
    """The unified review table from the three feeds' rows."""
    apple = tag_store(union_apple_feeds(conform_apple_api(api), conform_apple_web(web)), "apple")
    both = union_stores(apple, tag_store(conform_google(google), "google"))
    both = clean_reviews(both) if clean else both
    return both.select(*schemas.UNIFIED_COLUMNS)


def google_reviews(google: DataFrame, clean: bool = True) -> DataFrame:
    """Unified rows of the Google feed alone."""
    rows = tag_store(conform_google(google), "google")
    rows = clean_reviews(rows) if clean else rows
    return rows.select(*schemas.UNIFIED_COLUMNS)
