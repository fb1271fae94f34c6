"""One full record for each real review, whichever feeds and crawls hold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import parse_review_time, rating_to_int, trim_whitespace

COLUMNS = ("store", "app_id", "review_id", "user_name", "title", "review", "rating", "review_date", "version", "reply", "replied_at")
_MATCH = ["app_id", "user_name", "review_date", "text"]


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _pick(rows: DataFrame, keys: list[str], first: tuple[str, ...] = ()) -> DataFrame:
    """For each key the row greatest in `first`, then review_date, review and the other columns, NULLs lowest."""
    order = [*first, "review_date", "review", *(c for c in COLUMNS if c not in ("review_date", "review"))]
    return (rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(F.struct(*order)).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in COLUMNS]))


def google_masters(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """One record for each reviewId, from the fetch if that holds it, else from the stored snapshot."""
    def conform(rows: DataFrame, is_fetch: bool, time) -> DataFrame:
        return rows.where(F.col("reviewId").isNotNull()).select(
            F.lit(is_fetch).alias("is_fetch"), F.lit("google").alias("store"), "app_id", F.col("reviewId").alias("review_id"),
            F.col("userName").alias("user_name"), _no_text().alias("title"), F.col("content").alias("review"), F.col("score").alias("rating"),
            time("at").alias("review_date"), F.col("appVersion").alias("version"), F.col("replyContent").alias("reply"),
            time("repliedAt").alias("replied_at"))

    rows = conform(stored, False, parse_review_time).unionByName(conform(fetched, True, F.col))
    return _pick(rows, ["review_id"], first=("is_fetch",))


def apple_masters(api: DataFrame, web: DataFrame) -> DataFrame:
    """One record for each review of the API feed, and those of web pages that this feed lacks."""
    known = api.where(F.col("id").isNotNull())
    reply = F.col("attributes.developerResponse")
    full = known.select(
        F.lit("apple").alias("store"), "app_id", F.col("id").alias("review_id"), F.col("attributes.userName").alias("user_name"),
        F.col("attributes.title").alias("title"), F.col("attributes.review").alias("review"), F.col("attributes.rating").alias("rating"),
        F.col("attributes.date").alias("review_date"), _no_text().alias("version"), reply["body"].alias("reply"), reply["modified"].alias("replied_at"))
    seen = known.select("app_id", F.col("attributes.userName").alias("user_name"), F.col("attributes.date").alias("review_date"),
                        trim_whitespace("attributes.review").alias("text"))
    cards = (web.withColumn("text", trim_whitespace("review")).join(seen, _MATCH, "left_anti")
             .select(F.lit("apple").alias("store"), "app_id", _no_text().alias("review_id"), "user_name", "title", "review",
                     rating_to_int("rating").alias("rating"), "review_date", _no_text().alias("version"), _no_text().alias("reply"),
                     F.lit(None).cast("timestamp").alias("replied_at")))
    return _pick(full, ["app_id", "review_id"]).unionByName(cards.distinct())


def review_master(stored: DataFrame, fetched: DataFrame, api: DataFrame, web: DataFrame) -> DataFrame:
    """Full records of both stores, texts as stored.

    Web reviews count as known if an API review with an id has the same app, user, time and
    text without outer white space. A column that a feed lacks is NULL.
    """
    return google_masters(stored, fetched).unionByName(apple_masters(api, web))
