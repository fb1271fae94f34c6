"""Single-operator jobs: each building block run alone over the whole input tables.

They expose the scans, writers, projections, unions and column functions that
the end-to-end jobs compose, so each can be run, timed and checked by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.functions import (
    clean_review,
    format_review_time,
    next_offset,
    parse_review_time,
    rating_from_label,
    rating_to_int,
    strip_punctuation,
)
from reviewlake.operators import conform, crawl
from reviewlake.operators.targets import keep_ok_responses as keep_ok
from reviewlake.plans.ingest import SERVING_TABLE, apple_api_rows
from reviewlake.plans.reviews import open_tables, reviews_of, store_snapshots
from reviewlake.sinks.tables import overwrite_table as publish_table
from reviewlake.sinks.tables import read_reviews_table
from reviewlake.sources import captures as capture_source
from reviewlake.sources import snapshots as snapshot_source
from reviewlake.sources.web_pages import extract_web_reviews as web_cards


def _stored(spark: SparkSession, tables_dir: str) -> str:
    root = session.new_run_folder(spark, "snapshots")
    store_snapshots(open_tables(spark, tables_dir), root)
    return root


def scan_apple_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple API snapshots stored as JSON and scanned back with the nested schema."""
    return snapshot_source.scan_apple_api(spark, _stored(spark, tables_dir))


def scan_apple_web(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple web snapshots stored as JSON and scanned back (rating still text)."""
    return snapshot_source.scan_apple_web(spark, _stored(spark, tables_dir))


def scan_google(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google snapshots stored as JSON and scanned back (times still text)."""
    return snapshot_source.scan_google(spark, _stored(spark, tables_dir))


def write_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three snapshot tables written per app, read back as (feed, app_id, reviews)."""
    root = _stored(spark, tables_dir)
    feeds = snapshot_source.scan_snapshots(spark, root)
    return crawl.review_counts(feeds)


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified table published whole as reviews.all_reviews and read back."""
    publish_table(reviews_of(open_tables(spark, tables_dir)), SERVING_TABLE,
                  session.new_run_folder(spark, "warehouse"))
    return read_reviews_table(spark, SERVING_TABLE)


def unnest_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One API row per review element of every successful, parseable API page."""
    return apple_api_rows(open_tables(spark, tables_dir).captures)


def extract_web_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One web row per review card of every successful web page."""
    caps = open_tables(spark, tables_dir).captures
    return web_cards(keep_ok(caps.where(F.col("feed") == schemas.APPLE_WEB)))


def stamp_google_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched Google records with text times and their app attached."""
    return capture_source.stamp_google_records(open_tables(spark, tables_dir).play_records)


def keep_ok_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures with HTTP status 200 (body left out)."""
    return keep_ok(open_tables(spark, tables_dir).captures).drop("body")


def full_page_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored API rows from full pages that have a next page."""
    return crawl.full_page_reviews(open_tables(spark, tables_dir).appstore_api_reviews)


def conform_apple_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_apple_api(open_tables(spark, tables_dir).appstore_api_reviews)


def conform_apple_web(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_apple_web(open_tables(spark, tables_dir).appstore_web_reviews)


def conform_google(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_google(open_tables(spark, tables_dir).play_reviews)


def tag_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google rows conformed and tagged with their store."""
    return conform.tag_store(conform.conform_google(open_tables(spark, tables_dir).play_reviews), "google")


def union_apple_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return conform.union_apple_feeds(conform.conform_apple_api(t.appstore_api_reviews),
                                     conform.conform_apple_web(t.appstore_web_reviews))


def union_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores' conformed rows, tagged, before cleaning."""
    t = open_tables(spark, tables_dir)
    return conform.unify(t.appstore_api_reviews, t.appstore_web_reviews, t.play_reviews, clean=False)


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.unify(*[open_tables(spark, tables_dir).snapshot(f) for f in schemas.FEEDS],
                         clean=False).select("store", "app_id", F.col("review").alias("text"))


def strip_punctuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review text and the text with the cleaning punctuation deleted."""
    return _texts(spark, tables_dir).select("text", strip_punctuation("text").alias("stripped"))


def lowercase_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review text and its cleaned (stripped, lowercased) form."""
    return _texts(spark, tables_dir).select("text", clean_review("text").alias("review"))


def parse_review_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Google review times and their parsed value (NULL when malformed)."""
    return open_tables(spark, tables_dir).play_reviews.select(
        "at", parse_review_time("at").alias("review_time"))


def format_review_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched Google review times and their stored text form."""
    return open_tables(spark, tables_dir).play_records.select(
        "at", format_review_time("at").alias("at_text"))


def rating_from_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating labels of stored web reviews and the text before the first space."""
    return open_tables(spark, tables_dir).appstore_web_reviews.select(
        "rating", rating_from_label("rating").alias("label_rating"))


def rating_to_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text ratings of stored web reviews and their lenient integer value."""
    return open_tables(spark, tables_dir).appstore_web_reviews.select(
        "rating", rating_to_int("rating").alias("rating_int"))


def next_offset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-page links of API pages and the cursor they carry."""
    pages = capture_source.parse_api_pages(open_tables(spark, tables_dir).captures)
    return pages.select("app_id", "page_no", F.col("page.next").alias("next"),
                        next_offset("page.next").alias("offset"))
