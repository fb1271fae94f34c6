"""Report, term-statistics, model and audit jobs over the input tables.

Each job takes (spark, tables_dir), reads the tables it needs from Parquet
(with column pruning and filter pushdown), and returns the result DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.functions import default_stop_words
from reviewlake.operators import apple, audience, crawl, google, history, models, recrawl, replies, reports, reviewers
from reviewlake.operators import sampling, search, shifts, similarity, terms
from reviewlake.operators.targets import select_target_inputs
from reviewlake.plans.ingest import apple_api_rows
from reviewlake.plans.reviews import open_tables, reviews_of
from reviewlake.sinks.tables import replace_partitions, replace_table

# Latest review time accepted for reporting (the crawl date).
LATEST_VALID_REVIEW = "2025-01-05 00:00:00"

# When the stored Google snapshot and this fetch were crawled.
STORED_CRAWL, THIS_CRAWL = "2025-01-03 00:00:00", "2025-01-05 00:00:00"

HISTORY_TABLE = "reviews.review_history"
DAILY_REVIEWERS_TABLE = "reviews.daily_reviewers"
SEARCH_INDEX = "reviews.search"

# A week, four weeks, a year, and all time.
PERIODS = ((dt.date(2024, 12, 29), dt.date(2025, 1, 4)), (dt.date(2024, 12, 8), dt.date(2025, 1, 4)),
           (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2017, 1, 1), dt.date(2025, 1, 5)))

SEARCHES = ("login error", "battery drain", "lag server", "mất tiền")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_of(open_tables(spark, tables_dir))


def _stop(spark: SparkSession) -> list[str]:
    return default_stop_words(spark)


# ---- dashboards over the unified table -------------------------------------------------

def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rating_distribution(_reviews(spark, tables_dir))


def app_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.app_rating_summary(_reviews(spark, tables_dir))


def daily_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_rating_trend(_reviews(spark, tables_dir))


def rolling_rating_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_rating_7d(_reviews(spark, tables_dir))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_review_volume(_reviews(spark, tables_dir))


def store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_comparison(_reviews(spark, tables_dir))


def weekly_low_rating_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_low_rating_share(_reviews(spark, tables_dir))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_bursts(_reviews(spark, tables_dir))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_length_stats(_reviews(spark, tables_dir))


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_reviewers(_reviews(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_length_quantiles(_reviews(spark, tables_dir))


def quarantine_invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unified rows failing a reporting rule to reviews.quarantine; return them."""
    checked = reports.quarantine_rule(_reviews(spark, tables_dir), LATEST_VALID_REVIEW)
    replace_table(checked.where(F.col("reason").isNotNull()), "reviews.quarantine",
                  session.new_run_folder(spark, "warehouse"))
    return spark.table("reviews.quarantine").select(*schemas.UNIFIED_COLUMNS, "reason")


# ---- reviewers ---------------------------------------------------------------------------

def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.dedup_reviews(_reviews(spark, tables_dir))


def repeat_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.repeat_reviewers(reviewers.dedup_reviews(_reviews(spark, tables_dir)))


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.top_reviewers(_reviews(spark, tables_dir))


def similar_audience_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.similar_audience_apps(_reviews(spark, tables_dir))


def review_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.review_rings(_reviews(spark, tables_dir))


def sample_for_labeling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_for_labeling(_reviews(spark, tables_dir))


# ---- terms -------------------------------------------------------------------------------

def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.tokenize_reviews(_reviews(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.term_frequencies(_reviews(spark, tables_dir), _stop(spark))


def fold_plurals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.fold_plurals(terms.term_frequencies(_reviews(spark, tables_dir), _stop(spark)))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.collocations(_reviews(spark, tables_dir), _stop(spark)).select("term", "n", "score")


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.top_terms(_reviews(spark, tables_dir), _stop(spark), k=200)


def top_terms_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.top_terms(_reviews(spark, tables_dir), _stop(spark), k=50,
                           group_cols=["store", "app_id"])


def term_frequencies_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.term_frequencies_by_app(_reviews(spark, tables_dir), _stop(spark))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.bigram_counts(_reviews(spark, tables_dir))


def distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_app = terms.term_frequencies_by_app(_reviews(spark, tables_dir), _stop(spark))
    return terms.distinctive_terms(by_app, k=20)


def weekly_term_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.weekly_term_trend(_reviews(spark, tables_dir), _stop(spark), k=100)


def keyword_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.keyword_mentions(_reviews(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.heavy_hitter_terms(_reviews(spark, tables_dir), _stop(spark), k=100)


# ---- models ------------------------------------------------------------------------------

def rating_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return models.rating_from_text(models.rating_examples(t.play_reviews, t.appstore_api_reviews))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.review_topics(_reviews(spark, tables_dir), _stop(spark))


def review_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.review_clusters(_reviews(spark, tables_dir))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_reviews(open_tables(spark, tables_dir).play_reviews)


# ---- Google snapshot and fetch -------------------------------------------------------------

def version_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.version_ratings(open_tables(spark, tables_dir).play_reviews)


def version_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.version_regressions(open_tables(spark, tables_dir).play_reviews)


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.version_adoption(open_tables(spark, tables_dir).play_reviews)


def helpfulness_weighted_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.helpfulness_weighted_rating(open_tables(spark, tables_dir).play_reviews)


def most_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.most_helpful_reviews(open_tables(spark, tables_dir).play_reviews)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.newest_first(open_tables(spark, tables_dir).play_reviews)


def unanswered_low_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.unanswered_low_ratings(open_tables(spark, tables_dir).play_reviews)


def time_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.time_parse_audit(open_tables(spark, tables_dir).play_reviews)


def new_google_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return google.new_google_reviews(t.play_reviews, t.play_records)


def changed_google_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return google.changed_google_reviews(t.play_reviews, t.play_records)


def vanished_google_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return google.vanished_google_reviews(t.play_reviews, t.play_records)


def upsert_google_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this fetch into the stored reviews, keep the result as reviews.google_history."""
    t = open_tables(spark, tables_dir)
    merged = google.upsert_google_history(t.play_reviews, t.play_records)
    replace_table(merged, "reviews.google_history", session.new_run_folder(spark, "warehouse"))
    return spark.table("reviews.google_history")


def score_change_after_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return google.score_change_after_reply(t.play_reviews, t.play_records)


# ---- replies -----------------------------------------------------------------------------

def reply_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return replies.reply_rate(t.appstore_api_reviews, t.play_reviews)


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return replies.reply_latency(t.appstore_api_reviews, t.play_reviews)


def reply_within_48h(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return replies.reply_within_48h(t.appstore_api_reviews, t.play_reviews)


def reply_effect_on_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return replies.reply_effect_on_rating_trend(t.appstore_api_reviews, t.play_reviews)


def reply_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return replies.reply_templates(t.appstore_api_reviews, t.play_reviews)


# ---- Apple feeds ---------------------------------------------------------------------------

def edited_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apple.edited_share(open_tables(spark, tables_dir).appstore_api_reviews)


def apple_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return apple.apple_feed_overlap(t.appstore_api_reviews, t.appstore_web_reviews)


def new_apple_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return apple.new_apple_reviews(apple_api_rows(t.captures), t.appstore_api_reviews)


def max_backed_up_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.max_backed_up_offset(open_tables(spark, tables_dir).appstore_api_reviews)


# ---- crawl audits --------------------------------------------------------------------------

def short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.short_pages(open_tables(spark, tables_dir).captures)


def crawl_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.crawl_outcomes(open_tables(spark, tables_dir).captures)


def broken_cursor_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.broken_cursor_chains(open_tables(spark, tables_dir).captures)


def quarantine_bad_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set failing captures aside in a quarantine folder; return them read back."""
    path = session.new_run_folder(spark, "quarantine")
    crawl.quarantine_bad_captures(open_tables(spark, tables_dir).captures, path)
    return spark.read.parquet(path).select("feed", "app_id", "country", "page_no", "status", "reason")


def select_target_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return select_target_inputs(t.target_apps, t.captures, t.play_records)


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return crawl.review_counts({feed: t.snapshot(feed) for feed in schemas.FEEDS})


def target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return crawl.target_coverage(t.target_apps, t.appstore_api_reviews, t.appstore_web_reviews,
                                 t.play_reviews)


def review_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_language_mix(_reviews(spark, tables_dir))


def version_keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return google.version_keyword_share(open_tables(spark, tables_dir).play_reviews)


def emerging_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.emerging_complaints(_reviews(spark, tables_dir), _stop(spark))


def rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.rating_shifts(_reviews(spark, tables_dir))


def recrawl_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return recrawl.recrawl_queue(t.target_apps, t.captures, t.play_records)


def fill_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.fill_review_versions(open_tables(spark, tables_dir).play_reviews)


def review_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Start reviews.review_history with the stored crawl, add this one, and return the table."""
    t = open_tables(spark, tables_dir)
    warehouse = warehouse or session.new_run_folder(spark, "warehouse")
    replace_table(spark.createDataFrame([], history.HISTORY), HISTORY_TABLE, warehouse)
    for rows, time in ((t.play_reviews, STORED_CRAWL), (t.play_records, THIS_CRAWL)):
        add_crawl_to_history(history.crawled_reviews(rows), time, warehouse)
    return spark.table(HISTORY_TABLE)


def add_crawl_to_history(crawl: DataFrame, time: str, warehouse: str) -> None:
    """Add one crawl to the stored history; a crawl that it holds already changes nothing."""
    replace_table(history.add_crawl(crawl.sparkSession.table(HISTORY_TABLE), crawl, time), HISTORY_TABLE, warehouse)


def _monthly(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("month", F.date_format("day", "yyyy-MM"))


def add_daily_reviewers(reviews: DataFrame) -> None:
    """Add the days of `reviews` to reviews.daily_reviewers, in place of what it has of them.

    Reads stored summaries of the same months, but no earlier reviews.
    """
    new = session.materialize(_monthly(audience.daily_reviewers(reviews)), "daily-reviewers")
    stored = reviews.sparkSession.table(DAILY_REVIEWERS_TABLE).join(new.select("month").distinct(), "month", "left_semi")
    months = session.materialize(audience.with_new_days(stored, new), "daily-reviewers")
    replace_partitions(months, DAILY_REVIEWERS_TABLE, ("month",))


def reviewers_in_period(spark: SparkSession, tables_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS,
                        warehouse: str | None = None) -> DataFrame:
    """Summarise all reviews by day in reviews.daily_reviewers, and answer `periods` from that table."""
    summaries = _monthly(audience.daily_reviewers(_reviews(spark, tables_dir))).repartition("month")
    replace_table(summaries, DAILY_REVIEWERS_TABLE, warehouse or session.new_run_folder(spark, "warehouse"), partition_by=("month",))
    return audience.reviewers_in_periods(spark.table(DAILY_REVIEWERS_TABLE), periods)


def search_reviews(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, warehouse: str | None = None) -> DataFrame:
    """Index all distinct reviews, and answer `searches` from the index."""
    search.build_index(reviewers.dedup_reviews(_reviews(spark, tables_dir)), SEARCH_INDEX, warehouse or session.new_run_folder(spark, "warehouse"))
    return search.search(spark, SEARCH_INDEX, searches)
