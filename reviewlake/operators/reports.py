"""Dashboard reports over the unified review table.

Every report is a grouped aggregation with map-side partial aggregation, so a
store or app holding much of the data adds work to many tasks rather than one.
Windows only run over already-aggregated per-app day/month/version rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import is_star_rating, month_start, tokenize, trim_whitespace, utc_day, week_start
from reviewlake.operators.ranking import join_null_safe

APP = ["store", "app_id"]


def _low():
    return F.col("rating").isin(1, 2)


def _star():
    return is_star_rating("rating")


def _star_rating():
    return F.when(_star(), F.col("rating"))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per (store, app, rating) and their share of the app's rows."""
    counts = reviews.groupBy("store", "app_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*APP).agg(F.sum("n").alias("total"))
    return (join_null_safe(counts, totals, APP)
            .select("store", "app_id", "rating", "n", (F.col("n") / F.col("total")).alias("share")))


def app_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per app: rows, rated rows, mean rating, low-rating share, first and last review."""
    return reviews.groupBy(*APP).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(_star_rating()).alias("n_rated"),
        F.avg(_star_rating()).alias("mean_rating"),
        F.try_divide(F.count(F.when(_low(), 1)), F.count(_star_rating())).cast("double").alias("low_share"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"))


def _daily(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy("store", "app_id", utc_day("review_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(_star_rating()).alias("rating_sum"),
                 F.count(_star_rating()).alias("n_rated"),
                 F.count(F.when(_low(), 1)).alias("n_low")))


def daily_rating_trend(reviews: DataFrame) -> DataFrame:
    """Rows and mean rating per app and UTC day."""
    return _daily(reviews).select(
        "store", "app_id", "day", "n",
        F.try_divide(F.col("rating_sum"), F.col("n_rated")).cast("double").alias("mean_rating"))


def rolling_rating_7d(reviews: DataFrame) -> DataFrame:
    """Trailing seven-day rows and mean rating for every day an app has reviews."""
    daily = _daily(reviews).withColumn("day_no", F.unix_date("day"))
    w = Window.partitionBy(*APP).orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "store", "app_id", "day",
        F.sum("n").over(w).alias("n_7d"),
        F.try_divide(F.sum("rating_sum").over(w), F.sum("n_rated").over(w)).cast("double").alias("mean_7d"))


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Rows per store and month, with the previous calendar month's rows."""
    monthly = (reviews.where(F.col("review_date").isNotNull())
               .groupBy("store", month_start("review_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    prev = monthly.select("store", F.add_months("month", 1).alias("month"), F.col("n").alias("prev"))
    first = monthly.groupBy("store").agg(F.min("month").alias("first_month"))
    out = join_null_safe(join_null_safe(monthly, prev, ["store", "month"], "left"), first, ["store"])
    return out.select("store", "month", "n",
                      F.when(F.col("month") == F.col("first_month"), F.lit(None).cast("long"))
                      .otherwise(F.coalesce("prev", F.lit(0))).alias("prev_n"))


def store_comparison(reviews: DataFrame) -> DataFrame:
    """Per store: rows, apps, mean rating, mean review length, share of empty reviews."""
    return reviews.groupBy("store").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("app_id").alias("n_apps"),
        F.avg(_star_rating()).alias("mean_rating"),
        F.avg(F.length("review")).alias("mean_chars"),
        (F.count(F.when(F.coalesce(F.col("review") == "", F.lit(True)), 1))
         / F.count(F.lit(1))).alias("empty_share"))


def weekly_low_rating_share(reviews: DataFrame) -> DataFrame:
    """Rated rows and share rated 1-2 per app and week (Monday)."""
    return (reviews.where(F.col("review_date").isNotNull() & _star())
            .groupBy("store", "app_id", week_start("review_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_rated"),
                 (F.count(F.when(_low(), 1)) / F.count(F.lit(1))).alias("low_share")))


def review_bursts(reviews: DataFrame, min_reviews: int = 10, factor: float = 3.0,
                  days: int = 28) -> DataFrame:
    """Days with at least `min_reviews` rows and more than `factor` times the
    mean of the previous `days` days (missing days count as zero)."""
    daily = _daily(reviews).withColumn("day_no", F.unix_date("day"))
    w = Window.partitionBy(*APP).orderBy("day_no").rangeBetween(-days, -1)
    first = Window.partitionBy(*APP)
    out = daily.select(
        "*",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(days))).alias("baseline"),
        F.min("day_no").over(first).alias("first_day"))
    return (out.where((F.col("first_day") <= F.col("day_no") - days)
                      & (F.col("n") >= min_reviews)
                      & (F.col("n") > F.col("baseline") * factor))
            .select("store", "app_id", "day", "n", "baseline",
                    F.try_divide(F.col("n_low"), F.col("n_rated")).cast("double").alias("low_share")))


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per app: review length in characters and tokens, and length of low ratings."""
    r = reviews.where(F.col("review").isNotNull()).select(
        "store", "app_id", "rating", F.length("review").alias("chars"),
        F.size(tokenize("review")).alias("words"))
    return r.groupBy(*APP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("chars").alias("mean_chars"),
        F.max("chars").cast("long").alias("max_chars"),
        F.avg("words").alias("mean_words"),
        F.avg(F.when(_low(), F.col("chars"))).alias("low_mean_chars"))


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct reviewer names per app."""
    return (reviews.where(F.col("user_name").isNotNull())
            .groupBy(*APP).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.approx_count_distinct("user_name", rsd).alias("approx_users")))


def approx_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of review length (characters) per store."""
    q = F.percentile_approx(F.length("review"), [0.25, 0.5, 0.75], accuracy)
    return (reviews.where(F.col("review").isNotNull()).groupBy("store").agg(q.alias("q"))
            .select("store", F.col("q")[0].cast("int").alias("q25"),
                    F.col("q")[1].cast("int").alias("q50"), F.col("q")[2].cast("int").alias("q75")))


def quarantine_rule(reviews: DataFrame, latest: str = "2025-01-05 00:00:00") -> DataFrame:
    """Unified rows with the first failed rule: 'app', 'rating', 'date', 'text' or NULL."""
    reason = (F.when(F.coalesce(F.col("app_id") == "", F.lit(True)), "app")
              .when(~_star(), "rating")
              .when(F.coalesce(F.col("review_date") > F.lit(latest).cast("timestamp"), F.lit(True)), "date")
              .when(F.coalesce(trim_whitespace("review") == "", F.lit(True)), "text"))
    return reviews.withColumn("reason", reason)


# Lowercase letters that Vietnamese uses and other Latin alphabets of the stores do
# not: đ, the vowels with breve or horn, and those with a hook, a dot or two marks.
VIETNAMESE_LETTERS = (
    "ăđơư"
    "ạảấầẩẫậắằẳẵặ"
    "ẹẻẽếềểễệ"
    "ịỉ"
    "ọỏốồổỗộớờởỡợ"
    "ụủứừửữự"
    "ỵỷỹ"
    r"\x{306}\x{309}\x{31B}\x{323}"  # breve, hook, horn and dot below, written as marks of their own
)


def language_of_review() -> F.Column:
    """'vi' when the cleaned text holds a letter or mark that only Vietnamese uses,
    'en' when its letters are all ASCII, 'other' for texts with other letters, NULL
    without letters."""
    text = F.col("review")
    return (F.when(text.rlike(f"[{VIETNAMESE_LETTERS}]"), "vi")
            .when(text.rlike(r"[a-z]") & ~text.rlike(r"[\p{L}&&[^\x00-\x7F]]|\p{M}"), "en")
            .when(text.rlike(r"\p{L}"), "other"))


def review_language_mix(reviews: DataFrame) -> DataFrame:
    """Per app and week: reviews with letters, and the share written in Vietnamese,
    in plain English letters, or in other scripts."""
    lang = language_of_review()
    dated = reviews.where(F.col("review_date").isNotNull()).select(
        "store", "app_id", week_start("review_date").alias("week"), lang.alias("lang"))
    return (dated.where(F.col("lang").isNotNull())
            .groupBy("store", "app_id", "week")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("lang") == "vi").cast("double")).alias("vi_share"),
                 F.avg((F.col("lang") == "en").cast("double")).alias("en_share"),
                 F.avg((F.col("lang") == "other").cast("double")).alias("other_share")))
