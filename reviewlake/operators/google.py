"""Google Play reports and change detection between the stored snapshot and a fetch.

Repeated review ids are resolved with one grouped `max_by`/`max` per id
(partial aggregation), never by collecting an id's rows; comparisons between
the snapshot and the fetch are joins on reviewId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import (
    clean_review,
    is_star_rating,
    parse_review_time,
    tokenize,
    trim_whitespace,
    week_start,
)
from reviewlake.operators.ranking import add_position, join_null_safe, top_k_per_group


def _star_score():
    return is_star_rating("score")


def version_ratings(stored: DataFrame) -> DataFrame:
    """Rows, mean score and first review time per app version."""
    return (stored.where(F.col("appVersion").isNotNull())
            .groupBy("app_id", "appVersion")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(_star_score(), F.col("score"))).alias("mean_score"),
                 F.min(parse_review_time("at")).alias("first_at")))


def version_regressions(stored: DataFrame, min_reviews: int = 20, min_drop: float = 0.5) -> DataFrame:
    """Versions whose mean score is at least `min_drop` below the previous version's."""
    v = version_ratings(stored).where(
        (F.col("n") >= min_reviews) & F.col("first_at").isNotNull() & F.col("mean_score").isNotNull())
    w = Window.partitionBy("app_id").orderBy("first_at", "appVersion")
    v = v.select("app_id", "appVersion", "mean_score",
                 F.lag("appVersion").over(w).alias("prev_version"),
                 F.lag("mean_score").over(w).alias("prev_mean"))
    return (v.where(F.col("prev_mean") - F.col("mean_score") >= min_drop)
            .select("app_id", "appVersion", "prev_version", "prev_mean", "mean_score",
                    (F.col("prev_mean") - F.col("mean_score")).alias("drop")))


def version_adoption(stored: DataFrame) -> DataFrame:
    """Each app version's share of an app's reviews per week."""
    t = parse_review_time("at")
    counts = (stored.where(t.isNotNull())
              .groupBy("app_id", week_start(t).alias("week"), "appVersion")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("app_id", "week").agg(F.sum("n").alias("total"))
    return (join_null_safe(counts, totals, ["app_id", "week"])
            .select("app_id", "week", "appVersion", "n", (F.col("n") / F.col("total")).alias("share")))


def helpfulness_weighted_rating(stored: DataFrame) -> DataFrame:
    """Plain and helpful-vote-weighted mean score per app (weight 1 + votes)."""
    weight = 1 + F.coalesce(F.col("thumbsUpCount"), F.lit(0)).cast("long")
    return (stored.where(_star_score()).groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("score").alias("mean_score"),
                 (F.sum(weight * F.col("score")) / F.sum(weight)).alias("weighted_score")))


def most_helpful_reviews(stored: DataFrame, k: int = 10) -> DataFrame:
    """The k reviews per app with the most helpful votes."""
    votes = F.coalesce(F.col("thumbsUpCount"), F.lit(0))
    best = (stored.where(F.col("reviewId").isNotNull())
            .groupBy("reviewId")
            .agg(F.max(F.struct(votes.alias("thumbsUpCount"), F.col("content"),
                                F.col("score"), F.col("app_id"))).alias("r"))
            .select("reviewId", "r.*"))
    return (top_k_per_group(best, ["app_id"], [F.col("thumbsUpCount").desc(), F.col("reviewId").asc()], k)
            .select("app_id", "rank", "reviewId", "thumbsUpCount", "score", "content"))


def newest_first(stored: DataFrame) -> DataFrame:
    """Every stored Google review with its position in the app's newest-first list."""
    rows = stored.select("app_id", "reviewId", parse_review_time("at").alias("time"), "score")
    order = [F.col("time").desc_nulls_last(), F.col("reviewId").asc_nulls_last(),
             F.col("score").asc_nulls_last()]
    return add_position(rows, ["app_id"], order).select("app_id", "position", "reviewId", "time", "score")


def unanswered_low_ratings(stored: DataFrame) -> DataFrame:
    """One- and two-star reviews without a reply, oldest first per app."""
    at_ts = parse_review_time("at")
    no_reply = F.coalesce(trim_whitespace("replyContent") == "", F.lit(True))
    latest = (stored.where(F.col("score").isin(1, 2) & no_reply & F.col("reviewId").isNotNull())
              .groupBy("reviewId")
              .agg(F.max(F.struct(at_ts.alias("at_ts"), F.col("content"), F.col("score"),
                                  F.col("app_id"))).alias("r"))
              .select("reviewId", "r.*"))
    order = [F.col("at_ts").asc_nulls_last(), F.col("reviewId").asc()]
    return (add_position(latest, ["app_id"], order)
            .select("app_id", F.col("position").cast("int").alias("position"), "reviewId", "score",
                    "at_ts", "content"))


def time_parse_audit(stored: DataFrame) -> DataFrame:
    """Per app: stored review/reply times that are missing or fail to parse."""
    at_bad = F.col("at").isNotNull() & parse_review_time("at").isNull()
    reply_bad = F.col("repliedAt").isNotNull() & parse_review_time("repliedAt").isNull()
    return stored.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("at").isNull(), 1)).alias("at_null"),
        F.count(F.when(at_bad, 1)).alias("at_bad"),
        F.count(F.when(reply_bad, 1)).alias("reply_bad"),
        F.min(F.when(at_bad, F.col("at"))).alias("example"))


def new_google_reviews(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched review ids the stored snapshot does not hold."""
    ids = stored.where(F.col("reviewId").isNotNull()).select("reviewId").distinct()
    return (fetched.where(F.col("reviewId").isNotNull())
            .join(ids, "reviewId", "left_anti")
            .groupBy("reviewId")
            .agg(F.max(F.struct("at", "score", "app_id")).alias("r"))
            .select("reviewId", "r.app_id", "r.at", "r.score"))


def changed_google_reviews(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Reviews whose text or score differs between a stored and a fetched row."""
    old = (stored.where(F.col("reviewId").isNotNull())
           .select("reviewId", "app_id", F.col("content").alias("old_content"),
                   F.col("score").alias("old_score")).distinct())
    new = (fetched.where(F.col("reviewId").isNotNull())
           .select("reviewId", F.col("content").alias("new_content"),
                   F.col("score").alias("new_score")).distinct())
    pairs = old.join(new, "reviewId")
    same = (F.col("old_content").eqNullSafe(F.col("new_content"))
            & F.col("old_score").eqNullSafe(F.col("new_score")))
    return (pairs.where(~same).groupBy("reviewId")
            .agg(F.max(F.struct("new_content", "new_score", "old_content", "old_score", "app_id")).alias("p"))
            .select("reviewId", "p.app_id", "p.old_score", "p.new_score", "p.old_content", "p.new_content"))


def vanished_google_reviews(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored reviews of fetched apps that the fetch no longer returns."""
    apps = fetched.select("app_id").distinct()
    ids = fetched.where(F.col("reviewId").isNotNull()).select("reviewId").distinct()
    return (stored.where(F.col("reviewId").isNotNull())
            .join(apps, "app_id", "left_semi")
            .join(ids, "reviewId", "left_anti")
            .groupBy("reviewId").agg(F.min("app_id").alias("app_id")))


HISTORY_COLUMNS = ("reviewId", "app_id", "userName", "content", "score", "thumbsUpCount", "at",
                   "replyContent", "appVersion")


def upsert_google_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Newest version of every review id: fetched rows win over stored ones.

    `stored` has `at` as text (parsed here) or as a timestamp (an earlier
    history); `fetched` has typed times.
    """
    payload = [c for c in HISTORY_COLUMNS if c not in ("reviewId", "at")]
    at_stored = (parse_review_time("at") if dict(stored.dtypes)["at"] == "string"
                 else F.col("at"))
    s = stored.where(F.col("reviewId").isNotNull()).withColumn("at", at_stored)
    f = fetched.where(F.col("reviewId").isNotNull())
    fetched_best = (f.groupBy("reviewId")
                    .agg(F.max(F.struct("at", "content", "score", *[c for c in payload if c not in ("content", "score")])).alias("r"))
                    .select("reviewId", *[F.col("r." + c) for c in HISTORY_COLUMNS if c != "reviewId"],
                            F.lit("fetch").alias("source")))
    stored_best = (s.join(f.select("reviewId").distinct(), "reviewId", "left_anti")
                   .groupBy("reviewId")
                   .agg(F.max(F.struct("at", "content", *[c for c in payload if c != "content"])).alias("r"))
                   .select("reviewId", *[F.col("r." + c) for c in HISTORY_COLUMNS if c != "reviewId"],
                           F.lit("stored").alias("source")))
    return fetched_best.unionByName(stored_best).select(*HISTORY_COLUMNS, "source")


def score_change_after_reply(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per app, how scores of replied reviews moved between the snapshot and the fetch."""
    old = (stored.where(F.col("reviewId").isNotNull() & F.col("replyContent").isNotNull() & _star_score())
           .groupBy("reviewId")
           .agg(F.min(F.struct(F.col("score").alias("old"), F.col("app_id"))).alias("o"))
           .select("reviewId", "o.old", "o.app_id"))
    new = (fetched.where(F.col("reviewId").isNotNull() & _star_score())
           .groupBy("reviewId").agg(F.max(F.struct("at", "score")).alias("f"))
           .select("reviewId", F.col("f.score").alias("new")))
    delta = F.col("new") - F.col("old")
    return (old.join(new, "reviewId").groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(delta > 0, 1)).alias("n_raised"),
                 F.count(F.when(delta < 0, 1)).alias("n_lowered"),
                 F.avg(delta).alias("mean_delta")))


# Problem keywords tracked per release: English and Vietnamese words for
# crashes, lag and login failures ("lỗi" = error, "giật" = stutter).
PROBLEM_KEYWORDS = ("crash", "crashes", "lag", "login", "lỗi", "giật")


def version_keyword_share(stored: DataFrame, keywords=PROBLEM_KEYWORDS) -> DataFrame:
    """Per app version: reviews, those mentioning a problem keyword, their share,
    and the previous version's share (versions ordered by first review time)."""
    words = sorted({k.lower() for k in keywords})
    mentions = F.arrays_overlap(tokenize(clean_review("content")), F.array(*[F.lit(w) for w in words]))
    per_version = (stored.where(F.col("appVersion").isNotNull())
                   .groupBy("app_id", "appVersion")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.coalesce(mentions, F.lit(False)), 1)).alias("n_mentions"),
                        F.min(parse_review_time("at")).alias("first_at"))
                   .where(F.col("first_at").isNotNull())
                   .withColumn("mention_share", F.col("n_mentions") / F.col("n")))
    w = Window.partitionBy("app_id").orderBy("first_at", "appVersion")
    return per_version.select(
        "app_id", "appVersion", "n", "n_mentions", "mention_share",
        F.lag("appVersion").over(w).alias("prev_version"),
        F.lag("mention_share").over(w).alias("prev_share"))
