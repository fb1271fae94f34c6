"""Distinct reviewers of any period, from small stored summaries of single days.

A summary holds the number of reviews and a HyperLogLog sketch of their user names. Sketches
of several days merge into that of all their names, so a name seen on two days counts
once. With 2**14 registers the standard error is below 1%, and a sketch takes at most 16 KB.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import utc_day

SKETCH_BITS = 14


def daily_reviewers(reviews: DataFrame) -> DataFrame:
    """(store, app_id, n_rows, users, day) of unified reviews with a user name and a time."""
    named = reviews.where(F.col("user_name").isNotNull() & F.col("review_date").isNotNull())
    # Sketches leave out empty texts, so names are hashed first.
    return (named.groupBy("store", "app_id", utc_day("review_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(F.xxhash64("user_name"), SKETCH_BITS).alias("users"))
            .select("store", "app_id", "n_rows", "users", "day"))


def reviewers_in_periods(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """(store, app_id, first_day, last_day, n_rows, approx_users) for each period with reviews.

    Both days belong to their period. `n_rows` is exact.
    """
    listed = F.array(*[F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in periods])
    held = F.filter(listed, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    return (summaries.where(F.col("day").between(min(p[0] for p in periods), max(p[1] for p in periods)))
            .withColumn("period", F.explode(held)).groupBy("store", "app_id", "period.first_day", "period.last_day")
            .agg(F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")))


def with_new_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """`stored` summaries with the days of `new` ones put in their place."""
    return stored.join(new.select("day").distinct(), "day", "left_anti").select(*new.columns).unionByName(new)
