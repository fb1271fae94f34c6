"""Days on which an app's mean rating shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reviewlake.operators.reports import daily_rating_trend

TIE = 1e-9


def split_series(days: np.ndarray, values: np.ndarray, min_days: int = 10, min_span: int = 28,
                 penalty: float = 3.0) -> list[int]:
    """Where the periods of the cheapest split of a daily series begin (indexes, the first is 0).

    `days` are rising day numbers. A split costs the squared distances of all values from their
    period's mean and, for each period after the first, `penalty` times the variance times the
    logarithm of the number of days. With several periods, each has at least `min_days` of the
    days and spans `min_span` calendar days. Among equal costs the fewest periods win, then
    the earliest ones. Solved exactly from the last day back.
    """
    n = len(days)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    extra = penalty * centred.var() * np.log(n)

    def cost(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    ends = np.append(days, days[-1] + 1)  # the day on which the next period begins
    best, periods, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0.0
    for start in range(n - min_days, -1, -1):
        following = np.arange(start + min_days, n + 1)
        following = following[ends[following] - days[start] >= min_span]
        if start == 0:  # a single period may be short
            following = np.union1d(following, [n])
        if not len(following):
            continue
        total = cost(start, following) + best[following] + extra * (following < n)
        count = 1 + periods[following]
        cheap = np.flatnonzero(total <= total.min() + TIE)
        k = cheap[np.lexsort((following[cheap], count[cheap]))[0]]
        best[start], periods[start], after[start] = total[k], count[k], following[k]
    starts = [0]
    while n >= min_days and after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def rating_shifts(reviews: DataFrame) -> DataFrame:
    """One row for each lasting shift: (store, app_id, day, mean_before, mean_after).

    Works on the daily mean ratings, each day counting once. `day` begins the new period; the
    means are those of the period before and of the new one. A task gets one app's days, which
    are bounded by the calendar and not by the number of reviews.
    """
    daily = daily_rating_trend(reviews).where("mean_rating IS NOT NULL").select("store", "app_id", "day", "mean_rating")

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        days = pd.to_datetime(group["day"]).to_numpy().astype("datetime64[D]").astype(int)
        values = group["mean_rating"].to_numpy()
        starts = split_series(days, values)
        means = [part.mean() for part in np.split(values, starts[1:])]
        return pd.DataFrame({"store": group["store"].iloc[0], "app_id": group["app_id"].iloc[0], "day": group["day"].iloc[starts[1:]],
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return daily.groupBy("store", "app_id").applyInPandas(
        split, "store string, app_id string, day date, mean_before double, mean_after double")


