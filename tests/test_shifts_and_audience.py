"""Lasting rating shifts, reviewers of any period, sudden complaints and word search."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import audience, reviewers, search
from reviewlake.operators.shifts import rating_shifts, split_series
from reviewlake.operators.terms import emerging_complaints
from reviewlake.plans import reports
from reviewlake.plans.reviews import open_tables, reviews_of
from tests.compare import bag
from tests.conftest import tables_dir

FIRST = dt.datetime(2024, 1, 1, 12)


def reviews(spark, *given: tuple):
    """Unified reviews from (review, rating, user_name, review_date[, app_id])."""
    return spark.createDataFrame([(*g[:4], g[4] if len(g) > 4 else "a", "google") for g in given], schemas.UNIFIED_SCHEMA)


def every_split(days, values, min_days, min_span):
    """The cheapest of all allowed splits, tried one by one."""
    n, found = len(days), []
    for k in range(n // min_days):
        for cuts in itertools.combinations(range(1, n), k):
            starts = [0, *cuts]
            ends = [*cuts, n]
            spans = [(days[e] if e < n else days[-1] + 1) - days[s] for s, e in zip(starts, ends, strict=True)]
            if k and (min(e - s for s, e in zip(starts, ends, strict=True)) < min_days or min(spans) < min_span):
                continue
            cost = sum(((values[s:e] - values[s:e].mean()) ** 2).sum() for s, e in zip(starts, ends, strict=True))
            found.append((round(cost + 3 * values.var() * math.log(n) * k, 9), k, starts))
    return min(found)[2] if found else [0]


def test_splits_are_the_cheapest():
    rng = np.random.default_rng(5)
    several = 0
    for _ in range(150):
        n = int(rng.integers(1, 17))
        days = np.cumsum(rng.integers(1, 6, n))
        levels = rng.choice([1.0, 3.0, 5.0], 4)
        values = levels[np.arange(n) * 4 // n] + rng.choice([0, 0, 0.25], n)
        got = split_series(days, values, min_days=3, min_span=8)
        assert got == every_split(days, values, 3, 8)
        several += len(got) > 1
    assert several > 20


def test_planted_shift_is_found_and_a_burst_is_not(spark):
    given = []
    for d in range(120):
        day = FIRST + dt.timedelta(days=d)
        given += [("x", (5 if d % 2 else 4) if d < 60 else (1 if d % 2 else 2), "u", day, None)] * (1 + d % 3)
        given += [("x", 1 if 50 <= d < 55 else 4 + d % 2, "u", day, "steady")]
    got = [tuple(r) for r in rating_shifts(reviews(spark, *given)).collect()]
    assert got == [("google", None, (FIRST + dt.timedelta(days=60)).date(), 4.5, 1.5)]


def test_reviewers_stay_within_the_error(spark):
    folder = tables_dir("sf0.1")
    got = reports.reviewers_in_period(spark, folder).collect()
    rows = reviews_of(open_tables(spark, folder)).where("user_name IS NOT NULL AND review_date IS NOT NULL")
    want = {}
    for first, last in reports.PERIODS:
        held = rows.where(F.to_date("review_date").between(F.lit(first), F.lit(last)))
        for r in held.groupBy("store", "app_id").agg(F.count("*").alias("n"), F.count_distinct("user_name").alias("users")).collect():
            want[r.store, r.app_id, first, last] = (r.n, r.users)
    assert {tuple(r)[:4]: r.n_rows for r in got} == {k: n for k, (n, _) in want.items()} and len(got) == len(want)
    assert all(abs(r.approx_users - want[tuple(r)[:4]][1]) <= max(2, 0.05 * want[tuple(r)[:4]][1]) for r in got)


def test_new_days_join_the_stored_summaries(spark):
    folder = tables_dir("sf0.001")
    whole = bag(reports.reviewers_in_period(spark, folder).collect())
    day = dt.date(2025, 1, 2)
    new = reviews(spark, ("x", 1, "one", dt.datetime(2025, 1, 2, 5), "new"), ("x", 1, "", dt.datetime(2025, 1, 2, 6), "new"))
    old = reviews_of(open_tables(spark, folder)).where(F.to_date("review_date") == F.lit(day))
    for _ in range(2):
        reports.add_daily_reviewers(old.unionByName(new))
        table = spark.table(reports.DAILY_REVIEWERS_TABLE)
        got = bag(audience.reviewers_in_periods(table, reports.PERIODS).collect())
        assert got - whole == bag([("google", "new", *p, 2, 2) for p in reports.PERIODS if p[0] <= day <= p[1]]) and not whole - got


def test_complaints_over_weeks_without_rows(spark):
    week = lambda n: FIRST + dt.timedelta(weeks=n)
    low = lambda n, text, times, app="a": [(text, 1, "u", week(n), app)] * times
    given = [*low(0, "crash crash lag", 1), *low(0, None, 9), *low(3, "crash the crash", 5), *low(3, "fine", 5), *low(3, "lag lag", 4),
             *low(8, "crash", 9), *low(8, "fine", 3, "b"), *low(9, "new", 5, "b"), ("crash", 5, "u", week(3)), ("crash", 1, "u", None)]
    got = emerging_complaints(reviews(spark, *given), ["the"]).collect()
    # In week 8, app a has no low ratings in the four weeks before. "lag" occurs in too few reviews.
    assert {tuple(r) for r in got} == {("google", "a", week(3).date(), "crash", 5, 5 / 14, 0.1), ("google", "a", week(3).date(), "fine", 5, 5 / 14, 0.0),
                                       ("google", "b", week(9).date(), "new", 5, 1.0, 0.0)}
    exactly_three_times = [*low(0, "slow", 1), *low(0, "", 5), *low(1, "slow", 5), *low(1, "", 5)]
    assert emerging_complaints(reviews(spark, *exactly_three_times), []).count() == 0


def test_search_reads_only_its_index(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    given = [("login login fails", 1, "a", FIRST), ("login", 2, "b", FIRST), ("login", 2, None, FIRST), ("nothing here", 3, "c", FIRST), ("!", 1, "d", FIRST)]
    search.build_index(reviews(spark, *given), "t_search.words", root)
    got = search.search(spark, "t_search.words", ["LOGIN login", "login", "fails", "?", "absent"], k=2).collect()
    ranks = {(r.search, r.rank): r.user_name for r in got}
    assert ranks == {("LOGIN login", 1): None, ("LOGIN login", 2): "b", ("login", 1): None, ("login", 2): "b", ("fails", 1): "a"}
    rarity = math.log(1 + (4 - 1 + 0.5) / 1.5)
    fails = next(r.score for r in got if r.search == "fails")
    assert math.isclose(fails, rarity * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 1.75)))


def test_shared_audiences_across_blocks_of_apps(spark, monkeypatch):
    monkeypatch.setattr(reviewers, "BLOCK_APPS", 3)
    names = {f"a{i}": {f"u{n}" for n in range(60) if n % (i + 2) < 2} for i in range(10)}
    given = [("", 1, user, FIRST, app) for app, users in names.items() for user in users]
    got = reviewers.similar_audience_apps(reviews(spark, *given, *given[:50]), k=4, min_shared=5).collect()
    want = set()
    for app, users in names.items():
        shared = [(len(users & theirs), len(users | theirs), other) for other, theirs in names.items() if other != app]
        best = sorted((-n / whole, -n, other) for n, whole, other in shared if n >= 5)[:4]
        want |= {(app, rank, other, -n, -jaccard) for rank, (jaccard, n, other) in enumerate(best, 1)}
    assert {(r.app_id, r.rank, r.other_app, r.shared, r.jaccard) for r in got} == want and len(got) == len(want)


def test_index_counts_words_in_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "WORDS_PER_FILE", 4)
    texts = ["lag lag server", "server lag server down", "Lag", "", None, "b a b a b"]
    given = spark.createDataFrame([("google", "a", str(i), None, t) for i, t in enumerate(texts)],
                                  "store string, app_id string, user_name string, review_date timestamp, review string")
    search.build_index(given, "t_search.counted", tempfile.mkdtemp(prefix="reviewlake-tests-"))
    words = spark.table("t_search.counted_words")
    got = words.join(spark.table("t_search.counted_documents"), "doc").select("user_name", "term", "n", "length").collect()
    want = {(str(i), w, t.lower().split().count(w), len(t.split())) for i, t in enumerate(texts) if t for w in t.lower().split()}
    assert sorted(map(tuple, got)) == sorted(want)
    assert len(words.inputFiles()) > 2
