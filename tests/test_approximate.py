"""Approximate reports stay within their stated error bounds on the real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlake.functions import default_stop_words, drop_stop_words, tokenize
from reviewlake.operators import reports, terms
from reviewlake.plans.reviews import open_tables, reviews_of
from tests.conftest import tables_dir


def _reviews(spark):
    return reviews_of(open_tables(spark, tables_dir("sf0.01")))


def test_distinct_reviewers_within_tolerance(spark):
    r = _reviews(spark)
    exact = {(x.store, x.app_id): x.d for x in r.where(F.col("user_name").isNotNull())
             .groupBy("store", "app_id").agg(F.count_distinct("user_name").alias("d")).collect()}
    for x in reports.approx_distinct_reviewers(r).collect():
        d = exact[(x.store, x.app_id)]
        assert abs(x.approx_users - d) <= (2 if d < 30 else 0.06 * d)


def test_length_quartiles_are_real_values_with_close_ranks(spark):
    r = _reviews(spark)
    lengths = {}
    for x in r.where(F.col("review").isNotNull()).select("store", F.length("review").alias("n")).collect():
        lengths.setdefault(x.store, []).append(x.n)
    for row in reports.approx_length_quantiles(r).collect():
        values = sorted(lengths[row.store])
        n = len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_conditions(spark):
    r = _reviews(spark)
    stop = default_stop_words(spark)
    exact = {x.term: x.n for x in terms.term_frequencies(r, stop).collect()}
    total = sum(exact.values())
    out = {x.term: x.n_est for x in terms.heavy_hitter_terms(r, stop).collect()}
    assert len(out) <= 100
    for term, n in exact.items():
        if n > total / 100:
            assert term in out
    for term, est in out.items():
        assert abs(est - exact[term]) <= total / 1000
        assert exact[term] >= total / 200
    kept = r.select(F.explode(drop_stop_words(tokenize("review"), stop))).count()
    assert kept == total
