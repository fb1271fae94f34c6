"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

from reviewlake import session
from reviewlake.functions import default_stop_words
from reviewlake.operators import google, ranking, reports, terms
from reviewlake.plans.reviews import open_tables, reviews_of
from tests.conftest import tables_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_unified_table_has_no_shuffle_and_no_python(spark):
    plan = _plan(reviews_of(open_tables(spark, tables_dir("sf0.001"))))
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(reports.weekly_low_rating_share(reviews_of(open_tables(spark, tables_dir("sf0.001")))))
    assert "PushedFilters: [IsNotNull(review_date)" in plan
    assert "ReadSchema: struct<user_name" not in plan


def test_global_top_terms_use_a_bounded_top_k(spark):
    r = reviews_of(open_tables(spark, tables_dir("sf0.001")))
    plan = _plan(terms.top_terms(r, default_stop_words(spark), k=20))
    assert "TakeOrderedAndProject" in plan


def test_texts_are_tokenized_once_per_feed(spark):
    r = reviews_of(open_tables(spark, tables_dir("sf0.001")))
    for df in (terms.bigram_counts(r), terms.term_frequencies_by_app(r, default_stop_words(spark))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 3


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = google.most_helpful_reviews(open_tables(spark, tables_dir("sf0.001")).play_reviews)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_full_ordering_is_range_partitioned(spark, monkeypatch):
    written = []

    def materialize(df, purpose):
        written.append(_plan(df))
        return session.materialize(df, purpose)

    monkeypatch.setattr(ranking, "materialize", materialize)
    plan = _plan(google.newest_first(open_tables(spark, tables_dir("sf0.001")).play_reviews))
    assert len(written) == 1 and "rangepartitioning(app_id" in written[0]
    assert "rangepartitioning" not in plan  # the order is not drawn a second time
