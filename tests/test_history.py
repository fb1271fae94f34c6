"""Merging a fetch into the Google review history is idempotent."""

from __future__ import annotations

from reviewlake.operators.google import upsert_google_history
from reviewlake.plans.reviews import open_tables
from tests.conftest import tables_dir


def test_rerun_with_the_same_fetch_changes_nothing(spark):
    t = open_tables(spark, tables_dir("odd"))
    history = upsert_google_history(t.play_reviews, t.play_records)
    again = upsert_google_history(history.drop("source"), t.play_records)
    first = sorted(map(tuple, history.drop("source").collect()), key=str)
    second = sorted(map(tuple, again.drop("source").collect()), key=str)
    assert first == second
    ids = [r.reviewId for r in history.collect()]
    assert len(ids) == len(set(ids))
