"""Pairs within groups of any size."""

from __future__ import annotations

from itertools import combinations
from reviewlake.operators.reviewers import similar_audience_apps


def test_a_name_with_very_many_apps(spark):
    # Made-up reviews: one name reviewed 2,500 apps, two others the first three of them.
    rows = [("hot", f"{i:05}") for i in range(2500)] + [(n, f"{i:05}") for n in ("x", "y") for i in range(3)]
    reviews = spark.createDataFrame([(n, "apple", a) for n, a in rows], "user_name string, store string, app_id string")
    got = {(r.app_id, r.other_app, r.shared, r.jaccard) for r in similar_audience_apps(reviews).collect()}
    first = ["00000", "00001", "00002"]
    assert got == {(a, b, 3, 1.0) for a in first for b in first if a != b}
