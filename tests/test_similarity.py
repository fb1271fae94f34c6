"""Near-duplicate pairs and review rings against brute-force answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from reviewlake.functions import trim_whitespace
from reviewlake.operators import reviewers
from reviewlake.plans.reviews import open_tables, reviews_of
from tests.conftest import tables_dir


def test_review_rings_match_union_find(spark):
    r = reviews_of(open_tables(spark, tables_dir("sf0.01")))
    edges = (r.where(F.col("user_name").isNotNull())
             .select("user_name", trim_whitespace("review").alias("t"))
             .where(F.length("t") >= 30).distinct().collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("n", e.user_name)), find(("t", e.t))
        if a != b:
            parent[a] = b
    groups = {}
    for e in edges:
        groups.setdefault(find(("n", e.user_name)), set()).add(e.user_name)
    truth = {}
    for names in groups.values():
        if len(names) >= 3:
            for n in names:
                truth[n] = (min(names, key=lambda s: s.encode("utf-8")), len(names))
    got = {x.user_name: (x.ring_id, x.ring_size) for x in reviewers.review_rings(r).collect()}
    assert got == truth


def test_review_rings_on_a_long_chain(spark):
    # Made-up chain: name i and name i+1 post the same long text, 60 names in one ring.
    texts = [f"this exact long review text number {i:03d} is repeated" for i in range(60)]
    rows = []
    for i in range(60):
        rows.append((texts[i], 5, f"name{i:03d}", None, "app", "google"))
        rows.append((texts[i], 5, f"name{i + 1:03d}", None, "app", "google"))
    from reviewlake import schemas
    df = spark.createDataFrame(rows, schemas.UNIFIED_SCHEMA)
    got = {x.user_name: (x.ring_id, x.ring_size) for x in reviewers.review_rings(df).collect()}
    assert got == {f"name{i:03d}": ("name000", 61) for i in range(61)}


def _exact_pairs(sets, threshold):
    """All pairs with Jaccard >= threshold by prefix filtering (exact)."""
    import math

    freq = {}
    for s in sets.values():
        for w in s:
            freq[w] = freq.get(w, 0) + 1
    ordered = {k: sorted(s, key=lambda w: (freq[w], w)) for k, s in sets.items()}
    index, out = {}, set()
    for k in sorted(ordered, key=lambda k: len(ordered[k])):
        words = ordered[k]
        prefix = len(words) - math.ceil(threshold * len(words)) + 1
        seen = set()
        for w in words[:prefix]:
            for other in index.get(w, ()):
                if other in seen:
                    continue
                seen.add(other)
                a, b = sets[k], sets[other]
                if len(a & b) / len(a | b) >= threshold:
                    out.add(tuple(sorted((k, other))))
            index.setdefault(w, []).append(k)
    return out
