"""Term counts, plural folding, collocations and word-cloud weights."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import terms
from reviewlake.plans.reference_sql import ENGLISH_STOP_WORDS

STOP = list(ENGLISH_STOP_WORDS)


def _reviews(spark, texts, app="a"):
    return spark.createDataFrame([(t, 5, "u", None, app, "google") for t in texts], schemas.UNIFIED_SCHEMA)


def test_counts_and_plural_folding(spark):
    r = _reviews(spark, ["the bug's bugs 10 glass news"])
    tf = {x.term: x.n for x in terms.term_frequencies(r, STOP).collect()}
    assert tf == {"bug": 1, "bugs": 1, "glass": 1, "news": 1}
    folded = {x.term: x.n for x in terms.fold_plurals(terms.term_frequencies(r, STOP)).collect()}
    assert folded == {"bug": 2, "glass": 1, "news": 1}


def test_pairs_never_span_reviews(spark):
    together = _reviews(spark, ["battery life"] * 40 + ["battery drain"] * 5 + ["screen life"] * 5
                        + [f"word{i} filler{i}" for i in range(200)])
    apart = _reviews(spark, ["battery", "life"] * 40 + [f"word{i} filler{i}" for i in range(200)])
    assert "battery life" in {x.term for x in terms.collocations(together, STOP).collect()}
    assert terms.collocations(apart, STOP).count() == 0
    stop_pair = _reviews(spark, ["battery and life"] * 40 + [f"word{i} filler{i}" for i in range(200)])
    assert "battery life" not in {x.term for x in terms.collocations(stop_pair, STOP).collect()}


def test_top_terms_weights_and_ties(spark):
    r = _reviews(spark, ["x x x x", "zeta zeta", "yak yak"])
    top = [(x.rank, x.term, x.n, x.weight) for x in terms.top_terms(r, STOP, k=2).orderBy("rank").collect()]
    assert top == [(1, "x", 4, 1.0), (2, "yak", 2, 0.5)]


def test_top_terms_per_group(spark):
    r = _reviews(spark, ["alpha alpha beta"], app="a").unionByName(_reviews(spark, ["gamma"], app=None))
    top = {(x.app_id, x.term): x.rank for x in terms.top_terms(r, STOP, k=1, group_cols=["store", "app_id"]).collect()}
    assert top == {("a", "alpha"): 1, (None, "gamma"): 1}


def test_pairs_are_stored_folded_and_without_stop_words(spark):
    r = _reviews(spark, ["login errors", "logins error", "the login and error", "glass"])
    got = {(x.s1, x.s2): (x.singular, x.c) for x in terms.word_followers(r, STOP).collect()}
    assert got == {("login", "error"): (True, 2), ("login", None): (True, 1), ("error", None): (True, 3),
                   ("glass", None): (True, 1)}


def test_early_filter_loses_no_collocation(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(60)] + [f"word{i}s" for i in range(0, 60, 3)]
    texts = [" ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=6)) for _ in range(600)]
    texts += ["rare couple"] * 3 + ["word1 partner"] * 9 + ["lone pair"] * 2
    r = _reviews(spark, texts)
    for group in ([], ["app_id"]):
        every = terms.collocations(r, STOP, group, min_score=-1e9).collect()
        for least in (2.0, 30.0):
            want = {(x.term, x.n) for x in every if x.score > least}
            assert want and {(x.term, x.n) for x in terms.collocations(r, STOP, group, min_score=least).collect()} == want
            assert len(want) < len(every)


def test_token_table_stores_each_text_about_once(spark, tmp_path):
    # Made-up reviews: many short texts, then some long ones, all different.
    words = F.expr("transform(sequence(1, if(id < 10000, 14, 1000)), "
                   "i -> concat('w', substr(md5(concat(id, ' ', i)), 1, 5)))")
    r = spark.range(0, 10300, 1, 1).select(
        F.array_join(words, " ").alias("review"), F.lit("a").alias("app_id"), F.lit("google").alias("store"))
    terms.tokenize_reviews(r).write.parquet(str(tmp_path / "tokens"))
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == 10000 * 14 + 300 * 1000
    written = sum(f.stat().st_size for f in (tmp_path / "tokens").glob("*.parquet"))
    assert written < 4 * r.agg(F.sum(F.length("review"))).first()[0]
