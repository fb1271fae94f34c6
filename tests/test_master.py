"""Full records and histories of made-up reviews."""

from __future__ import annotations

import datetime as dt
import tempfile

from reviewlake import schemas
from reviewlake.operators import history
from reviewlake.operators.master import review_master
from reviewlake.plans import publish, reports
from tests.compare import bag
from tests.conftest import tables_dir

DAY = dt.datetime(2024, 5, 1)


def rows(spark, schema, *given: dict):
    return spark.createDataFrame([tuple(g.get(n) for n in schema.names) for g in given], schema)


def test_priority_of_sources(spark):
    stored = rows(spark, schemas.GOOGLE_SCHEMA, {"reviewId": "r1", "content": "old", "score": 1, "at": "2024-06-01 00:00:00"},
                  {"reviewId": "r2", "content": "kept", "score": 2, "at": "2024-05-01 00:00:00", "repliedAt": "bad", "replyContent": "Hi"},
                  {"reviewId": "r2", "content": "newer", "score": 3, "at": "2024-05-01 00:00:00"}, {"content": "no id"})
    fetched = rows(spark, schemas.GOOGLE_RECORD_SCHEMA, {"reviewId": "r1", "content": "new", "score": 5, "at": DAY, "appVersion": "2.0"})
    review = {"date": DAY, "review": "Nice ", "rating": 4, "userName": "An", "title": "T", "developerResponse": (1, "Thanks", DAY)}
    as_tuple = lambda r: tuple(r.get(n) for n in schemas.API_ATTRIBUTES.names)
    api = rows(spark, schemas.APPLE_API_SCHEMA, {"id": "7", "app_id": "a", "attributes": as_tuple(review)}, {"id": "7", "app_id": "b"},
               {"app_id": "a", "attributes": as_tuple(review | {"userName": "Bo"})})
    card = {"user_name": "An", "title": "T", "rating": "4", "review": " Nice", "review_date": DAY, "app_id": "a"}
    web = rows(spark, schemas.APPLE_WEB_SCHEMA, card, card | {"user_name": "Bo"}, card | {"user_name": "Bo"}, card | {"user_name": None})
    got = review_master(stored, fetched, api, web).collect()
    apple = ("apple", "a", None)
    assert bag(got) == bag([
        ("google", None, "r1", None, None, "new", 5, DAY, "2.0", None, None), ("google", None, "r2", None, None, "newer", 3, DAY, None, None, None),
        ("apple", "a", "7", "An", "T", "Nice ", 4, DAY, None, "Thanks", DAY), ("apple", "b", "7", *[None] * 8),
        (*apple, "Bo", "T", " Nice", 4, DAY, None, None, None), (*apple, None, "T", " Nice", 4, DAY, None, None, None)])


def test_publishing_twice_leaves_the_same_records(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    first = bag(publish.review_master(spark, tables_dir("sf0.001"), root).collect())
    assert bag(publish.review_master(spark, tables_dir("sf0.001"), root).collect()) == first


def crawl(spark, *given: tuple):
    names = ("reviewId", "content", "score", "replyContent", "app_id")
    return history.crawled_reviews(rows(spark, schemas.GOOGLE_SCHEMA, *[dict(zip(names, g, strict=True)) for g in given]))


def test_history_over_three_crawls(spark):
    days = [f"2025-01-0{d} 00:00:00" for d in (1, 2, 3)]
    crawls = [crawl(spark, ("same", "x", 1, None, "a"), ("edited", "x", 1, None, "a"), ("gone", "x", 1, None, "a"), ("elsewhere", "x", 1, None, "b")),
              crawl(spark, ("same", "x", 1, None, "a"), ("edited", "x", 1, "Hi", "a"), ("new", None, None, None, "a")),
              crawl(spark, ("same", "x", 1, None, "a"), ("edited", "x", 1, None, "a"), ("gone", "x", 1, None, "a"), ("new", None, None, None, "a"))]
    held = spark.createDataFrame([], history.HISTORY)
    for rows_, day in zip(crawls, days, strict=True):
        held = history.add_crawl(held, rows_, day)
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    want = {("same", None, t[0], None), ("edited", None, t[0], t[1]), ("edited", "Hi", t[1], t[2]), ("edited", None, t[2], None),
            ("gone", None, t[0], t[1]), ("gone", None, t[2], None), ("elsewhere", None, t[0], None), ("new", None, t[1], None)}
    show = lambda h: [(r.reviewId, r.replyContent, r.valid_from, r.valid_to) for r in h.collect()]
    assert set(show(held)) == want and len(show(held)) == len(want)
    for rows_, day in zip(crawls, days, strict=True):
        assert bag(show(history.add_crawl(held, rows_, day))) == bag(want)


def test_stored_history_takes_a_crawl_once(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    before = bag(reports.review_history(spark, tables_dir("odd"), root).collect())
    fetched = reports.open_tables(spark, tables_dir("odd")).play_records
    reports.add_crawl_to_history(history.crawled_reviews(fetched), reports.THIS_CRAWL, root)
    assert bag(spark.table(reports.HISTORY_TABLE).collect()) == before


def test_versions_come_from_the_same_app_and_time(spark):
    at = lambda hour: f"2024-05-01 {hour:02}:00:00"
    given = [("a", at(1), "1.0"), ("a", at(5), "1.1"), ("a", at(5), "1.2"), ("b", at(1), "9"), (None, at(2), "n"), ("c", None, "3"),
             ("a", at(0), None), ("a", at(1), None), ("a", at(4), None), ("a", at(5), None), ("a", "2024-07-01 00:00:00", None), ("a", "2024", None),
             (None, at(3), None), ("c", at(9), None), ("a", at(0), "")]
    stored = rows(spark, schemas.GOOGLE_SCHEMA, *[dict(zip(("app_id", "at", "appVersion", "reviewId"), (*g, str(i)), strict=True)) for i, g in enumerate(given)])
    got = {int(r.reviewId): (r.version, r.inferred) for r in history.fill_review_versions(stored).collect()}
    assert [got[i] for i in range(6)] == [(g[2], False) for g in given[:6]] and got[14] == ("", False)
    assert [got[i] for i in range(6, 14)] == [("", True), ("1.0", True), ("1.0", True), ("1.2", True), ("1.2", True), (None, False), ("n", True),
                                              (None, False)]
