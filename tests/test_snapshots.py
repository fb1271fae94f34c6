"""Snapshot scans, the unified table and the per-app snapshot writer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans.reviews import all_reviews_from_snapshots
from reviewlake.sinks.snapshots import write_raw_snapshot
from reviewlake.sources.snapshots import scan_feed, scan_snapshots

# Made-up snapshot files in the older one-array-per-app layout.
API_FILE = ('[{"id":"a1","type":"user-reviews","attributes":{"date":"2024-10-01T03:04:05Z",'
            '"review":"Great app!\\nLove it.","rating":5,"isEdited":false,"userName":"An","title":"Top"},'
            '"offset":null,"n_batch":2,"app_id":"007"},'
            ' {"id":"a2","type":"user-reviews","attributes":{"date":"2024-10-02T10:00:00+07:00",'
            '"developerResponse":{"id":9,"body":"Thanks","modified":"2024-10-03T00:00:00Z"},'
            '"review":"Game R\\u1ea4T HAY!!! \\ud83d\\udc4d","rating":4,"isEdited":true,"userName":"B\\u00ecnh",'
            '"title":"Hay"},"offset":null,"n_batch":2,"app_id":"007"}]')
WEB_FILE = ('[{"user_name":"An","title":"Top","rating":"5","review":"Great app!\\nLove it.",'
            '"review_date":"2024-10-01T03:04:05.000Z","app_id":"007"},'
            ' {"user_name":"Chi","title":"Hm","rating":"Rated","review":"...",'
            '"review_date":"2024-10-04T00:00:00.000Z","app_id":"007"}]')
GOOGLE_FILE = ('[{"reviewId":"g1","userName":"Dee","content":"Don\'t (ever) buy: v1.2,3;","score":1,'
               '"thumbsUpCount":3,"at":"2024-10-05 06:07:08","repliedAt":null,"app_id":"com.example.app1"},'
               ' {"reviewId":"g2","userName":"Em","content":null,"score":7,"at":"junk","extra":1,'
               '"app_id":"com.example.app1"}]')


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def golden_root():
    root = tempfile.mkdtemp(prefix="golden-")
    _write(root, "appstore/app/007_reviews.json", API_FILE)
    _write(root, "appstore/web/007_reviews.json", WEB_FILE)
    _write(root, "google_play/com.example.app1_reviews.json", GOOGLE_FILE)
    return root


def test_unified_golden_rows(spark, golden_root):
    rows = sorted(all_reviews_from_snapshots(spark, golden_root).collect(), key=str)
    expected = sorted([
        ("great applove it", 5, "An", dt.datetime(2024, 10, 1, 3, 4, 5), "007", "apple"),
        ("great applove it", 5, "An", dt.datetime(2024, 10, 1, 3, 4, 5), "007", "apple"),
        ("game rất hay 👍", 4, "Bình", dt.datetime(2024, 10, 2, 3, 0, 0), "007", "apple"),
        ("", None, "Chi", dt.datetime(2024, 10, 4, 0, 0, 0), "007", "apple"),
        ("dont ever buy v123", 1, "Dee", dt.datetime(2024, 10, 5, 6, 7, 8), "com.example.app1", "google"),
        (None, 7, "Em", None, "com.example.app1", "google"),
    ], key=str)
    assert [tuple(r) for r in rows] == [tuple(e) for e in expected]


def test_missing_feed_is_empty_and_all_missing_raises(spark, golden_root):
    only_google = tempfile.mkdtemp(prefix="google-only-")
    _write(only_google, "google_play/x_reviews.json", GOOGLE_FILE)
    assert all_reviews_from_snapshots(spark, only_google).count() == 2
    with pytest.raises(FileNotFoundError):
        scan_snapshots(spark, tempfile.mkdtemp(prefix="empty-"))


def test_empty_and_truncated_arrays(spark):
    root = tempfile.mkdtemp(prefix="dirty-")
    _write(root, "google_play/a_reviews.json", "[]")
    assert scan_feed(spark, root, schemas.GOOGLE).count() == 0
    _write(root, "google_play/b_reviews.json", '[{"reviewId":"x","score":"five","app_id":"b"}, {"reviewId":"y"')
    rows = scan_feed(spark, root, schemas.GOOGLE).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def _google_rows(spark, data):
    return spark.createDataFrame(data, schemas.GOOGLE_SCHEMA)


def _g(review_id, app):
    return (review_id, "u", None, "text", 5, 0, None, "2024-01-01 00:00:00", None, None, None, app)


def test_writer_replaces_only_written_apps(spark):
    root = tempfile.mkdtemp(prefix="k1-")
    write_raw_snapshot(_google_rows(spark, [_g("a1", "A"), _g("b1", "B"), _g("b2", "B")]), root, schemas.GOOGLE)
    write_raw_snapshot(_google_rows(spark, [_g("a2", "A")]), root, schemas.GOOGLE)
    got = sorted((r.app_id, r.reviewId) for r in scan_feed(spark, root, schemas.GOOGLE).collect())
    assert got == [("A", "a2"), ("B", "b1"), ("B", "b2")]
    # Rerunning the same write changes nothing.
    write_raw_snapshot(_google_rows(spark, [_g("a2", "A")]), root, schemas.GOOGLE)
    assert sorted((r.app_id, r.reviewId) for r in scan_feed(spark, root, schemas.GOOGLE).collect()) == got


def test_writer_empties_refreshed_app_without_rows(spark):
    root = tempfile.mkdtemp(prefix="k1-empty-")
    write_raw_snapshot(_google_rows(spark, [_g("a1", "A"), _g("b1", "B")]), root, schemas.GOOGLE)
    refreshed = spark.createDataFrame([("A",)], "app_id string")
    write_raw_snapshot(_google_rows(spark, []), root, schemas.GOOGLE, refreshed_apps=refreshed)
    assert [(r.app_id, r.reviewId) for r in scan_feed(spark, root, schemas.GOOGLE).collect()] == [("B", "b1")]


def test_writer_keeps_ids_nulls_and_microseconds(spark):
    root = tempfile.mkdtemp(prefix="k1-types-")
    api = spark.createDataFrame(
        [("r1", None, {"date": dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "developerResponse": None,
                       "review": None, "rating": 3, "isEdited": None, "userName": "u", "title": None},
          None, 20, "007"),
         ("r2", None, None, "41", 20, None)], schemas.APPLE_API_SCHEMA)
    write_raw_snapshot(api, root, schemas.APPLE_API)
    back = sorted(scan_feed(spark, root, schemas.APPLE_API).collect(), key=lambda r: r.id)
    assert back[0].app_id == "007" and back[0].attributes.date == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert back[1].app_id is None and back[1].offset == "41"
    lines = []
    for dirpath, _, files in os.walk(os.path.join(root, "appstore/app")):
        for f in files:
            if not f.startswith((".", "_")):
                lines += open(os.path.join(dirpath, f), encoding="utf-8").read().splitlines()
    assert any('"developerResponse":null' in line for line in lines)


def test_unified_plan_has_no_shuffle_or_python(spark, golden_root):
    plan = all_reviews_from_snapshots(spark, golden_root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_result_does_not_depend_on_partitioning(spark, golden_root):
    df = all_reviews_from_snapshots(spark, golden_root)
    a = sorted(map(tuple, df.collect()), key=str)
    b = sorted(map(tuple, df.repartition(7).collect()), key=str)
    assert a == b
    assert df.where(F.col("store") == "google").count() == 2


def test_null_and_empty_app_ids_have_snapshots_of_their_own(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")

    def rows(*found):
        return spark.createDataFrame([tuple({"app_id": a, "title": t}.get(f) for f in schemas.APPLE_WEB_SCHEMA.names)
                                      for a, t in found], schemas.APPLE_WEB_SCHEMA)

    write_raw_snapshot(rows((None, "old"), ("", "old"), ("_", "old")), root, schemas.APPLE_WEB)
    write_raw_snapshot(rows(("", "new")), root, schemas.APPLE_WEB)
    got = {(r.app_id, r.title) for r in scan_feed(spark, root, schemas.APPLE_WEB).collect()}
    assert got == {(None, "old"), ("", "new"), ("_", "old")}


def test_snapshots_are_compressed(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    rows = spark.range(3000).select(*[F.lit("007" if c == "app_id" else "so good").alias(c) for c in schemas.APPLE_WEB_SCHEMA.names])
    write_raw_snapshot(rows, root, schemas.APPLE_WEB, compression="gzip")
    files = [os.path.join(at, f) for at, _, names in os.walk(root) for f in names if f.startswith("part-")]
    assert 0 < sum(map(os.path.getsize, files)) < 30_000
    assert scan_feed(spark, root, schemas.APPLE_WEB).where("app_id = '007' AND review = 'so good'").count() == 3000
