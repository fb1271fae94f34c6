"""Collection of a crawl into per-app snapshots and its run report."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from reviewlake import schemas
from reviewlake.plans.ingest import apple_api_rows, collect_apple_api, ingest
from reviewlake.sinks.snapshots import write_raw_snapshot
from reviewlake.sources.snapshots import scan_feed
from reviewlake.sources.tables import TARGET_APPS_SCHEMA

T0 = dt.datetime(2025, 1, 5)


def _review(i):
    return {"id": f"r{i}", "type": "user-reviews",
            "attributes": {"date": "2024-10-01T03:04:05Z", "review": f"text {i}", "rating": 1 + i % 5,
                           "isEdited": False, "userName": f"user{i}", "title": "t"}}


def _page(app, page_no, n, next_offset=None, status=200, country="vn", start=0):
    body = {"data": [_review(start + i) for i in range(n)]}
    if next_offset is not None:
        body["next"] = f"/v1/catalog/vn/apps/{app}/reviews?l=en-GB&offset={next_offset}"
    return ("apple_api", app, country, page_no, status, json.dumps(body), T0)


def _captures(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURES_SCHEMA)


def _targets(spark, rows):
    return spark.createDataFrame([(a, s, c, T0) for a, s, c in rows], TARGET_APPS_SCHEMA)


def _record(rid, app):
    return (rid, "u", None, "hello", 4, 1, "1.0", T0, None, None, "1.0", app)


def test_failed_crawl_keeps_old_snapshot_and_untargeted_apps_stay(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    old = spark.createDataFrame(
        [("old1", "user-reviews", None, None, 1, "1"), ("old2", "user-reviews", None, None, 1, "2"),
         ("old3", "user-reviews", None, None, 1, "3")], schemas.APPLE_API_SCHEMA)
    write_raw_snapshot(old, root, schemas.APPLE_API)
    caps = _captures(spark, [
        _page("1", 0, 20, 21), ("apple_api", "1", "vn", 1, 429, "", T0),   # rate limited: keep old
        _page("2", 0, 2),                                                   # complete: replace
        _page("3", 0, 2, country="us"),                                     # other storefront: untargeted
        ("apple_web", "2", "vn", 0, 200, "<html><body>no cards</body></html>", T0),
    ])
    targets = _targets(spark, [("1", "apple", None), ("2", "apple", "vn"), ("3", "apple", "vn"),
                               ("g.app", "google", None)])
    records = spark.createDataFrame([_record("x1", "g.app"), _record("x2", "other.app")],
                                    schemas.GOOGLE_RECORD_SCHEMA)
    report = {(r.feed, r.app_id): r for r in ingest(targets, caps, records, root).collect()}
    assert report[("apple_api", "1")].refreshed is False and report[("apple_api", "1")].n_reviews is None
    assert report[("apple_api", "2")].refreshed is True and report[("apple_api", "2")].n_reviews == 2
    assert report[("apple_web", "2")].n_reviews == 0
    assert report[("google", "g.app")].n_reviews == 1
    assert ("apple_api", "3") not in report and ("google", "other.app") not in report
    api = sorted((r.app_id, r.id) for r in scan_feed(spark, root, schemas.APPLE_API).collect())
    assert api == [("1", "old1"), ("2", "r0"), ("2", "r1"), ("3", "old3")]
    assert scan_feed(spark, root, schemas.APPLE_WEB).count() == 0
    assert [r.reviewId for r in scan_feed(spark, root, schemas.GOOGLE).collect()] == ["x1"]
    # A rerun with the same inputs leaves the same snapshots.
    ingest(targets, caps, records, root)
    again = sorted((r.app_id, r.id) for r in scan_feed(spark, root, schemas.APPLE_API).collect())
    assert again == api


def test_collecting_again_keeps_other_and_failed_apps(spark):
    root = tempfile.mkdtemp(prefix="snap-")

    def collect(rows):
        tables = tempfile.mkdtemp(prefix="tables-")
        _captures(spark, rows).write.parquet(f"{tables}/captures.parquet")
        collect_apple_api(spark, tables, root)
        return {r.app_id: r["count"] for r in scan_feed(spark, root, schemas.APPLE_API).groupBy("app_id").count().collect()}

    first = [_page(app, 0, 4) for app in ("1", "2", "3", "4")]
    assert collect(first) == {"1": 4, "2": 4, "3": 4, "4": 4}
    # App 1 is not crawled, app 2 is cut off by an error, app 3 has no reviews now.
    again = [_page("2", 0, 20, 21), ("apple_api", "2", "vn", 1, 503, "", T0), _page("3", 0, 0), _page("4", 0, 2)]
    assert collect(again) == {"1": 4, "2": 4, "4": 2}


def test_fields_of_the_wrong_json_type_are_null(spark):
    odd = _review(1) | {"id": 7, "type": ["x"]}
    odd["attributes"] |= {"date": 12, "review": 5, "rating": "3", "userName": "An"}
    body = json.dumps({"data": [odd, _review(2)], "next": 21})
    rows = apple_api_rows(_captures(spark, [("apple_api", "1", "vn", 0, 200, body, T0)])).orderBy("id").collect()
    assert len(rows) == 2
    first, second = rows
    assert (first.id, first.type, first.offset, first.n_batch) == (None, None, None, 2)
    assert (first.attributes.date, first.attributes.review, first.attributes.rating) == (None, None, None)
    assert first.attributes.userName == "An"
    assert (second.id, second.attributes.date) == ("r2", dt.datetime(2024, 10, 1, 3, 4, 5))
