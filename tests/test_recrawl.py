"""Repair plans for made-up crawls, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from reviewlake import schemas
from reviewlake.operators.recrawl import recrawl_queue
from reviewlake.sources.tables import TARGET_APPS_SCHEMA

EARLY, LATE = dt.datetime(2025, 1, 5, 1), dt.datetime(2025, 1, 5, 2)


def page(following: int | str | None, reviews: int = 1) -> str:
    link = f"/reviews?offset={following}" if isinstance(following, int) else following
    return json.dumps({"data": [{"id": str(i)} for i in range(reviews)]} | ({"next": link} if link else {}))


def test_breaks_in_the_sequence_of_pages(spark):
    crawls = {
        "whole": [(0, 200, page(21)), (1, 200, page(None))],
        "ends in a 404": [(0, 200, page(21)), (1, 404, None)],
        "gap": [(0, 200, page(21)), (2, 200, page(None))],
        "limited": [(0, 200, page(21)), (1, 200, page(41)), (2, 429, "")],
        "cut off": [(0, 200, page(21)), (1, 200, page(41))],
        "first missing": [(1, 200, page(41)), (2, 200, page(None))],
        "first failed": [(0, 503, None), (1, 200, page(None))],
        "not an array": [(0, 200, page(21)), (1, 200, '{"data": {}}')],
        "truncated": [(0, 200, page(21)[:-9]), (1, 200, page(None))],
        "link without a cursor": [(0, 200, page("/reviews")), (1, 429, None)],
        "no reviews left": [(0, 200, page(21)), (1, 200, page(None, reviews=0))],
        "nothing": [],
    }
    captures = [(schemas.APPLE_API, app, "vn", n, status, body, EARLY) for app, pages in crawls.items() for n, status, body in pages]
    # Of a repeated page the last response counts, of equally late ones the greatest.
    captures += [(schemas.APPLE_API, "repeated", "vn", n, status, body, at) for n, status, body, at in [
        (0, 200, page(21), EARLY), (1, 429, None, EARLY), (1, 200, page(None), LATE)]]
    captures += [(schemas.APPLE_API, "repeated badly", "vn", n, status, body, at) for n, status, body, at in [
        (0, 200, page(None), EARLY), (0, 200, page(61), LATE), (0, 200, page(21), LATE), (0, 200, None, LATE), (1, 503, None, LATE)]]
    captures += [(schemas.APPLE_API, "whole", "us", 0, 429, None, EARLY)]
    apps = [*crawls, "repeated", "repeated badly"]
    captures += [(schemas.APPLE_WEB, app, "vn", 0, 403 if app == "gap" else 200, "<html>", EARLY) for app in apps if app != "nothing"]
    targets = [(app, "apple", None if i % 2 else "vn", LATE) for i, app in enumerate(apps)] + [("gap", "apple", None, EARLY)]
    targets += [("g.known", "google", None, LATE), ("g.lost", "google", "us", LATE), ("g.lost", "google", None, LATE)]
    record = tuple("g.known" if f == "app_id" else None for f in schemas.GOOGLE_RECORD_SCHEMA.names)
    got = recrawl_queue(spark.createDataFrame(targets, TARGET_APPS_SCHEMA), spark.createDataFrame(captures, schemas.CAPTURES_SCHEMA),
                        spark.createDataFrame([record], schemas.GOOGLE_RECORD_SCHEMA)).collect()
    offsets = {"gap": "21", "limited": "41", "cut off": "41", "first missing": "1", "first failed": "1", "not an array": "21",
               "truncated": "1", "link without a cursor": "1", "nothing": "1", "repeated badly": "61"}
    assert sorted(map(tuple, got), key=str) == sorted(
        [("apple_api", app, "vn", offset) for app, offset in offsets.items()]
        + [("apple_web", "gap", "vn", None), ("apple_web", "nothing", "vn", None), ("google", "g.lost", None, None)], key=str)
