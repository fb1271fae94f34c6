"""Reply reports on small made-up reviews with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from reviewlake import schemas
from reviewlake.operators.replies import reply_effect_on_rating_trend, reply_within_48h


def _google(spark, rows):
    names = ("app_id", "at", "score", "replyContent", "repliedAt")
    full = [tuple(dict(zip(names, r, strict=True)).get(f) for f in schemas.GOOGLE_SCHEMA.names) for r in rows]
    return spark.createDataFrame(full, schemas.GOOGLE_SCHEMA)


def test_weeks_are_counted_from_the_first_reply_to_a_low_rating(spark):
    google = _google(spark, [
        ("a", "2024-01-01 00:00:00", 1, "Sorry", "2024-01-17 09:00:00"),  # the start, in the week of 15 January
        ("a", "2024-01-07 23:59:59", 4, "Thanks", "2024-01-08 00:00:00"),  # a high rating starts nothing
        ("a", "2024-01-15 00:00:00", 3, None, None),
        ("a", "2024-01-30 00:00:00", 5, None, None),
        ("a", "2024-01-30 00:00:00", 9, None, None),
        ("a", None, 2, "Late", "2024-03-01 00:00:00"),
        ("b", "2024-01-01 00:00:00", 1, None, "2024-01-02 00:00:00"),  # no text, no reply
        (None, "2024-01-09 00:00:00", 2, "Hi", "2024-01-09 00:00:00"),
    ])
    got = reply_effect_on_rating_trend(spark.createDataFrame([], schemas.APPLE_API_SCHEMA), google).collect()
    day = lambda d: dt.date(2024, 1, d)
    assert {tuple(r) for r in got} == {
        ("google", "a", day(1), -2, 2, 2.5), ("google", "a", day(15), 0, 1, 3.0), ("google", "a", day(29), 2, 1, 5.0),
        ("google", None, day(8), 0, 1, 2.0)}


def test_replies_within_48_hours(spark):
    google = _google(spark, [
        ("a", "2024-01-01 00:00:00", 1, "Sorry", "2024-01-03 00:00:00"),  # exactly 48 hours
        ("a", "2024-01-01 00:00:00", 2, "Sorry", "2024-01-03 00:00:01"),
        ("a", "2024-01-02 00:00:00", 2, "Sorry", "2024-01-01 00:00:00"),  # before the review
        ("a", "2024-01-02 00:00:00", 2, None, None),
        ("a", "2024-01-02 00:00:00", 3, "Thanks", "2024-01-02 00:00:00"),
    ])
    row = reply_within_48h(spark.createDataFrame([], schemas.APPLE_API_SCHEMA), google).first()
    assert (row.app_id, row.n_low, row.n_fast, row.fast_share) == ("a", 4, 1, 0.25)
