"""Scalar expressions: cleaning, time parsing, ratings, cursors, tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions import (
    clean_review,
    format_review_time,
    next_offset,
    parse_review_time,
    rating_from_label,
    rating_to_int,
    tokenize,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cleaning_deletes_nine_characters_only(spark):
    out = _one_col(spark, ['Why? "A-B"\r\n\tok', "Great app!\nLove it.", "Don't (ever) buy: v1.2,3;", None],
                   clean_review)
    assert out == ['why? "a-b"\r\tok', "great applove it", "dont ever buy v123", None]


def test_cleaning_is_idempotent(spark):
    values = ["Ấn Tượng!!! (5/5) it's GREAT.\n", "  spaced  ", "emoji 👍;"]
    once = _one_col(spark, values, clean_review)
    assert _one_col(spark, once, clean_review) == once


def test_review_time_parses_exact_format_only(spark):
    out = _one_col(spark, ["2024-10-05 06:07:08", "2024-10-01T03:04:05", "2024-02-30 00:00:00",
                           "2024-10-01 03:04:05.123", "", "junk", None], parse_review_time)
    assert out == [dt.datetime(2024, 10, 5, 6, 7, 8), None, None, None, None, None, None]


def test_review_time_formats_whole_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 5, 6, 7, 8, 999999),), (None,)], "t timestamp")
    assert [r[0] for r in df.select(format_review_time("t")).collect()] == ["2024-10-05 06:07:08", None]


def test_rating_text_cast(spark):
    out = _one_col(spark, [" 4 ", "4.5", "7", "-1", "4,0", "", ".5", "99999999999", "Rated", None],
                   rating_to_int)
    assert out == [4, 4, 7, -1, None, None, None, None, None, None]


def test_rating_label(spark):
    assert _one_col(spark, ["4 out of 5", "5", "", None], rating_from_label) == ["4", "5", "", None]


def test_next_offset_takes_digits_after_last_marker(spark):
    out = _one_col(spark, ["/r?l=en&offset=21", "/r?offset=1&x_offset=41", "/r?l=en", None,
                           "offset=61", "/r?offset=21&x_offset=abc"], next_offset)
    assert out == ["21", "41", None, None, "61", None]


def test_tokenizer_keeps_accents_and_cuts_possessive(spark):
    out = _one_col(spark, ["The bug's bugs 10 glass news", "Game RẤT hay_ok 👍x 90's a1", None], tokenize)
    assert out == [["the", "bug", "bugs", "glass", "news"], ["game", "rất", "hay_ok", "x", "a1"], None]
