"""Column expressions shared by every job (all built-in Spark functions)."""

from reviewlake.functions.cursor import next_offset
from reviewlake.functions.rating import is_star_rating, rating_from_label, rating_to_int
from reviewlake.functions.text import (
    WHITESPACE_CHARS,
    clean_review,
    default_stop_words,
    drop_stop_words,
    strip_punctuation,
    tokenize,
    trim_whitespace,
)
from reviewlake.functions.time import (
    format_review_time,
    month_start,
    parse_review_time,
    utc_day,
    week_start,
)

__all__ = [
    "WHITESPACE_CHARS",
    "clean_review",
    "default_stop_words",
    "drop_stop_words",
    "format_review_time",
    "is_star_rating",
    "month_start",
    "next_offset",
    "parse_review_time",
    "rating_from_label",
    "rating_to_int",
    "strip_punctuation",
    "tokenize",
    "trim_whitespace",
    "utc_day",
    "week_start",
]
