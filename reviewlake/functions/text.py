"""Review text cleaning and tokenization as JVM-side Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters the cleaning step deletes from review text: period, comma, line
# feed, exclamation mark, colon, both parentheses, semicolon and apostrophe.
PUNCTUATION_DELETED = ".,\n!:();'"

# White space trimmed by reports that compare texts: space, tab, CR and LF.
WHITESPACE_CHARS = " \t\r\n"

# A token starts with a Unicode letter, number or underscore and continues with
# those or apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str) -> Column:
    """Delete the nine cleaning characters; keeps '?', quotes, '-', CR, tab and emoji."""
    return F.translate(_col(c), PUNCTUATION_DELETED, "")


def clean_review(c: Column | str) -> Column:
    """Cleaned review text: punctuation deleted, then lowercased. NULL stays NULL."""
    return F.lower(strip_punctuation(c))


def trim_whitespace(c: Column | str) -> Column:
    """Trim space, tab, CR and LF at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def tokenize(c: Column | str) -> Column:
    """Word tokens of a text as array<string>; NULL text gives NULL.

    Lowercase, take maximal runs of letters/numbers/underscore (apostrophes
    allowed after the first character), cut a trailing "'s" and drop tokens
    made only of digits. Tokens never contain a space, so the last two steps
    run as plain regular expressions over the tokens joined by spaces; every
    step is a built-in expression that stays inside generated code.
    """
    raw = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
    joined = F.array_join(raw, " ")
    cut = F.regexp_replace(joined, r"'s(?= |$)", "")
    no_numbers = F.regexp_replace(cut, r"(?<![^ ])\p{Nd}+(?![^ ])", "")
    return F.array_remove(F.split(no_numbers, " "), "")


def default_stop_words(spark: SparkSession) -> list[str]:
    """Spark ML's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def drop_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Remove tokens found (after lowercasing) in the stop-word list."""
    words = sorted({w.lower() for w in stop_words})
    if not words:
        return tokens
    # A long IN list is planned as a hash-set lookup (InSet), one probe per token.
    return F.filter(tokens, lambda t: ~t.isin(words))
