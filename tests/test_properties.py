"""Property tests: the Spark expressions agree with plain-Python statements of their rules."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.functions import clean_review, tokenize

# Letters whose lowercase form is the same in Java and Python, digits (ASCII and
# other scripts), the cleaning punctuation, apostrophes, white space and emoji.
ALPHABET = list("abcxyzABCXYZ_0123456789٣") + list("àẤđƯơệ") + list(".,!:();'?\"-\n\r\t ") + ["👍", "😭"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(text: str) -> list[str]:
    out = []
    for t in regex.findall(r"[\p{L}\p{N}_][\p{L}\p{N}_']*", text.lower()):
        if t.endswith("'s"):
            t = t[:-2]
        if not regex.fullmatch(r"\p{Nd}+", t):
            out.append(t)
    return out


@SETTINGS
@given(texts=TEXTS)
def test_tokenizer_matches_its_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [python_tokens(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_cleaning_deletes_only_its_characters_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_review("t").alias("once")).select("once", clean_review("once").alias("twice")).collect()
    for text, row in zip(texts, rows):
        expected = "".join(c for c in text if c not in ".,!:();'\n").lower()
        assert row.once == expected and row.twice == row.once
