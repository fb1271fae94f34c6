"""Languages of reviews."""

from __future__ import annotations

import unicodedata

from reviewlake.operators.reports import language_of_review


def test_only_vietnamese_letters_make_a_text_vietnamese(spark):
    # Made-up reviews.
    texts = {"très bien déjà vu": "other", "good game from josé": "other", "muy bueno señor": "other", "good game": "en",
             "ứng dụng rất tốt": "vi", unicodedata.normalize("NFD", "ứng dụng rất tốt"): "vi", "хорошо": "other", "123": None}
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    assert {r.review: r.lang for r in df.select("review", language_of_review().alias("lang")).collect()} == texts
