"""A word index over all reviews, and ranked answers from it (Okapi BM25)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import tokenize
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.session import materialize
from reviewlake.sinks.tables import replace_table

K1, B = 1.2, 0.75  # how soon repeated words stop to count, and how much long texts are marked down
WORDS_PER_FILE = 1_000_000  # so that sorting the index takes as much memory per task at any size
SHOWN = ("store", "app_id", "user_name", "review_date", "review")


def build_index(reviews: DataFrame, name: str, root: str) -> None:
    """Write tables `name`_documents, `name`_words and `name`_totals for distinct `reviews`.

    The words are sorted, so a search reads only the parts of the files that hold its terms.
    """
    documents = (reviews.select(*SHOWN, F.sort_array(tokenize("review")).alias("tokens")).where(F.size("tokens") > 0)
                 .withColumn("doc", F.monotonically_increasing_id()))
    # Written before the words are read from it, so that both tables number the reviews alike.
    documents = materialize(documents, "search-documents")
    replace_table(documents.select("doc", *SHOWN), f"{name}_documents", root)
    replace_table(documents.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size("tokens")).alias("mean_length")), f"{name}_totals", root)
    total = documents.sparkSession.table(f"{name}_totals").first()
    files = math.ceil(total.documents * (total.mean_length or 0) / WORDS_PER_FILE) or 1
    replace_table(_words(documents).repartitionByRange(files, "term", "doc").sortWithinPartitions("term", "doc"), f"{name}_words", root)


def _words(documents: DataFrame) -> DataFrame:
    """How often each review holds each of its words: (term, doc, length, n).

    Equal words are neighbours in the sorted tokens, so each review is counted by itself, without grouping.
    """
    starts = F.filter(F.sequence(F.lit(0), F.size("tokens") - 1),
                      lambda i: (i == 0) | (F.get("tokens", i) != F.get("tokens", i - 1)))
    counted = documents.select("doc", F.size("tokens").alias("length"), F.array_distinct("tokens").alias("term"), starts.alias("start"))
    ends = F.concat(F.slice("start", F.lit(2), F.size("start")), F.array("length"))
    return (counted.select("doc", "length", F.explode(F.arrays_zip("term", "start", ends.alias("end"))).alias("w"))
            .select("w.term", "doc", "length", (F.col("w.end") - F.col("w.start")).cast("long").alias("n")))


def search(spark: SparkSession, name: str, searches: Sequence[str], k: int = 20) -> DataFrame:
    """The `k` best matches of each search: (search, rank, store, app_id, user_name, review_date, review, score).

    A review matches if it holds any word of the search. Scores that agree to nine decimals are
    ties, which go by store, app, user, time and text. Reads the index only.
    """
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(tokenize("search"))).alias("term")))
    terms = sorted({r.term for r in asked.collect()})  # the words of the question
    held = spark.table(f"{name}_words").where(F.col("term").isin(terms)) if terms else spark.table(f"{name}_words").limit(0)
    frequency = held.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = spark.table(f"{name}_totals").first()
    rarity = F.log1p((total.documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = 1 - B + B * F.col("length") / (total.mean_length or 1.0)
    part = rarity * (K1 + 1) * F.col("n") / (F.col("n") + K1 * length)
    scores = (held.join(F.broadcast(asked.join(frequency, "term")), "term")  # one row for each word of the searches
              # The words of a review lie far apart in the index: adding them up before they meet would only take memory.
              .repartition("search", "doc").groupBy("search", "doc").agg(F.sum(part).alias("score")))
    # All that may be among the best, ties included, get their texts.
    best = (scores.withColumn("place", F.rank().over(Window.partitionBy("search").orderBy(F.round("score", 9).desc())))
            .where(F.col("place") <= k).drop("place"))
    matches = best.join(spark.table(f"{name}_documents"), "doc")
    ranked = top_k_per_group(matches, ["search"], [F.round("score", 9).desc(), *[F.col(c).asc_nulls_first() for c in SHOWN]], k)
    return ranked.select("search", "rank", *SHOWN, "score")
