"""Word and phrase statistics behind the word cloud and keyword reports.

Tokens come from `functions.tokenize` over the cleaned review text; every
statistic is an `explode` followed by grouped counts (partial aggregation),
so no corpus-wide string or per-group list is ever built. Each statistic takes
optional grouping columns (for example store and app_id); NULL group values
form their own group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions import tokenize, week_start
from reviewlake.operators.ranking import join_null_safe, top_k_per_group

# Collocation scores above this log-likelihood ratio are kept (Dunning 1993).
MIN_COLLOCATION_SCORE = 30.0
_EPS = 1e-10

# Bytes of text that one part of the token table covers, and how many of them may belong to
# texts over LONG_TEXT bytes. Parquet stores a repeated text once while the different texts
# fit in a megabyte; beyond that, long ones cost many times their length.
TOKEN_PART_BYTES, LONG_PART_BYTES, LONG_TEXT = 4 << 20, 3 << 18, 500


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """One row per token: store, app_id, review, pos (0-based), token.

    Every token repeats its review's text, so the rows grow with the square of a text's
    length. The reviews are spread over small parts that start with their longest texts,
    which keeps the stored table in proportion to the texts. One pass adds up their sizes first.
    """
    texts = reviews.select("store", "app_id", "review")
    size = F.octet_length("review")
    total, long = texts.agg(F.sum(size), F.sum(F.when(size > LONG_TEXT, size))).first()
    parts = max((total or 0) // TOKEN_PART_BYTES, (long or 0) // LONG_PART_BYTES) + 1
    return (texts.repartition(parts).sortWithinPartitions(size.desc())
            .select("store", "app_id", "review", F.posexplode(tokenize("review")).alias("pos", "token")))


def _terms(reviews: DataFrame, stop_words: Sequence[str], group_cols: Sequence[str],
           extra: Sequence[Column] = (), once: bool = False) -> DataFrame:
    """One row per kept token, or with `once` per different token of a review."""
    stop = sorted({w.lower() for w in stop_words})
    tokens = F.array_distinct(tokenize("review")) if once else tokenize("review")
    terms = reviews.select(*group_cols, *extra, F.explode(tokens).alias("term"))
    return terms.where(~F.col("term").isin(stop)) if stop else terms


def term_frequencies(reviews: DataFrame, stop_words: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each non-stop-word token: (group..., term, n)."""
    return (_terms(reviews, stop_words, group_cols)
            .groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("n")))


def _stem(word: Column) -> Column:
    """A word ending in 's' but not 'ss' without that 's'; every other word as it is."""
    plural = word.endswith("s") & ~word.endswith("ss")
    return F.when(plural, F.left(word, F.length(word) - 1)).otherwise(word)


def _term(stem: str, singular: str) -> Column:
    """What the words of a stem fold into: the singular if it occurs, else the plural."""
    return F.when(F.col(singular), F.col(stem)).otherwise(F.concat(stem, F.lit("s")))


def fold_plurals(freqs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge plural counts into their singular when both occur: (group..., term, n)."""
    stem = _stem(F.col("term"))
    return (freqs.groupBy(*group_cols, stem.alias("stem"))
            .agg(F.sum("n").alias("n"), F.bool_or(F.col("term") == stem).alias("singular"))
            .select(*group_cols, _term("stem", "singular").alias("term"), "n"))


def word_followers(reviews: DataFrame, stop_words: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., s1, s2, singular, c): how often a word with stem s1 is followed by one with stem s2.

    Stop words are left out. s2 is NULL if a stop word or the review's end follows, so every
    occurrence of a word is counted exactly once as s1: summing c over s2 gives the word counts,
    and rows with an s2 give the adjacent-pair counts. All words of a stem fold into one term,
    so pairs need no further folding; `singular` tells whether s1 itself occurred. One
    tokenizer pass feeds all this, and the result is written once to the shared checkpoint
    folder so every later branch reads the smaller table.
    """
    stop = sorted({w.lower() for w in stop_words})
    # No filter on the tokens: it would move below this projection and tokenize again.
    toks = reviews.select(*group_cols, tokenize("review").alias("t"))
    following = F.slice("t", F.lit(2), F.greatest(F.size("t") - 1, F.lit(0)))
    # arrays_zip pads the shorter array with NULL: the last token gets w2 = NULL.
    pairs = F.arrays_zip(F.col("t").alias("w1"), following.alias("w2"))
    words = toks.select(*group_cols, F.explode(pairs).alias("p")).select(*group_cols, "p.w1", "p.w2")
    if stop:
        words = (words.where(~F.col("w1").isin(stop))
                 .withColumn("w2", F.when(~F.col("w2").isin(stop), F.col("w2"))))
    s1, s2 = _stem(F.col("w1")), _stem(F.col("w2"))
    counts = (words.groupBy(*group_cols, s1.alias("s1"), s2.alias("s2"))
              .agg(F.bool_or(F.col("w1") == s1).alias("singular"), F.count(F.lit(1)).alias("c")))
    return session.materialize(counts, "word-followers")


def vocabulary(followers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Term counts with plurals folded, from `word_followers`: (group..., stem, term, n).

    Written once to the shared checkpoint folder: word counts, pair scores and totals all read it.
    """
    counts = (followers.groupBy(*group_cols, F.col("s1").alias("stem"))
              .agg(F.sum("c").alias("n"), F.bool_or("singular").alias("singular")))
    return session.materialize(counts.select(*group_cols, "stem", _term("stem", "singular").alias("term"), "n"),
                               "vocabulary")


def _adjacent_pairs(reviews: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Tokens are projected once; the explode below then reads the column
    # instead of re-running the tokenizer for every use.
    toks = reviews.select(*group_cols, tokenize("review").alias("t"))
    n = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("t", F.lit(1), n).alias("w1"), F.slice("t", F.lit(2), n).alias("w2"))
    return (toks.select(*group_cols, F.explode(pairs).alias("p"))
            .select(*group_cols, "p.w1", "p.w2"))


def _log_likelihood(k: Column, n: Column, x: Column) -> Column:
    return (k * F.log(F.greatest(x, F.lit(_EPS)))
            + (n - k) * F.log(F.greatest(1 - x, F.lit(_EPS))))


def collocations(reviews: DataFrame, stop_words: Sequence[str], group_cols: Sequence[str] = (),
                 min_score: float = MIN_COLLOCATION_SCORE,
                 followers: DataFrame | None = None, words: DataFrame | None = None) -> DataFrame:
    """Adjacent word pairs far more frequent than chance: (group..., term, n, score, w1, w2).

    Pairs are taken within one review before stop-word removal, pairs holding
    a stop word are dropped and both words are mapped through plural folding.
    The score is Dunning's log-likelihood ratio. A pair found c12 times, with a word found c
    times among N, scores less than 2 * c12 * (ln(N / c) + 1), so most pairs are dropped before
    the counts of their words are joined.
    """
    group_cols = list(group_cols)
    if followers is None:
        followers = word_followers(reviews, stop_words, group_cols)
    if words is None:
        words = vocabulary(followers, group_cols)
    pairs = followers.where(F.col("s2").isNotNull()).select(*group_cols, "s1", "s2", F.col("c").alias("c12"))
    if group_cols:
        # Written, so that its size is known and the pairs need not be shuffled by group.
        totals = session.materialize(words.groupBy(*group_cols).agg(F.sum("n").alias("N")), "group-totals")
        pairs = join_null_safe(pairs, totals, group_cols)
    else:
        # One corpus-wide total: a single number, carried as a literal.
        pairs = pairs.withColumn("N", F.lit(words.agg(F.sum("n")).first()[0] or 0).cast("long"))
    first = words.select(*group_cols, F.col("stem").alias("s1"), F.col("term").alias("w1"), F.col("n").alias("c1"))
    second = words.select(*group_cols, F.col("stem").alias("s2"), F.col("term").alias("w2"), F.col("n").alias("c2"))

    def may_reach(count: str) -> Column:
        return 2 * F.col("c12") * (F.log(F.col("N") / F.col(count)) + 1) > min_score - 1  # 1 for rounding

    pairs = join_null_safe(pairs.where(may_reach("c12")), first, group_cols + ["s1"]).where(may_reach("c1"))
    s = join_null_safe(pairs, second, group_cols + ["s2"])
    k12, k1, k2, N = (F.col("c12").cast("double"), F.col("c1").cast("double"),
                      F.col("c2").cast("double"), F.col("N").cast("double"))
    p = F.try_divide(k2, N)
    p1 = F.try_divide(k12, k1)
    p2 = F.try_divide(k2 - k12, N - k1)
    score = -2 * (_log_likelihood(k2, N, p) - _log_likelihood(k12, k1, p1) - _log_likelihood(k2 - k12, N - k1, p2))
    score = F.when((N <= k1) | (N <= k2), F.lit(0.0)).otherwise(score)
    return (s.select(*group_cols, "w1", "w2", F.col("c12").alias("n"), score.alias("score"),
                     p1.alias("p1"), F.when(N > k1, p2).alias("p2"))
            .where((F.col("score") > min_score) & (F.col("p1") > F.col("p2")))
            .select(*group_cols, F.concat_ws(" ", "w1", "w2").alias("term"), "n", "score", "w1", "w2"))


def top_terms(reviews: DataFrame, stop_words: Sequence[str], k: int = 200,
              group_cols: Sequence[str] = ()) -> DataFrame:
    """The k heaviest words and phrases with weight n / max n: (group..., rank, term, n, weight).

    Counts are folded plurals plus collocations as terms; each collocation's
    count is subtracted from both of its words and counts <= 0 are dropped.
    """
    group_cols = list(group_cols)
    followers = word_followers(reviews, stop_words, group_cols)
    folded = vocabulary(followers, group_cols)
    coll = collocations(reviews, stop_words, group_cols, followers=followers, words=folded)
    coll = session.materialize(coll, "collocations")  # read three times below
    used = (coll.select(*group_cols, F.col("w1").alias("term"), "n")
            .unionByName(coll.select(*group_cols, F.col("w2").alias("term"), "n"))
            .groupBy(*group_cols, "term").agg(F.sum("n").alias("used")))
    words = (join_null_safe(folded, used, group_cols + ["term"], "left")
             .select(*group_cols, "term", (F.col("n") - F.coalesce("used", F.lit(0))).alias("n")))
    terms = words.unionByName(coll.select(*group_cols, "term", "n")).where(F.col("n") > 0)
    order = [F.col("n").desc(), F.col("term").asc()]
    if group_cols:
        top = top_k_per_group(terms, group_cols, order, k)
        w = Window.partitionBy(*group_cols)
    else:
        top = terms.orderBy(*order).limit(k)
        w = Window.partitionBy()
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select(*group_cols, "rank", "term", "n",
                      (F.col("n") / F.max("n").over(w)).alias("weight"))


def term_frequencies_by_app(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Per (store, app): occurrences of each term and reviews containing it.

    One pass: each token occurrence is counted, and the first of a run of equal
    tokens in the review's sorted tokens also counts the review.
    """
    group = ["store", "app_id"]
    stop = sorted({w.lower() for w in stop_words})
    toks = reviews.select(*group, F.sort_array(tokenize("review")).alias("t"))
    before = F.concat(F.array(F.lit(None).cast("string")), "t")
    occ = (toks.select(*group, F.explode(F.arrays_zip(F.col("t").alias("term"), before.alias("before"))).alias("o"))
           .select(*group, "o.term", "o.before").where(F.col("term").isNotNull()))
    if stop:
        occ = occ.where(~F.col("term").isin(stop))
    first = ~F.col("before").eqNullSafe(F.col("term"))
    return (occ.groupBy(*group, "term")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(first, 1)).alias("n_reviews")))


def bigram_counts(reviews: DataFrame) -> DataFrame:
    """Adjacent token pairs per store (stop words kept, no folding): (store, bigram, n)."""
    return (_adjacent_pairs(reviews, ["store"])
            .groupBy("store", F.concat_ws(" ", "w1", "w2").alias("bigram"))
            .agg(F.count(F.lit(1)).alias("n")))


def distinctive_terms(by_app: DataFrame, k: int = 20) -> DataFrame:
    """Per app, the k terms with highest tf-idf against all other apps."""
    docs = by_app.where(F.col("app_id").isNotNull())
    n_docs = docs.select("store", "app_id").distinct().count()
    df = docs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = docs.join(df, "term").withColumn(
        "tfidf", F.col("n") * F.log(F.lit(float(n_docs)) / F.col("df")))
    return (top_k_per_group(scored, ["store", "app_id"], [F.col("tfidf").desc(), F.col("term").asc()], k)
            .select("store", "app_id", "rank", "term", "tfidf"))


def global_top_terms(reviews: DataFrame, stop_words: Sequence[str], k: int) -> DataFrame:
    """The k most frequent terms overall (ties by term): (term, n)."""
    return (term_frequencies(reviews, stop_words)
            .orderBy(F.col("n").desc(), F.col("term").asc()).limit(k))


def weekly_term_trend(reviews: DataFrame, stop_words: Sequence[str], k: int = 100) -> DataFrame:
    """Weekly counts per store of the k overall most frequent terms."""
    top = global_top_terms(reviews, stop_words, k).select("term")
    dated = reviews.where(F.col("review_date").isNotNull())
    return (_terms(dated, stop_words, ["store"], [week_start("review_date").alias("week")])
            # At most k rows: safe to broadcast whatever the data size.
            .join(F.broadcast(top), "term", "left_semi")
            .groupBy("store", "week", "term").agg(F.count(F.lit(1)).alias("n")))


DEFAULT_KEYWORDS = ("crash", "lag", "login", "ads", "refund", "nạp tiền")


def keyword_mentions(reviews: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Weekly reviews per app mentioning each keyword (its tokens consecutively)."""
    spark = reviews.sparkSession
    kw = (spark.createDataFrame([(k,) for k in keywords], "keyword string")
          .select("keyword", F.array_join(tokenize("keyword"), " ").alias("phrase"))
          .where(F.col("phrase") != "").collect())
    padded = F.concat(F.lit(" "), F.array_join(tokenize("review"), " "), F.lit(" "))
    hits = F.array(*[F.when(F.instr("padded", F.lit(f" {row.phrase} ")) > 0, F.lit(row.keyword))
                     for row in kw])
    dated = (reviews.where(F.col("review_date").isNotNull() & F.col("review").isNotNull())
             .select("store", "app_id", week_start("review_date").alias("week"), "rating",
                     padded.alias("padded")))
    mentions = (dated.select("store", "app_id", "week", "rating", F.explode(hits).alias("keyword"))
                .where(F.col("keyword").isNotNull()))
    return (mentions.groupBy("store", "app_id", "week", "keyword")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("rating").isin(1, 2), 1)).alias("low_n")))


# Terms the sketch tracks at once; its error is a few times N / this for N tokens.
TRACKED_TERMS = 100_000


def heavy_hitter_terms(reviews: DataFrame, stop_words: Sequence[str], k: int = 100,
                       min_share: float = 0.0075) -> DataFrame:
    """Terms holding about `min_share` of all kept tokens or more, the k largest: (term, n_est).

    One pass with bounded memory: a frequent-items sketch estimates the counts
    beside the total. Every term clearly above the share is found.
    """
    found = _terms(reviews, stop_words, []).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(term, {math.ceil(1 / min_share)}, {TRACKED_TERMS})").alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("total") * min_share)
            .select(F.col("t.item").alias("term"), F.col("t.count").alias("n_est"))
            .orderBy(F.col("n_est").desc(), F.col("term").asc()).limit(k))


def emerging_complaints(reviews: DataFrame, stop_words: Sequence[str], min_reviews: int = 5, factor: int = 3,
                        weeks: int = 4) -> DataFrame:
    """Words that an app's low-rated reviews suddenly use: (store, app_id, week, term, n, share, base_share).

    `n` reviews of one or two stars hold the term in that week, at least `min_reviews`. Their
    share is more than `factor` times the term's share over the `weeks` before, taken together
    (`base_share`, 0 if none held it). An app without low-rated reviews in that time has no rows
    for the week. Repeated reviews count each time, those without text too.
    """
    low = reviews.where(F.col("rating").isin(1, 2) & F.col("review_date").isNotNull())
    low = low.select("store", "app_id", week_start("review_date").alias("week"), "review")
    counts = (_terms(low, stop_words, ["store", "app_id", "week"], once=True)
              .groupBy("store", "app_id", "week", "term").agg(F.count(F.lit(1)).alias("n")))
    totals = low.groupBy("store", "app_id", "week").agg(F.count(F.lit(1)).alias("total"))

    def before(*keys: str) -> WindowSpec:
        """The weeks before, whether or not they have rows."""
        return Window.partitionBy(*keys).orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)

    counts = (counts.withColumn("base_n", F.coalesce(F.sum("n").over(before("store", "app_id", "term")), F.lit(0)))
              .where(F.col("n") >= min_reviews))
    totals = totals.withColumn("base_total", F.sum("total").over(before("store", "app_id"))).where("base_total > 0")
    # Whole numbers, so that equal fractions are equal.
    risen = F.col("n") * F.col("base_total") > factor * F.col("base_n") * F.col("total")
    return (join_null_safe(counts, totals, ["store", "app_id", "week"]).where(risen)
            .select("store", "app_id", "week", "term", "n", (F.col("n") / F.col("total")).alias("share"),
                    (F.col("base_n") / F.col("base_total")).alias("base_share")))
