"""DuckDB statements stating what the jobs return, independently of Spark.

Each `<JOB>_SQL` constant runs on DuckDB over the input tables registered as
views under their names (target_apps, captures, play_records, play_reviews,
appstore_api_reviews, appstore_web_reviews) and returns the same rows as the
job of that name. Tests compare the Spark jobs with them.
"""

# Spark ML's default English stop-word list (the term statistics' default).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_WS = "(' ' || chr(9) || chr(13) || chr(10))"


def _q(x: str) -> str:
    """Quote column names that are reserved words in DuckDB."""
    return f'"{x}"' if x in ("at", "offset") else x


def _clean(x: str) -> str:
    return f"lower(translate({x}, '.,!:();''' || chr(10), ''))"


def _parse(x: str) -> str:
    x = _q(x)
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)")


def _tokens(x: str) -> str:
    return ("list_filter(list_transform(regexp_extract_all(lower(" + x + "), "
            "'[\\p{L}\\p{N}_][\\p{L}\\p{N}_'']*'), lambda t: regexp_replace(t, '''s$', '')), "
            "lambda t: NOT regexp_full_match(t, '\\p{Nd}+'))")


def _kept(x: str) -> str:
    return f"list_filter({_tokens(x)}, lambda t: NOT list_contains({_STOP}, t))"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _key(*cols: str) -> str:
    """A struct sort key in which NULL sorts lowest in every field."""
    return "(" + ", ".join(f"{_q(c)} IS NOT NULL, {_q(c)}" for c in cols) + ")"


def _star(x: str = "rating") -> str:
    return f"({x} BETWEEN 1 AND 5)"


ALL_REVIEWS_SQL = f"""
SELECT {_clean('attributes.review')} AS review, attributes.rating AS rating,
       attributes.userName AS user_name, timezone('UTC', attributes.date) AS review_date,
       app_id, 'apple' AS store
FROM appstore_api_reviews
UNION ALL
SELECT {_clean('review')},
       TRY_CAST(nullif(regexp_extract(rating, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER),
       user_name, timezone('UTC', review_date), app_id, 'apple'
FROM appstore_web_reviews
UNION ALL
SELECT {_clean('content')}, score, userName, {_parse('at')}, app_id, 'google'
FROM play_reviews
"""

_R = f"r AS ({ALL_REVIEWS_SQL})"

PUBLISH_ALL_REVIEWS_SQL = ALL_REVIEWS_SQL
PUBLISH_CATALOG_TABLE_SQL = ALL_REVIEWS_SQL

DELETE_BY_APP_SQL = f"""
WITH {_R}
SELECT * FROM r
WHERE app_id IS NULL OR app_id NOT IN (SELECT app_id FROM target_apps WHERE store = 'google')
"""

REPLACE_APPS_IN_TABLE_SQL = f"""
WITH {_R}
SELECT * FROM r
WHERE app_id IS NULL OR app_id NOT IN (SELECT app_id FROM play_records)
UNION ALL
SELECT {_clean('content')}, score, userName,
       {_parse("strftime(timezone('UTC', \"at\"), '%Y-%m-%d %H:%M:%S')")}, app_id, 'google'
FROM play_records
"""

COLLECT_GOOGLE_SQL = """
SELECT reviewId, userName, userImage, content, score, thumbsUpCount, reviewCreatedVersion,
       strftime(timezone('UTC', "at"), '%Y-%m-%d %H:%M:%S') AS "at", replyContent,
       strftime(timezone('UTC', repliedAt), '%Y-%m-%d %H:%M:%S') AS repliedAt, appVersion, app_id
FROM play_records
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {_R}, c AS (SELECT store, app_id, rating, count(*) AS n FROM r GROUP BY ALL)
SELECT store, app_id, rating, n, n / sum(n) OVER (PARTITION BY store, app_id) AS share FROM c
"""

APP_RATING_SUMMARY_SQL = f"""
WITH {_R}
SELECT store, app_id, count(*) AS n_reviews,
       count(*) FILTER ({_star()}) AS n_rated,
       avg(rating) FILTER ({_star()}) AS mean_rating,
       (count(*) FILTER (rating IN (1, 2)))::DOUBLE / nullif(count(*) FILTER ({_star()}), 0) AS low_share,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM r GROUP BY store, app_id
"""

DAILY_RATING_TREND_SQL = f"""
WITH {_R}
SELECT store, app_id, review_date::DATE AS day, count(*) AS n,
       avg(rating) FILTER ({_star()}) AS mean_rating
FROM r WHERE review_date IS NOT NULL GROUP BY ALL
"""

ROLLING_RATING_7D_SQL = f"""
WITH {_R}, d AS (
  SELECT store, app_id, review_date::DATE AS day, count(*) AS n,
         sum(rating) FILTER ({_star()}) AS s, count(*) FILTER ({_star()}) AS c
  FROM r WHERE review_date IS NOT NULL GROUP BY ALL)
SELECT store, app_id, day, (sum(n) OVER w)::BIGINT AS n_7d,
       (sum(s) OVER w)::DOUBLE / nullif(sum(c) OVER w, 0) AS mean_7d
FROM d
WINDOW w AS (PARTITION BY store, app_id ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH {_R}, m AS (
  SELECT store, date_trunc('month', review_date)::DATE AS month, count(*) AS n
  FROM r WHERE review_date IS NOT NULL GROUP BY ALL)
SELECT a.store, a.month, a.n,
       CASE WHEN a.month = min(a.month) OVER (PARTITION BY a.store) THEN NULL
            ELSE coalesce(b.n, 0) END AS prev_n
FROM m a LEFT JOIN m b ON a.store = b.store AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

STORE_COMPARISON_SQL = f"""
WITH {_R}
SELECT store, count(*) AS n, count(DISTINCT app_id) AS n_apps,
       avg(rating) FILTER ({_star()}) AS mean_rating, avg(length(review)) AS mean_chars,
       (count(*) FILTER (review IS NULL OR review = ''))::DOUBLE / count(*) AS empty_share
FROM r GROUP BY store
"""

WEEKLY_LOW_RATING_SHARE_SQL = f"""
WITH {_R}
SELECT store, app_id, date_trunc('week', review_date)::DATE AS week, count(*) AS n_rated,
       (count(*) FILTER (rating IN (1, 2)))::DOUBLE / count(*) AS low_share
FROM r WHERE review_date IS NOT NULL AND {_star()} GROUP BY ALL
"""

REVIEW_BURSTS_SQL = f"""
WITH {_R}, d AS (
  SELECT store, app_id, review_date::DATE AS day, count(*) AS n,
         count(*) FILTER (rating IN (1, 2)) AS lo, count(*) FILTER ({_star()}) AS c
  FROM r WHERE review_date IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY store, app_id ORDER BY day
              RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS baseline,
         min(day) OVER (PARTITION BY store, app_id) AS first_day
  FROM d)
SELECT store, app_id, day, n, baseline, lo::DOUBLE / nullif(c, 0) AS low_share
FROM b WHERE first_day <= day - 28 AND n >= 10 AND n > 3 * baseline
"""

REVIEW_LENGTH_STATS_SQL = f"""
WITH {_R}
SELECT store, app_id, count(*) AS n, avg(length(review)) AS mean_chars,
       max(length(review))::BIGINT AS max_chars, avg(len({_tokens('review')})) AS mean_words,
       avg(length(review)) FILTER (rating IN (1, 2)) AS low_mean_chars
FROM r WHERE review IS NOT NULL GROUP BY store, app_id
"""

QUARANTINE_INVALID_REVIEWS_SQL = f"""
WITH {_R}, q AS (
  SELECT *, CASE WHEN app_id IS NULL OR app_id = '' THEN 'app'
                 WHEN rating IS NULL OR NOT {_star()} THEN 'rating'
                 WHEN review_date IS NULL OR review_date > TIMESTAMP '2025-01-05 00:00:00' THEN 'date'
                 WHEN review IS NULL OR {_trim('review')} = '' THEN 'text' END AS reason
  FROM r)
SELECT * FROM q WHERE reason IS NOT NULL
"""

_DEDUP = f"""
SELECT {_trim('review')} AS review, min(rating) AS rating, user_name, review_date, app_id, store,
       count(*) AS n_copies
FROM r GROUP BY store, app_id, user_name, review_date, {_trim('review')}
"""

DEDUP_REVIEWS_SQL = f"WITH {_R} {_DEDUP}"

REPEAT_REVIEWERS_SQL = f"""
WITH {_R}, d AS ({_DEDUP})
SELECT store, app_id, user_name, count(*) AS n, count(DISTINCT review) AS n_texts,
       min(review_date) AS first_date, max(review_date) AS last_date,
       avg(rating) FILTER ({_star()}) AS mean_rating
FROM d WHERE user_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

TOP_REVIEWERS_SQL = f"""
WITH {_R}, p AS (
  SELECT store, user_name, count(*) AS n, count(DISTINCT app_id) AS n_apps,
         avg(rating) FILTER ({_star()}) AS mean_rating
  FROM r WHERE user_name IS NOT NULL GROUP BY ALL)
SELECT store, rank::INTEGER AS rank, user_name, n, n_apps, mean_rating
FROM (SELECT *, row_number() OVER (PARTITION BY store ORDER BY n DESC, user_name) AS rank FROM p)
WHERE rank <= 100
"""

SIMILAR_AUDIENCE_APPS_SQL = f"""
WITH {_R},
m AS (SELECT DISTINCT user_name, store, app_id FROM r WHERE user_name IS NOT NULL AND app_id IS NOT NULL),
s AS (SELECT store, app_id, count(*) AS size FROM m GROUP BY ALL),
p AS (SELECT a.store AS a_store, a.app_id AS a_app, b.store AS b_store, b.app_id AS b_app, count(*) AS shared
      FROM m a JOIN m b ON a.user_name = b.user_name AND (a.store <> b.store OR a.app_id <> b.app_id)
      GROUP BY ALL HAVING count(*) >= 3),
j AS (SELECT p.*, shared / (sa.size + sb.size - shared) AS jaccard
      FROM p JOIN s sa ON sa.store = a_store AND sa.app_id = a_app
             JOIN s sb ON sb.store = b_store AND sb.app_id = b_app)
SELECT a_store AS store, a_app AS app_id, rank::INTEGER AS rank, b_store AS other_store,
       b_app AS other_app, shared, jaccard
FROM (SELECT *, row_number() OVER (PARTITION BY a_store, a_app
                                   ORDER BY jaccard DESC, shared DESC, b_store, b_app) AS rank FROM j)
WHERE rank <= 10
"""

TOKENIZE_REVIEWS_SQL = f"""
WITH {_R}, t AS (SELECT store, app_id, review, {_tokens('review')} AS toks FROM r)
SELECT store, app_id, review, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM t, generate_series(1, len(toks)) g(i)
WHERE toks IS NOT NULL AND len(toks) > 0
"""

_TF = f"SELECT term, count(*) AS n FROM (SELECT unnest({_kept('review')}) AS term FROM r) GROUP BY term"

TERM_FREQUENCIES_SQL = f"WITH {_R} {_TF}"


def _targets(group: str) -> str:
    on = " AND ".join(f"x.{g} IS NOT DISTINCT FROM t.{g}" for g in group.split(", ") if g)
    on = (on + " AND " if on else "")
    return f"""
SELECT t.*, CASE WHEN t.term LIKE '%s' AND t.term NOT LIKE '%ss' AND EXISTS (
                   SELECT 1 FROM tf x WHERE {on}x.term = left(t.term, length(t.term) - 1))
                 THEN left(t.term, length(t.term) - 1) ELSE t.term END AS target
FROM tf t"""


FOLD_PLURALS_SQL = f"""
WITH {_R}, tf AS ({_TF}), m AS ({_targets('')})
SELECT target AS term, sum(n)::BIGINT AS n FROM m GROUP BY target
"""


def _ll(k: str, n: str, x: str) -> str:
    return f"(({k}) * ln(greatest({x}, 1e-10)) + (({n}) - ({k})) * ln(greatest(1 - ({x}), 1e-10)))"


def _collocation_ctes(group: str) -> str:
    """CTEs tf, m (plural targets), f (folded), coll(group..., w1, w2, n, score)."""
    g = f"{group}, " if group else ""
    pre = lambda a: "".join(f"{a}.{c}, " for c in group.split(", ")) if group else ""
    eq = lambda a, b: "".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c} AND " for c in group.split(", ")) if group else ""
    n_expr = "tot.total_n" if group else "(SELECT sum(n) FROM f)"
    tot = (f", tot AS (SELECT {group}, sum(n) AS total_n FROM f GROUP BY ALL)" if group else "")
    tot_join = (f" JOIN tot ON {eq('tot', 'c')[:-5]}" if group else "")
    return f"""
tf AS (SELECT {g}term, count(*) AS n FROM (SELECT {g}unnest({_kept('review')}) AS term FROM r) GROUP BY ALL),
m AS ({_targets(group)}),
f AS (SELECT {g}target AS term, sum(n) AS n FROM m GROUP BY ALL){tot},
toks AS (SELECT {g}{_tokens('review')} AS t FROM r),
pairs AS (SELECT {g}t[i] AS w1, t[i + 1] AS w2 FROM toks, generate_series(1, len(t) - 1) g(i)
          WHERE t IS NOT NULL AND len(t) >= 2),
kp AS (SELECT {pre('pairs')}m1.target AS w1, m2.target AS w2 FROM pairs
       JOIN m m1 ON {eq('m1', 'pairs')}m1.term = pairs.w1
       JOIN m m2 ON {eq('m2', 'pairs')}m2.term = pairs.w2
       WHERE NOT list_contains({_STOP}, pairs.w1) AND NOT list_contains({_STOP}, pairs.w2)),
c AS (SELECT {g}w1, w2, count(*) AS c12 FROM kp GROUP BY ALL),
s AS (SELECT {pre('c')}c.w1, c.w2, c.c12::DOUBLE AS k12, f1.n::DOUBLE AS k1, f2.n::DOUBLE AS k2,
             {n_expr}::DOUBLE AS N
      FROM c JOIN f f1 ON {eq('f1', 'c')}f1.term = c.w1 JOIN f f2 ON {eq('f2', 'c')}f2.term = c.w2{tot_join}),
sc AS (SELECT *, k2 / N AS p, k12 / k1 AS p1, CASE WHEN N > k1 THEN (k2 - k12) / (N - k1) END AS p2 FROM s),
coll AS (
  SELECT {g}w1, w2, k12::BIGINT AS n, score FROM (
    SELECT *, CASE WHEN N <= k1 OR N <= k2 THEN 0.0 ELSE
      -2 * ({_ll('k12', 'k1', 'p')} + {_ll('k2 - k12', 'N - k1', 'p')}
            - {_ll('k12', 'k1', 'p1')} - {_ll('k2 - k12', 'N - k1', 'p2')}) END AS score
    FROM sc)
  WHERE score > 30 AND p1 > p2)"""


COLLOCATIONS_SQL = f"""
WITH {_R}, {_collocation_ctes('')}
SELECT w1 || ' ' || w2 AS term, n, score FROM coll
"""


def _top_terms(group: str, k: int) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    eq = "".join(f"u.{c} IS NOT DISTINCT FROM f.{c} AND " for c in group.split(", ")) if group else ""
    return f"""
WITH {_R}, {_collocation_ctes(group)},
used AS (SELECT {g}term, sum(n) AS used FROM (
           SELECT {g}w1 AS term, n FROM coll UNION ALL SELECT {g}w2 AS term, n FROM coll) GROUP BY ALL),
words AS (SELECT {"".join(f"f.{c}, " for c in group.split(", ")) if group else ""}f.term,
                 (f.n - coalesce(u.used, 0))::BIGINT AS n
          FROM f LEFT JOIN used u ON {eq}u.term = f.term),
terms AS (SELECT * FROM words UNION ALL SELECT {g}w1 || ' ' || w2 AS term, n FROM coll),
ranked AS (SELECT *, row_number() OVER ({part}ORDER BY n DESC, term) AS rank FROM terms WHERE n > 0)
SELECT {g}rank::INTEGER AS rank, term, n, n / max(n) OVER ({part.strip()}) AS weight
FROM ranked WHERE rank <= {k}
"""


TOP_TERMS_SQL = _top_terms("", 200)
TOP_TERMS_BY_APP_SQL = _top_terms("store, app_id", 50)

_TF_BY_APP = f"""
SELECT a.store, a.app_id, a.term, a.n, b.n_reviews FROM
  (SELECT store, app_id, term, count(*) AS n
   FROM (SELECT store, app_id, unnest({_kept('review')}) AS term FROM r) GROUP BY ALL) a
JOIN
  (SELECT store, app_id, term, count(*) AS n_reviews
   FROM (SELECT store, app_id, unnest(list_distinct({_kept('review')})) AS term FROM r) GROUP BY ALL) b
ON a.store = b.store AND a.app_id IS NOT DISTINCT FROM b.app_id AND a.term = b.term
"""

TERM_FREQUENCIES_BY_APP_SQL = f"WITH {_R} {_TF_BY_APP}"

BIGRAM_COUNTS_SQL = f"""
WITH {_R}, toks AS (SELECT store, {_tokens('review')} AS t FROM r)
SELECT store, t[i] || ' ' || t[i + 1] AS bigram, count(*) AS n
FROM toks, generate_series(1, len(t) - 1) g(i) WHERE t IS NOT NULL AND len(t) >= 2
GROUP BY ALL
"""

DISTINCTIVE_TERMS_SQL = f"""
WITH {_R}, a AS ({_TF_BY_APP}),
d AS (SELECT * FROM a WHERE app_id IS NOT NULL),
nd AS (SELECT count(*) AS D FROM (SELECT DISTINCT store, app_id FROM d)),
df AS (SELECT term, count(*) AS df FROM d GROUP BY term),
s AS (SELECT d.store, d.app_id, d.term, d.n * ln(nd.D::DOUBLE / df.df) AS tfidf
      FROM d JOIN df ON d.term = df.term, nd)
SELECT store, app_id, rank::INTEGER AS rank, term, tfidf
FROM (SELECT *, row_number() OVER (PARTITION BY store, app_id ORDER BY tfidf DESC, term) AS rank FROM s)
WHERE rank <= 20
"""

WEEKLY_TERM_TREND_SQL = f"""
WITH {_R}, tf AS ({_TF}),
top AS (SELECT term FROM tf ORDER BY n DESC, term LIMIT 100)
SELECT store, week, term, count(*) AS n FROM (
  SELECT store, date_trunc('week', review_date)::DATE AS week, unnest({_kept('review')}) AS term
  FROM r WHERE review_date IS NOT NULL)
WHERE term IN (SELECT term FROM top) GROUP BY ALL
"""

KEYWORD_MENTIONS_SQL = f"""
WITH {_R},
kw AS (SELECT keyword, array_to_string({_tokens('keyword')}, ' ') AS phrase
       FROM (VALUES ('crash'), ('lag'), ('login'), ('ads'), ('refund'), ('nạp tiền')) v(keyword)),
rv AS (SELECT store, app_id, date_trunc('week', review_date)::DATE AS week, rating,
              ' ' || array_to_string({_tokens('review')}, ' ') || ' ' AS padded
       FROM r WHERE review_date IS NOT NULL AND review IS NOT NULL)
SELECT store, app_id, week, keyword, count(*) AS n, count(*) FILTER (rating IN (1, 2)) AS low_n
FROM rv JOIN kw ON kw.phrase <> '' AND instr(rv.padded, ' ' || kw.phrase || ' ') > 0
GROUP BY ALL
"""

VERSION_RATINGS_SQL = f"""
SELECT app_id, appVersion, count(*) AS n, avg(score) FILTER ({_star('score')}) AS mean_score,
       min({_parse('at')}) AS first_at
FROM play_reviews WHERE appVersion IS NOT NULL GROUP BY ALL
"""

VERSION_REGRESSIONS_SQL = f"""
WITH v AS ({VERSION_RATINGS_SQL}),
o AS (SELECT app_id, appVersion, mean_score,
             lag(appVersion) OVER w AS prev_version, lag(mean_score) OVER w AS prev_mean
      FROM v WHERE n >= 20 AND first_at IS NOT NULL AND mean_score IS NOT NULL
      WINDOW w AS (PARTITION BY app_id ORDER BY first_at, appVersion))
SELECT app_id, appVersion, prev_version, prev_mean, mean_score, prev_mean - mean_score AS "drop"
FROM o WHERE prev_mean - mean_score >= 0.5
"""

VERSION_ADOPTION_SQL = f"""
WITH c AS (SELECT app_id, date_trunc('week', {_parse('at')})::DATE AS week, appVersion, count(*) AS n
           FROM play_reviews WHERE {_parse('at')} IS NOT NULL GROUP BY ALL)
SELECT app_id, week, appVersion, n, n / sum(n) OVER (PARTITION BY app_id, week) AS share FROM c
"""

HELPFULNESS_WEIGHTED_RATING_SQL = f"""
SELECT app_id, count(*) AS n, avg(score) AS mean_score,
       sum((1 + coalesce(thumbsUpCount, 0)) * score) / sum(1 + coalesce(thumbsUpCount, 0)) AS weighted_score
FROM play_reviews WHERE {_star('score')} GROUP BY app_id
"""

_HELPFUL_KEY = _key("coalesce(thumbsUpCount, 0)", "content", "score", "app_id")

MOST_HELPFUL_REVIEWS_SQL = f"""
WITH d AS (
  SELECT reviewId, arg_max_null(app_id, {_HELPFUL_KEY}) AS app_id,
         max(coalesce(thumbsUpCount, 0)) AS thumbsUpCount,
         arg_max_null(score, {_HELPFUL_KEY}) AS score, arg_max_null(content, {_HELPFUL_KEY}) AS content
  FROM play_reviews WHERE reviewId IS NOT NULL GROUP BY reviewId)
SELECT app_id, rank::INTEGER AS rank, reviewId, thumbsUpCount, score, content
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY thumbsUpCount DESC, reviewId) AS rank FROM d)
WHERE rank <= 10
"""

NEWEST_FIRST_SQL = f"""
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY t DESC NULLS LAST, reviewId ASC NULLS LAST,
                                  score ASC NULLS LAST) AS position, reviewId, t AS time, score
FROM (SELECT app_id, reviewId, {_parse('at')} AS t, score FROM play_reviews)
"""

_UNANSWERED_KEY = _key("at_ts", "content", "score", "app_id")

UNANSWERED_LOW_RATINGS_SQL = f"""
WITH c AS (
  SELECT reviewId, app_id, score, {_parse('at')} AS at_ts, content FROM play_reviews
  WHERE score IN (1, 2) AND (replyContent IS NULL OR {_trim('replyContent')} = '') AND reviewId IS NOT NULL),
d AS (SELECT reviewId, arg_max_null(app_id, {_UNANSWERED_KEY}) AS app_id, arg_max_null(score, {_UNANSWERED_KEY}) AS score,
             arg_max_null(at_ts, {_UNANSWERED_KEY}) AS at_ts, arg_max_null(content, {_UNANSWERED_KEY}) AS content
      FROM c GROUP BY reviewId)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY at_ts ASC NULLS LAST, reviewId)::INTEGER AS position,
       reviewId, score, at_ts, content
FROM d
"""

TIME_PARSE_AUDIT_SQL = f"""
SELECT app_id, count(*) AS n, count(*) FILTER ("at" IS NULL) AS at_null,
       count(*) FILTER ("at" IS NOT NULL AND {_parse('at')} IS NULL) AS at_bad,
       count(*) FILTER (repliedAt IS NOT NULL AND {_parse('repliedAt')} IS NULL) AS reply_bad,
       min("at") FILTER ("at" IS NOT NULL AND {_parse('at')} IS NULL) AS example
FROM play_reviews GROUP BY app_id
"""

_NEW_KEY = _key("at", "score", "app_id")

NEW_GOOGLE_REVIEWS_SQL = f"""
SELECT reviewId, arg_max_null(app_id, {_NEW_KEY}) AS app_id, timezone('UTC', max("at")) AS "at",
       arg_max_null(score, {_NEW_KEY}) AS score
FROM play_records
WHERE reviewId IS NOT NULL AND reviewId NOT IN (SELECT reviewId FROM play_reviews WHERE reviewId IS NOT NULL)
GROUP BY reviewId
"""

_CHANGE_KEY = _key("n.new_content", "n.new_score", "o.old_content", "o.old_score", "o.app_id")

CHANGED_GOOGLE_REVIEWS_SQL = f"""
WITH o AS (SELECT DISTINCT reviewId, app_id, content AS old_content, score AS old_score
           FROM play_reviews WHERE reviewId IS NOT NULL),
n AS (SELECT DISTINCT reviewId, content AS new_content, score AS new_score
      FROM play_records WHERE reviewId IS NOT NULL),
p AS (SELECT o.reviewId, {_CHANGE_KEY} AS k, o.app_id, o.old_score, n.new_score, o.old_content, n.new_content
      FROM o JOIN n ON o.reviewId = n.reviewId
      WHERE NOT (o.old_content IS NOT DISTINCT FROM n.new_content
                 AND o.old_score IS NOT DISTINCT FROM n.new_score))
SELECT reviewId, arg_max_null(app_id, k) AS app_id, arg_max_null(old_score, k) AS old_score,
       arg_max_null(new_score, k) AS new_score, arg_max_null(old_content, k) AS old_content,
       arg_max_null(new_content, k) AS new_content
FROM p GROUP BY reviewId
"""

VANISHED_GOOGLE_REVIEWS_SQL = """
SELECT reviewId, min(app_id) AS app_id FROM play_reviews
WHERE reviewId IS NOT NULL AND app_id IN (SELECT app_id FROM play_records)
  AND reviewId NOT IN (SELECT reviewId FROM play_records WHERE reviewId IS NOT NULL)
GROUP BY reviewId
"""

SCORE_CHANGE_AFTER_REPLY_SQL = f"""
WITH o AS (SELECT reviewId, min(score) AS old, arg_min_null(app_id, {_key("score", "app_id")}) AS app_id
           FROM play_reviews
           WHERE reviewId IS NOT NULL AND replyContent IS NOT NULL AND {_star('score')} GROUP BY reviewId),
n AS (SELECT reviewId, arg_max(score, ("at", score)) AS new FROM play_records
      WHERE reviewId IS NOT NULL AND {_star('score')} GROUP BY reviewId)
SELECT app_id, count(*) AS n, count(*) FILTER (new > old) AS n_raised, count(*) FILTER (new < old) AS n_lowered,
       avg(new - old) AS mean_delta
FROM o JOIN n USING (reviewId) GROUP BY app_id
"""

_REPLIES = f"""
SELECT 'apple' AS store, app_id, attributes.rating AS rating,
       attributes.developerResponse IS NOT NULL AS replied,
       attributes.developerResponse.body AS reply_text,
       timezone('UTC', attributes.date) AS review_time,
       timezone('UTC', attributes.developerResponse.modified) AS reply_time,
       timezone('UTC', attributes.developerResponse.modified) AS stamped_reply_time
FROM appstore_api_reviews
UNION ALL
SELECT 'google', app_id, score, replyContent IS NOT NULL, replyContent, {_parse('at')},
       CASE WHEN replyContent IS NOT NULL THEN {_parse('repliedAt')} END, {_parse('repliedAt')}
FROM play_reviews
"""

REPLY_RATE_SQL = f"""
WITH f AS ({_REPLIES})
SELECT store, app_id, count(*) AS n, count(*) FILTER (replied) AS n_replied,
       (count(*) FILTER (replied))::DOUBLE / count(*) AS reply_rate,
       (count(*) FILTER (replied AND rating IN (1, 2)))::DOUBLE
         / nullif(count(*) FILTER (rating IN (1, 2)), 0) AS low_reply_rate
FROM f GROUP BY store, app_id
"""

REPLY_LATENCY_SQL = f"""
WITH f AS ({_REPLIES}),
d AS (SELECT store, app_id, (epoch_us(stamped_reply_time) - epoch_us(review_time)) / 3600000000.0 AS delay
      FROM f WHERE stamped_reply_time IS NOT NULL AND review_time IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY store, app_id ORDER BY delay) AS pos,
             count(*) OVER (PARTITION BY store, app_id) AS n
      FROM d WHERE delay >= 0)
SELECT store, app_id, n, min(delay) FILTER (pos * 2 >= n) AS p50_hours,
       min(delay) FILTER (pos * 10 >= n * 9) AS p90_hours
FROM k GROUP BY store, app_id, n
"""

REPLY_WITHIN_48H_SQL = f"""
WITH f AS ({_REPLIES})
SELECT store, app_id, date_trunc('week', review_time)::DATE AS week, count(*) AS n_low,
       count(*) FILTER (replied AND epoch_us(reply_time) - epoch_us(review_time) BETWEEN 0 AND 172800000000) AS n_fast,
       (count(*) FILTER (replied AND epoch_us(reply_time) - epoch_us(review_time) BETWEEN 0 AND 172800000000))::DOUBLE
         / count(*) AS fast_share
FROM f WHERE rating IN (1, 2) AND review_time IS NOT NULL GROUP BY ALL
"""

REPLY_EFFECT_ON_RATING_TREND_SQL = f"""
WITH f AS ({_REPLIES}),
s AS (SELECT store, app_id, date_trunc('week', min(reply_time))::DATE AS start
      FROM f WHERE rating IN (1, 2) AND reply_time IS NOT NULL GROUP BY ALL),
w AS (SELECT store, app_id, date_trunc('week', review_time)::DATE AS week, count(*) AS n, avg(rating) AS mean_rating
      FROM f WHERE {_star()} AND review_time IS NOT NULL GROUP BY ALL)
SELECT w.store, w.app_id, week, ((week - start) // 7)::INTEGER AS weeks_from_start, n, mean_rating
FROM w JOIN s ON w.store = s.store AND w.app_id IS NOT DISTINCT FROM s.app_id
"""

REPLY_TEMPLATES_SQL = f"""
WITH f AS (SELECT store, app_id, {_trim('reply_text')} AS reply_text FROM ({_REPLIES}) WHERE reply_text IS NOT NULL),
c AS (SELECT store, app_id, reply_text, count(*) AS n FROM f GROUP BY ALL)
SELECT store, app_id, reply_text, n, n / sum(n) OVER (PARTITION BY store, app_id) AS share FROM c
"""

APPLE_FEED_OVERLAP_SQL = f"""
WITH a AS (SELECT app_id, attributes.userName AS user_name, timezone('UTC', attributes.date) AS review_date,
                  {_trim('attributes.review')} AS text, count(*) AS n_api
           FROM appstore_api_reviews GROUP BY ALL),
w AS (SELECT app_id, user_name, timezone('UTC', review_date) AS review_date, {_trim('review')} AS text,
             count(*) AS n_web
      FROM appstore_web_reviews GROUP BY ALL)
SELECT a.app_id, a.user_name, a.review_date, sum(n_api)::BIGINT AS n_api, sum(n_web)::BIGINT AS n_web
FROM a JOIN w ON a.app_id = w.app_id AND a.user_name = w.user_name AND a.review_date = w.review_date
             AND a.text = w.text
GROUP BY ALL
"""

MAX_BACKED_UP_OFFSET_SQL = """
SELECT app_id, max(TRY_CAST("offset" AS BIGINT)) FILTER ("offset" IS NOT NULL AND n_batch = 20
                                                      AND regexp_full_match("offset", '[0-9]+')) AS max_offset
FROM appstore_api_reviews GROUP BY app_id
"""

REVIEW_COUNTS_SQL = """
SELECT 'apple_api' AS feed, app_id, count(*) AS n_reviews FROM appstore_api_reviews GROUP BY app_id
UNION ALL SELECT 'apple_web', app_id, count(*) FROM appstore_web_reviews GROUP BY app_id
UNION ALL SELECT 'google', app_id, count(*) FROM play_reviews GROUP BY app_id
"""

SELECT_TARGET_APPS_SQL = """
SELECT 'captures' AS source, c.app_id, c.country, c.feed AS record_key, c.page_no, c.status
FROM captures c
WHERE (c.app_id, c.country) IN (SELECT app_id, coalesce(country, 'vn') FROM target_apps WHERE store = 'apple')
UNION ALL
SELECT 'play_records', p.app_id, NULL, p.reviewId, NULL, NULL FROM play_records p
WHERE p.app_id IN (SELECT app_id FROM target_apps WHERE store = 'google')
"""

TARGET_COVERAGE_SQL = f"""
WITH parts AS (
  SELECT DISTINCT store, app_id, true AS targeted, 0 AS n_api, 0 AS n_web, 0 AS n_google,
         NULL::TIMESTAMP AS last_review FROM target_apps WHERE app_id IS NOT NULL
  UNION ALL
  SELECT 'apple', app_id, false, count(*), 0, 0, max(timezone('UTC', attributes.date))
  FROM appstore_api_reviews WHERE app_id IS NOT NULL GROUP BY app_id
  UNION ALL
  SELECT 'apple', app_id, false, 0, count(*), 0, max(timezone('UTC', review_date))
  FROM appstore_web_reviews WHERE app_id IS NOT NULL GROUP BY app_id
  UNION ALL
  SELECT 'google', app_id, false, 0, 0, count(*), max({_parse('at')})
  FROM play_reviews WHERE app_id IS NOT NULL GROUP BY app_id)
SELECT store, app_id, bool_or(targeted) AS targeted, sum(n_api)::BIGINT AS n_api,
       sum(n_web)::BIGINT AS n_web, sum(n_google)::BIGINT AS n_google, max(last_review) AS last_review
FROM parts GROUP BY store, app_id
"""

_PAGES = """
SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY', false) AS parsed,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
            THEN json_array_length(j, '$.data') END AS n_data,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.next') = 'VARCHAR'
            THEN json_extract_string(j, '$.next') END AS next
FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM captures)
"""


def _offset(x: str) -> str:
    return (f"(CASE WHEN instr({x}, 'offset=') > 0 THEN nullif(regexp_extract("
            f"string_split({x}, 'offset=')[-1], '^([0-9]+)', 1), '') END)")


SHORT_PAGES_SQL = f"""
WITH p AS ({_PAGES})
SELECT app_id, page_no, n_data::INTEGER AS n_batch FROM p
WHERE feed = 'apple_api' AND status = 200 AND parsed AND n_data < 20
"""

CRAWL_OUTCOMES_SQL = f"""
WITH p AS ({_PAGES}),
e AS (SELECT *, CASE WHEN feed = 'apple_api' THEN status = 404 OR (status = 200 AND parsed AND next IS NULL)
                     ELSE status = 200 END AS reached_end FROM p)
SELECT feed, app_id, country, count(*) AS pages,
       coalesce(sum(CASE WHEN feed = 'apple_api' AND status = 200 AND parsed THEN n_data ELSE 0 END), 0)::BIGINT
         AS n_reviews,
       arg_max(status, (page_no, fetched_at)) AS last_status,
       bool_and(status IN (200, 404)) AND arg_max(reached_end, (page_no, fetched_at)) AS complete
FROM e GROUP BY feed, app_id, country
"""

BROKEN_CURSOR_CHAINS_SQL = f"""
WITH p AS ({_PAGES}),
pg AS (SELECT app_id, country, page_no, next IS NOT NULL AS has_next,
              next IS NOT NULL AND (TRY_CAST({_offset('next')} AS BIGINT) IS NULL
                                    OR TRY_CAST({_offset('next')} AS BIGINT) <> (page_no + 1) * 20 + 1) AS offset_bad
       FROM p WHERE feed = 'apple_api' AND status = 200 AND parsed),
cap AS (SELECT DISTINCT app_id, country, page_no FROM captures WHERE feed = 'apple_api'),
g AS (SELECT pg.app_id, pg.country, pg.page_no, bool_or(offset_bad) AS offset_bad,
             bool_or(has_next AND NOT EXISTS (SELECT 1 FROM cap WHERE cap.app_id = pg.app_id
                                              AND cap.country = pg.country AND cap.page_no = pg.page_no + 1))
               AS missing_next,
             count(*) AS copies
      FROM pg GROUP BY ALL)
SELECT app_id, country, page_no,
       CASE WHEN offset_bad THEN 'offset' WHEN missing_next THEN 'missing_next' ELSE 'repeated' END AS problem
FROM g WHERE offset_bad OR missing_next OR copies > 1
"""

QUARANTINE_BAD_CAPTURES_SQL = f"""
WITH p AS ({_PAGES}),
q AS (SELECT feed, app_id, country, page_no, status,
             CASE WHEN status <> 200 AND NOT (feed = 'apple_api' AND status = 404) THEN 'status'
                  WHEN feed = 'apple_api' AND status = 200 AND NOT parsed THEN 'body'
                  WHEN feed = 'apple_api' AND status = 200 AND next IS NOT NULL AND {_offset('next')} IS NULL
                    THEN 'cursor' END AS reason
      FROM p)
SELECT * FROM q WHERE reason IS NOT NULL
"""

STREAM_RATING_COUNTS_SQL = "SELECT app_id, score, count(*) AS n FROM play_reviews GROUP BY ALL"

STREAM_HOURLY_VOLUME_SQL = f"""
SELECT app_id, date_trunc('hour', {_parse('at')}) AS window_start, count(*) AS n,
       avg(score) FILTER ({_star('score')}) AS mean_score
FROM play_reviews WHERE {_parse('at')} IS NOT NULL GROUP BY ALL
"""

STREAM_LOW_RATING_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT app_id, {_parse('at')}::DATE AS day, count(*) AS n,
         (count(*) FILTER (score IN (1, 2)))::DOUBLE / count(*) AS low_share
  FROM play_reviews WHERE {_parse('at')} IS NOT NULL AND {_star('score')} GROUP BY ALL)
WHERE n >= 20 AND low_share >= 0.5
"""

STREAM_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS n FROM (SELECT unnest({_kept(_clean('content'))}) AS term FROM play_reviews)
GROUP BY term
"""

def _json_int(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({j}, '{path}') AS INTEGER) END")


def _json_str(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') <> 'NULL' THEN json_extract_string({j}, '{path}') END"


def _json_time(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN "
            f"timezone('UTC', TRY_CAST(json_extract_string({j}, '{path}') AS TIMESTAMPTZ)) END")


_API_ROWS = f"""
WITH p AS ({_PAGES}),
e AS (SELECT app_id, next, n_data, unnest(json_extract(j, '$.data[*]')) AS el
      FROM p WHERE feed = 'apple_api' AND status = 200 AND parsed)
SELECT {_json_str('el', '$.id')} AS id, {_json_str('el', '$.type')} AS type,
       CASE WHEN json_type(el, '$.attributes') = 'OBJECT' THEN struct_pack(
         date := {_json_time('el', '$.attributes.date')},
         developerResponse := CASE WHEN json_type(el, '$.attributes.developerResponse') = 'OBJECT'
           THEN struct_pack(id := {_json_int('el', '$.attributes.developerResponse.id')},
                            body := {_json_str('el', '$.attributes.developerResponse.body')},
                            modified := {_json_time('el', '$.attributes.developerResponse.modified')}) END,
         review := {_json_str('el', '$.attributes.review')},
         rating := {_json_int('el', '$.attributes.rating')},
         isEdited := CASE WHEN json_type(el, '$.attributes.isEdited') = 'BOOLEAN'
                          THEN json_extract(el, '$.attributes.isEdited')::BOOLEAN END,
         userName := {_json_str('el', '$.attributes.userName')},
         title := {_json_str('el', '$.attributes.title')}) END AS attributes,
       {_offset('next')} AS "offset", n_data::INTEGER AS n_batch, app_id
FROM e
"""

COLLECT_APPLE_API_SQL = _API_ROWS

NEW_APPLE_REVIEWS_SQL = f"""
WITH c AS ({_API_ROWS})
SELECT app_id, id, arg_max_null(attributes.date, {_key("attributes.date", "attributes.rating")}) AS review_date,
       arg_max_null(attributes.rating, {_key("attributes.date", "attributes.rating")}) AS rating
FROM c
WHERE id IS NOT NULL AND (app_id, id) NOT IN (
  SELECT (app_id, id) FROM appstore_api_reviews WHERE id IS NOT NULL AND app_id IS NOT NULL)
GROUP BY app_id, id
"""

_FETCH_KEY = _key("at", "content", "score", "app_id", "userName", "thumbsUpCount", "replyContent", "appVersion")
_STORED_KEY = _key("t", "content", "app_id", "userName", "score", "thumbsUpCount", "replyContent", "appVersion")

UPSERT_GOOGLE_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM play_records WHERE reviewId IS NOT NULL),
s AS (SELECT *, {_parse('at')} AS t FROM play_reviews
      WHERE reviewId IS NOT NULL AND reviewId NOT IN (SELECT reviewId FROM f))
SELECT reviewId, arg_max_null(app_id, {_FETCH_KEY}) AS app_id, arg_max_null(userName, {_FETCH_KEY}) AS userName,
       arg_max_null(content, {_FETCH_KEY}) AS content, arg_max_null(score, {_FETCH_KEY}) AS score,
       arg_max_null(thumbsUpCount, {_FETCH_KEY}) AS thumbsUpCount,
       timezone('UTC', arg_max_null("at", {_FETCH_KEY})) AS "at",
       arg_max_null(replyContent, {_FETCH_KEY}) AS replyContent,
       arg_max_null(appVersion, {_FETCH_KEY}) AS appVersion, 'fetch' AS source
FROM f GROUP BY reviewId
UNION ALL
SELECT reviewId, arg_max_null(app_id, {_STORED_KEY}), arg_max_null(userName, {_STORED_KEY}),
       arg_max_null(content, {_STORED_KEY}), arg_max_null(score, {_STORED_KEY}),
       arg_max_null(thumbsUpCount, {_STORED_KEY}), arg_max_null(t, {_STORED_KEY}),
       arg_max_null(replyContent, {_STORED_KEY}), arg_max_null(appVersion, {_STORED_KEY}), 'stored'
FROM s GROUP BY reviewId
"""

EDITED_SHARE_SQL = """
WITH d AS (SELECT app_id, id, any_value(coalesce(attributes.isEdited, false)) AS edited,
                  any_value(attributes.rating) AS rating
           FROM appstore_api_reviews WHERE id IS NOT NULL GROUP BY app_id, id)
SELECT app_id, count(*) AS n, count(*) FILTER (edited) AS n_edited,
       (count(*) FILTER (edited))::DOUBLE / count(*) AS edited_share,
       avg(rating) FILTER (edited) AS edited_mean_rating
FROM d GROUP BY app_id
"""


_NON_ASCII_LETTER = "regexp_matches(regexp_replace(review, '[\\x00-\\x7F]', '', 'g'), '\\p{L}')"

REVIEW_LANGUAGE_MIX_SQL = f"""
WITH {_R}, l AS (
  SELECT store, app_id, date_trunc('week', review_date)::DATE AS week,
         CASE WHEN regexp_matches(review, '[ăđơưạảấầẩẫậắằẳẵặẹẻẽếềểễệịỉọỏốồổỗộớờởỡợụủứừửữựỵỷỹ\\x{{306}}\\x{{309}}\\x{{31B}}\\x{{323}}]') THEN 'vi'
              WHEN regexp_matches(review, '[a-z]') AND NOT {_NON_ASCII_LETTER}
                   AND NOT regexp_matches(review, '\\p{{M}}') THEN 'en'
              WHEN regexp_matches(review, '\\p{{L}}') THEN 'other' END AS lang
  FROM r WHERE review_date IS NOT NULL)
SELECT store, app_id, week, count(*) AS n,
       avg((lang = 'vi')::DOUBLE) AS vi_share, avg((lang = 'en')::DOUBLE) AS en_share,
       avg((lang = 'other')::DOUBLE) AS other_share
FROM l WHERE lang IS NOT NULL GROUP BY ALL
"""


VERSION_KEYWORD_SHARE_SQL = f"""
WITH v AS (
  SELECT app_id, appVersion, count(*) AS n,
         count(*) FILTER (len(list_filter({_tokens(_clean('content'))},
                          lambda t: t IN ('crash', 'crashes', 'giật', 'lag', 'login', 'lỗi'))) > 0) AS n_mentions,
         min({_parse('at')}) AS first_at
  FROM play_reviews WHERE appVersion IS NOT NULL GROUP BY ALL)
SELECT app_id, appVersion, n, n_mentions, n_mentions / n AS mention_share,
       lag(appVersion) OVER w AS prev_version, lag(n_mentions / n) OVER w AS prev_share
FROM v WHERE first_at IS NOT NULL
WINDOW w AS (PARTITION BY app_id ORDER BY first_at, appVersion)
"""


def _utc(x: str) -> str:
    return f"timezone('UTC', {_q(x)})"


def _greatest(*cols: str) -> str:
    """Sort order with the greatest row first, NULL lowest in every column."""
    return ", ".join(f"{_q(c)} DESC NULLS LAST" for c in cols)


RECRAWL_QUEUE_SQL = f"""
WITH p AS (
  SELECT app_id, country, page_no, status = 404 OR (status = 200 AND parsed AND next IS NULL) AS ends,
         status = 200 AND parsed AND next IS NOT NULL AS leads_on, {_offset('next')} AS cursor
  FROM ({_PAGES}) WHERE feed = 'apple_api' AND page_no >= 0
  QUALIFY row_number() OVER (PARTITION BY app_id, country, page_no ORDER BY {_greatest('fetched_at', 'status', 'body')}) = 1),
t AS (SELECT DISTINCT store, app_id, coalesce(country, 'vn') AS country FROM target_apps),
s AS (  -- the first page after which a crawl did not go on
  SELECT app_id, country, min(page_no) AS page_no
  FROM (SELECT app_id, country, 0 AS page_no FROM t WHERE store = 'apple'
        UNION ALL SELECT app_id, country, page_no + 1 FROM p WHERE leads_on) c
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE leads_on AND (p.app_id, p.country, p.page_no) = (c.app_id, c.country, c.page_no))
  GROUP BY ALL)
SELECT 'apple_api' AS feed, t.app_id, t.country, coalesce(b.cursor, '1') AS "offset"
FROM t JOIN s USING (app_id, country) LEFT JOIN p USING (app_id, country, page_no)
LEFT JOIN p b ON (b.app_id, b.country, b.page_no) = (s.app_id, s.country, s.page_no - 1)
WHERE store = 'apple' AND NOT coalesce(p.ends, false)
UNION ALL
SELECT 'apple_web', app_id, country, NULL FROM t
WHERE store = 'apple' AND (app_id, country) NOT IN (SELECT (app_id, country) FROM captures WHERE feed = 'apple_web' AND status = 200)
UNION ALL
SELECT DISTINCT 'google', app_id, NULL, NULL FROM t WHERE store = 'google' AND app_id NOT IN (SELECT app_id FROM play_records)
"""

_MASTER = "store, app_id, review_id, user_name, title, review, rating, review_date, version, reply, replied_at"
_MASTER_ORDER = _greatest("review_date", "review", *[c for c in _MASTER.split(", ") if c not in ("review_date", "review")])

REVIEW_MASTER_SQL = f"""
WITH g AS (
  SELECT true AS is_fetch, 'google' AS store, app_id, reviewId AS review_id, userName AS user_name, NULL AS title, content AS review,
         score AS rating, {_utc('at')} AS review_date, appVersion AS version, replyContent AS reply, {_utc('repliedAt')} AS replied_at
  FROM play_records
  UNION ALL
  SELECT false, 'google', app_id, reviewId, userName, NULL, content, score, {_parse('at')}, appVersion, replyContent, {_parse('repliedAt')}
  FROM play_reviews WHERE reviewId NOT IN (SELECT reviewId FROM play_records)),
a AS (
  SELECT 'apple' AS store, app_id, id AS review_id, attributes.userName AS user_name, attributes.title AS title, attributes.review AS review,
         attributes.rating AS rating, {_utc('attributes.date')} AS review_date, NULL AS version,
         attributes.developerResponse.body AS reply, {_utc('attributes.developerResponse.modified')} AS replied_at
  FROM appstore_api_reviews WHERE id IS NOT NULL)
SELECT {_MASTER} FROM g QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {_MASTER_ORDER}) = 1
UNION ALL
SELECT {_MASTER} FROM a QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY {_MASTER_ORDER}) = 1
UNION ALL
(SELECT DISTINCT 'apple', app_id, NULL, user_name, title, review,
        TRY_CAST(nullif(regexp_extract(rating, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER), {_utc('review_date')}, NULL, NULL, NULL
 FROM appstore_web_reviews w
 WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.app_id = w.app_id AND a.user_name = w.user_name AND a.review_date = {_utc('w.review_date')}
                                     AND {_trim('a.review')} = {_trim('w.review')}))
"""

EMERGING_COMPLAINTS_SQL = f"""
WITH {_R}, low AS (SELECT store, coalesce(app_id, '<null>') AS app, app_id, date_trunc('week', review_date)::DATE AS week, review
                   FROM r WHERE rating IN (1, 2) AND review_date IS NOT NULL),
total AS (SELECT store, app, week, count(*) AS n FROM low GROUP BY ALL),
term AS (SELECT store, app, any_value(app_id) AS app_id, week, term, count(*) AS n
         FROM (SELECT *, unnest(list_distinct({_kept('review')})) AS term FROM low) GROUP BY store, app, week, term),
f AS (SELECT t.*, total.n AS total_n,
             (SELECT sum(b.n) FROM total b WHERE b.store = t.store AND b.app = t.app AND b.week BETWEEN t.week - 28 AND t.week - 7) AS base_total,
             coalesce((SELECT sum(b.n) FROM term b WHERE b.store = t.store AND b.app = t.app AND b.term = t.term
                                                      AND b.week BETWEEN t.week - 28 AND t.week - 7), 0) AS base_n
      FROM term t JOIN total USING (store, app, week) WHERE t.n >= 5)
SELECT store, app_id, week, term, n, n / total_n AS share, (base_n / base_total)::DOUBLE AS base_share
FROM f WHERE base_total > 0 AND n * base_total > 3 * base_n * total_n
"""

FILL_REVIEW_VERSIONS_SQL = f"""
WITH v AS ({VERSION_RATINGS_SQL}),
r AS (SELECT row_number() OVER () AS k, reviewId, app_id, {_parse('at')} AS at_ts, score, appVersion FROM play_reviews),
f AS (SELECT r.k, arg_max(v.appVersion, (v.first_at, v.appVersion)) AS version
      FROM r JOIN v ON r.app_id IS NOT DISTINCT FROM v.app_id AND v.first_at <= r.at_ts WHERE r.appVersion IS NULL GROUP BY r.k)
SELECT reviewId, app_id, at_ts, score, coalesce(appVersion, version) AS version, appVersion IS NULL AND version IS NOT NULL AS inferred
FROM r LEFT JOIN f USING (k)
"""

_SHOWN = "reviewId, app_id, content, score, \"at\", replyContent"
_ONE_SHOWN = f"QUALIFY row_number() OVER (PARTITION BY reviewId ORDER BY {_greatest('at', 'content', 'score', 'replyContent', 'app_id')}) = 1"

REVIEW_HISTORY_SQL = f"""
WITH a AS (SELECT {_SHOWN} FROM (SELECT * REPLACE ({_parse('at')} AS "at") FROM play_reviews WHERE reviewId IS NOT NULL) {_ONE_SHOWN}),
b AS (SELECT {_SHOWN} FROM (SELECT * REPLACE ({_utc('at')} AS "at") FROM play_records) {_ONE_SHOWN}),
s AS (SELECT a.*, b.reviewId IS NOT NULL AS shown, (a.content, a.score, a.replyContent) IS NOT DISTINCT FROM (b.content, b.score, b.replyContent) AS same,
             a.app_id IN (SELECT app_id FROM play_records) IS TRUE AS fetched
      FROM a LEFT JOIN b USING (reviewId))
SELECT {_SHOWN}, TIMESTAMP '2025-01-03' AS valid_from,
       CASE WHEN (shown AND NOT same) OR (NOT shown AND fetched) THEN TIMESTAMP '2025-01-05' END AS valid_to
FROM s
UNION ALL
SELECT {_SHOWN}, TIMESTAMP '2025-01-05', NULL FROM b WHERE reviewId NOT IN (SELECT reviewId FROM s WHERE same AND shown)
"""

SEARCH_REVIEWS_SQL = f"""
WITH {_R}, d AS (SELECT row_number() OVER () AS k, *, {_tokens('review')} AS tokens FROM ({_DEDUP}) WHERE len({_tokens('review')}) > 0),
q AS (SELECT search, unnest(list_distinct({_tokens('search')})) AS term
      FROM (SELECT unnest(['login error', 'battery drain', 'lag server', 'mất tiền']) AS search)),
w AS (SELECT k, len(tokens) AS len, term, count(*) AS tf FROM (SELECT k, tokens, unnest(tokens) AS term FROM d) GROUP BY ALL),
x AS (SELECT term, count(*) AS df FROM w GROUP BY term),
t AS (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM d),
m AS (SELECT search, k, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS score
      FROM q JOIN w USING (term) JOIN x USING (term), t GROUP BY search, k)
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, store, app_id NULLS FIRST, user_name NULLS FIRST,
                                   review_date NULLS FIRST, review NULLS FIRST))::INTEGER AS rank,
       store, app_id, user_name, review_date, review, score
FROM m JOIN d USING (k) QUALIFY rank <= 20
"""

STREAM_OVERDUE_REPLIES_SQL = f"""
WITH low AS (
  SELECT reviewId, app_id, score, {_parse('at')} AS "at" FROM play_reviews WHERE score IN (1, 2) AND reviewId IS NOT NULL AND {_parse('at')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reviewId ORDER BY {_parse('at')}, score, app_id NULLS FIRST) = 1),
a AS (SELECT reviewId, {_parse('repliedAt')} AS t FROM play_reviews WHERE replyContent IS NOT NULL
      UNION ALL SELECT reviewId, {_utc('repliedAt')} FROM play_records WHERE replyContent IS NOT NULL)
SELECT *, "at" + INTERVAL 48 HOUR AS due_at FROM low
WHERE "at" + INTERVAL 48 HOUR <= TIMESTAMP '2025-01-05'
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.reviewId = low.reviewId AND t BETWEEN "at" AND "at" + INTERVAL 48 HOUR)
"""


# Job name -> statement, for every job whose result this module states.
BY_JOB = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
