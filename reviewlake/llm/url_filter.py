"""Allow or block web addresses by rules, and where no rule fits by a learned judge.

The addresses that a rule decides are the labelled examples. Gradient-boosted trees
learn from their form only: length, depth, digit ratio, entropy, hyphens, parameters,
and how often hosts with the same ending, of up to three labels, were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRAINING_ROWS = 20_000  # labelled addresses to learn from, drawn by hash; the trees need no more
SUFFIX_LABELS = 3
BACK_OFF = 2.0  # addresses that the rate of the shorter suffix counts for
FEATURES = ("length", "depth", "digits", "entropy", "hyphens", "parameters", "suffix_rate", "suffix_rows")


@dataclass(frozen=True)
class UrlRule:
    """Decides `host` and its subdomains where the path starts with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return host & F.startswith("path", F.lit(self.path))


RULES = (UrlRule("net", "/", False), UrlRule("example.net", "/en/", True),
         UrlRule("example.com", "/de/", False), UrlRule("org", "/fr/", True))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for NULL or without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _count(pattern: str) -> Column:
    return F.regexp_count("url", F.lit(pattern)).cast("double")


def _features(urls: DataFrame) -> DataFrame:
    """Lexical features of `url`, `host` and `path`."""
    n = F.greatest(F.char_length("url"), F.lit(1))
    entropy = F.aggregate(
        F.array_distinct(F.split("url", "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            (lambda p: -p * F.log2(F.greatest(p, F.lit(1e-9))))((n - F.char_length(F.replace("url", c, F.lit("")))) / n)))
    return urls.select(
        "*", n.cast("double").alias("length"), F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (_count("[0-9]") / n).alias("digits"), entropy.alias("entropy"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"), _count(r"[?&][^=&#]+=").alias("parameters"))


def _suffix(labels: int) -> Column:
    """The last labels of `host`; NULL if it has fewer."""
    return F.when(F.size(F.split("host", r"\.")) >= labels, F.substring_index("host", ".", -labels))


def suffix_counts(labelled: DataFrame) -> DataFrame:
    """`seen` addresses and `blocked` ones (`label` 1) of each host suffix (`labels`, `suffix`)."""
    suffixes = F.array(*[F.struct(F.lit(i).alias("labels"), _suffix(i).alias("suffix")) for i in range(1, SUFFIX_LABELS + 1)])
    return (labelled.select("label", F.inline(suffixes)).where("suffix IS NOT NULL").groupBy("labels", "suffix")
            .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked")))


def with_suffix_rates(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `suffix_rate`, the share of blocked addresses under the longest suffix of `host`, drawn
    towards that of the shorter ones where there are few, and `suffix_rows`, the logarithm of their
    number. Rows with a `label` are among the counted; theirs is left out."""
    own = F.lit(1.0 if "label" in rows.columns else 0.0)
    label = F.col("label") if "label" in rows.columns else F.lit(0.0)
    out = rows.withColumns({"suffix_rate": F.lit(0.5), "suffix_rows": F.lit(0.0)})
    for i in range(1, SUFFIX_LABELS + 1):
        level = counts.where(F.col("labels") == i).select(F.col("suffix").alias("of"), "seen", "blocked")
        out = out.join(level, _suffix(i) == F.col("of"), "left")
        others = F.col("seen") - own
        rate = (F.col("blocked") - label + BACK_OFF * F.col("suffix_rate")) / (others + BACK_OFF)
        out = out.withColumns({"suffix_rate": F.coalesce(rate, "suffix_rate"), "suffix_rows": F.when(others > 0, F.log1p(others)).otherwise(
            F.col("suffix_rows"))}).drop("of", "seen", "blocked")
    return out


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge the `url` of every page: `page_id`, `host`, `path`, `rule` and `verdict`.

    The longest rule that fits decides; `rule` is NULL where the trees do. A NULL or
    malformed address has an empty host and path and is judged by the trees as well.
    Where the rules label no address, or all alike, the others get that verdict, or
    `allow`. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: (len(r.name), len(r.host))):  # the last that fits wins
        rule, allow = F.when(r.fits(), r.name).otherwise(rule), F.when(r.fits(), r.allow).otherwise(allow)
    urls = urls.select("*", rule.alias("rule"), allow.alias("allow"))

    labelled = urls.where("allow IS NOT NULL").select("url", "host", "path", (~F.col("allow")).cast("double").alias("label")).distinct()
    training = materialize(_features(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)), "labelled-urls")
    kinds = training.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        blocked = F.lit(kinds[0] == 1.0)
        judged = urls
    else:
        suffixes = materialize(suffix_counts(labelled), "suffixes")
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def vectors(rows: DataFrame) -> DataFrame:
            return features.transform(with_suffix_rates(rows, suffixes))

        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(vectors(training).select("features", "label"))
        judged = trees.transform(vectors(_features(urls)))
        blocked = F.col("prediction") == 1.0
    allowed = F.coalesce("allow", ~blocked)
    return judged.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))
