"""Stratified sampling with exact per-stratum sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.ranking import add_position, join_null_safe

_MAX_LONG = (1 << 63) - 1


def uniform_draw(cols: Sequence[str], seed: int):
    """A value in [0, 1) from a seeded hash of the row's columns."""
    return (F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_MAX_LONG))
            / F.lit(float(1 << 63)))


def stratified_sample(df: DataFrame, strata: Sequence[str], fraction: float, seed: int,
                      margin_sd: float = 5.0) -> DataFrame:
    """round(fraction * m) rows of each stratum of m rows: those with the smallest
    seeded hash.

    Each row gets a uniform draw u from xxhash64(seed, row), so the same seed
    gives the same rows. Only rows whose u falls under a per-stratum threshold a
    few standard deviations above `fraction` are ranked (a small multiple of the
    sample, never the whole table); a stratum that ends up with too few such
    candidates, which is very unlikely, is ranked in full instead. The result is
    the same as ranking every row. `margin_sd` is the threshold's margin in
    standard deviations of the stratum's expected sample size.
    """
    strata = list(strata)
    cols = df.columns
    u = uniform_draw(cols, seed)
    sizes = (df.groupBy(*strata).agg(F.count(F.lit(1)).alias("__m"))
             .withColumn("__want", F.round(F.col("__m") * F.lit(fraction)).cast("long"))
             .withColumn("__limit", F.least(F.lit(1.0), F.lit(fraction)
                                            + margin_sd * F.sqrt(F.lit(fraction) / F.col("__m"))
                                            + 2 / F.col("__m"))))
    keyed = join_null_safe(df.withColumn("__u", u), sizes, strata)
    candidates = keyed.where(F.col("__u") < F.col("__limit"))
    ranked = add_position(candidates, strata, [F.col("__u")], "__pos")
    enough = (candidates.groupBy(*strata, "__want").agg(F.count(F.lit(1)).alias("__have"))
              .where(F.col("__have") >= F.col("__want")).select(*strata))
    picked = join_null_safe(ranked, enough, strata, "left_semi") if strata else ranked
    short = join_null_safe(sizes.where(F.col("__want") > 0).select(*strata), enough, strata, "left_anti")
    fallback = add_position(join_null_safe(keyed, short, strata, "left_semi"), strata, [F.col("__u")], "__pos")
    chosen = picked.unionByName(fallback)
    return chosen.where(F.col("__pos") <= F.col("__want")).select(*cols)


def sample_for_labeling(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of reviews with text per (store, app, rating) stratum."""
    rows = reviews.where(F.col("review").isNotNull())
    return stratified_sample(rows, ["store", "app_id", "rating"], fraction, seed)
