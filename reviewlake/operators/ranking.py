"""Ordering helpers that stay balanced when one group holds much of the data.

`add_position` numbers the rows of each group in a given order without ever
putting a whole group into one task: a global sort range-partitions the rows
(a large group spans many partitions), each row's index inside its partition
comes from `monotonically_increasing_id`, and a small table of per-(group,
partition) counts supplies the offset of the rows of that group in earlier
partitions. The offset table has at most one row per group and partition.
The sorted rows are written once: a second sort for the offsets could draw
other partition boundaries and so disagree with the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL; keeps the left key columns."""
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def add_position(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 name: str = "position") -> DataFrame:
    """Add the 1-based position (bigint) of each row within its group in `order`.

    Rows tied on every ordering column take consecutive positions in any order.
    NULL group values form their own group.
    """
    group_cols = list(group_cols)
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in group_cols], *order)
    rid = F.monotonically_increasing_id()
    indexed = ordered.select("*", rid.alias("__rid"))
    indexed = materialize(indexed.select(
        *df.columns,
        F.shiftright("__rid", _ROW_BITS).alias("__part"),
        F.col("__rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("__row")), "positions")
    stats = indexed.groupBy(*group_cols, "__part").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = stats.drop("__n")
    out = join_null_safe(indexed, stats, group_cols + ["__part"])
    return (out.withColumn(name, (F.col("__row") - F.col("__first") + 1 + F.col("__before")).cast("long"))
            .drop("__part", "__row", "__first", "__before"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first k rows of each group in `order`, numbered 1..k (int).

    Spark plans `row_number() <= k` with a partial group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("int")))


def first_reaching(df: DataFrame, group_cols: Sequence[str], value: str, fractions: dict[str, float],
                   accuracy: int = 10_000, band: float = 0.002) -> DataFrame:
    """Per group, for each fraction q the smallest value d with at least q of the
    group's values <= d (exact).

    No group is sorted in full: `percentile_approx` (rank error at most n /
    `accuracy`) brackets each answer between its estimates at q - `band` and
    q + `band`; rows below the bracket are only counted, and only the rows
    inside it (about 2 * `band` of the group) are ranked with `add_position`.
    """
    group_cols = list(group_cols)
    items = list(fractions.items())
    probes = []
    for _, q in items:
        probes += [max(0.0, q - band), min(1.0, q + band)]
    brackets = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probes, accuracy).alias("__pa"))
    keyed = join_null_safe(df.select(*group_cols, value), brackets, group_cols)
    lows = [F.col("__pa")[2 * i] for i in range(len(items))]
    highs = [F.col("__pa")[2 * i + 1] for i in range(len(items))]
    below = keyed.groupBy(*group_cols).agg(
        *[F.count(F.when(F.col(value) < lows[i], 1)).alias(f"__below{i}") for i in range(len(items))])
    bands = None
    for i in range(len(items)):
        part = (keyed.where(F.col(value).between(lows[i], highs[i]))
                .select(*group_cols, value, F.lit(i).alias("__q")))
        bands = part if bands is None else bands.unionByName(part)
    ranked = add_position(bands, group_cols + ["__q"], [F.col(value).asc()], "__pos")
    ranked = join_null_safe(join_null_safe(ranked, below, group_cols), brackets.drop("__pa"), group_cols)
    aggs = []
    for i, (out_name, q) in enumerate(items):
        ratio = Fraction(str(q)).limit_denominator(10_000)
        num, den = ratio.numerator, ratio.denominator
        rank = F.col(f"__below{i}") + F.col("__pos")
        reached = (F.col("__q") == i) & (rank * den >= F.col("n") * num)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(out_name))
    answers = ranked.groupBy(*group_cols).agg(*aggs)
    return join_null_safe(brackets.drop("__pa"), answers, group_cols, "left").select(
        *group_cols, "n", *[name for name, _ in items])
