"""Stratified sampling bounds and balanced ranking helpers."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlake.operators.ranking import add_position, first_reaching
from reviewlake.operators.sampling import sample_for_labeling, stratified_sample, uniform_draw
from reviewlake.plans.reviews import open_tables, reviews_of
from tests.conftest import tables_dir


def test_sample_bounds_subset_and_determinism(spark):
    r = reviews_of(open_tables(spark, tables_dir("sf0.01")))
    s1 = sample_for_labeling(r, 0.01, seed=3)
    rows = s1.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, sample_for_labeling(r, 0.01, seed=3).collect()), key=str)
    sizes = {(x.store, x.app_id, x.rating): x.c for x in r.where(F.col("review").isNotNull())
             .groupBy("store", "app_id", "rating").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {}
    for x in rows:
        got[(x.store, x.app_id, x.rating)] = got.get((x.store, x.app_id, x.rating), 0) + 1
    for key, m in sizes.items():
        k = got.get(key, 0)
        assert math.floor(0.01 * m) - 3 * math.sqrt(0.01 * m) - 1 <= k <= math.ceil(0.01 * m) + 3 * math.sqrt(0.01 * m) + 1
    # Every sampled row is an input row, each at most as often as it occurs.
    counts = {}
    for x in r.collect():
        counts[tuple(x)] = counts.get(tuple(x), 0) + 1
    for x in rows:
        counts[tuple(x)] -= 1
        assert counts[tuple(x)] >= 0


def test_positions_equal_row_number_with_a_hot_group(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot")).when(F.col("id") % 10 < 9, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    got = add_position(df, ["g"], [F.col("v").desc(), F.col("id")]).repartition(4)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_first_reaching_is_exact(spark):
    values = [5.0, 1.0, 3.0, 2.0, 4.0, 4.0, 10.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 7.0)], "g string, v double")
    out = {x.g: (x.n, x.p50, x.p90) for x in first_reaching(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert out == {"a": (7, 4.0, 10.0), "b": (1, 7.0, 7.0)}


def test_candidate_sampling_equals_ranking_every_row(spark):
    r = reviews_of(open_tables(spark, tables_dir("sf0.01"))).where(F.col("review").isNotNull())
    strata = ["store", "app_id", "rating"]
    rows = r.withColumn("u", uniform_draw(r.columns, 11)).collect()
    groups = {}
    for x in rows:
        groups.setdefault((x.store, x.app_id, x.rating), []).append(x)
    want = []
    for members in groups.values():
        k = int(math.floor(0.05 * len(members) + 0.5))
        want += [tuple(x)[:-1] for x in sorted(members, key=lambda x: x.u)[:k]]
    for margin in (5.0, -3.0):  # the negative margin forces the full-ranking fallback
        got = stratified_sample(r, strata, 0.05, 11, margin_sd=margin).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_first_reaching_exact_on_a_large_skewed_group(spark):
    df = spark.range(0, 200_000).select(
        F.when(F.col("id") % 5 < 4, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"),
        (((F.col("id") * 2654435761) % 100_003) / 7.0).alias("v"))
    got = {x.g: (x.n, x.p50, x.p90) for x in first_reaching(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    values = {}
    for x in df.collect():
        values.setdefault(x.g, []).append(x.v)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g] == (n, vs[math.ceil(0.5 * n) - 1], vs[math.ceil(0.9 * n) - 1])


def test_positions_of_a_large_table_with_columns_outside_the_order(spark):
    rows = spark.range(1_200_000).select(
        (F.col("id") % 3).alias("app"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("score"),
        F.repeat(F.lit("text "), F.pmod("id", F.lit(9)).cast("int")).alias("text"), "id")
    out = add_position(rows, ["app"], [F.col("score").desc()])
    got = out.groupBy("app").agg(F.count("*").alias("n"), F.countDistinct("position").alias("positions"),
                                 F.min("position").alias("low"), F.max("position").alias("high"),
                                 F.countDistinct("id").alias("ids"),
                                 F.sum(F.length("text"))).collect()
    assert len(got) == 3 and all(r.n == r.positions == r.high == r.ids == 400_000 and r.low == 1 for r in got)
