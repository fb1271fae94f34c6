"""Catalog table publishing, per-app replacement and deletion."""

from __future__ import annotations

import tempfile

from reviewlake import schemas
from reviewlake.sinks.tables import (
    delete_apps,
    overwrite_table,
    publish_partitioned_reviews,
    read_app_reviews,
    read_reviews_table,
    replace_apps,
)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.UNIFIED_SCHEMA)


ROWS = [("a", 5, "u1", None, "007", "apple"), ("b", 1, "u2", None, "007", "apple"),
        ("c", 2, "u3", None, "", "apple"), ("d", 3, "u4", None, None, "google"),
        ("e", 4, "u5", None, "g.app", "google"), ("e", 4, "u5", None, "g.app", "google")]


def test_overwrite_twice_keeps_one_copy(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    df = _reviews(spark, ROWS)
    overwrite_table(df, "t_serving.reviews", root)
    overwrite_table(df, "t_serving.reviews", root)
    assert read_reviews_table(spark, "t_serving.reviews").count() == len(ROWS)


def test_delete_keeps_null_ids_and_ignores_missing_table(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    ids = spark.createDataFrame([("007",), ("g.app",)], "app_id string")
    assert delete_apps(spark, "t_missing.reviews", ids, root) is False
    assert not spark.catalog.tableExists("t_missing.reviews")
    overwrite_table(_reviews(spark, ROWS), "t_delete.reviews", root)
    assert delete_apps(spark, "t_delete.reviews", ids, root) is True
    left = sorted((r.review, r.app_id) for r in read_reviews_table(spark, "t_delete.reviews").collect())
    assert left == [("c", ""), ("d", None)]


def test_partitioned_table_keeps_ids_and_replaces_per_app(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    publish_partitioned_reviews(_reviews(spark, ROWS), "t_part.reviews", root)
    back = sorted(map(tuple, read_reviews_table(spark, "t_part.reviews").collect()), key=str)
    assert back == sorted(ROWS, key=str)
    assert [r.review for r in read_app_reviews(spark, "t_part.reviews", "apple", "007").collect()] in (
        ["a", "b"], ["b", "a"])
    new = _reviews(spark, [("f", 5, "u6", None, "g.app", "google")])
    replace_apps(new, "t_part.reviews")
    replace_apps(new, "t_part.reviews")
    back = sorted(r.review for r in read_reviews_table(spark, "t_part.reviews").collect())
    assert back == ["a", "b", "c", "d", "f"]


def test_partitioned_table_republished_then_refreshed(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    publish_partitioned_reviews(_reviews(spark, ROWS), "t_part2.reviews", root)
    publish_partitioned_reviews(_reviews(spark, ROWS[:2]), "t_part2.reviews", root)
    assert sorted(r.review for r in read_reviews_table(spark, "t_part2.reviews").collect()) == ["a", "b"]
    replace_apps(_reviews(spark, [("z", 1, "u9", None, "007", "apple")]), "t_part2.reviews")
    assert [r.review for r in read_reviews_table(spark, "t_part2.reviews").collect()] == ["z"]


def test_delete_from_partitioned_table_keeps_its_partitions(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    publish_partitioned_reviews(_reviews(spark, ROWS), "t_part3.reviews", root)
    ids = spark.createDataFrame([("007",), ("g.app",)], "app_id string")
    assert delete_apps(spark, "t_part3.reviews", ids, root) is True
    left = sorted((r.review, r.app_id) for r in read_reviews_table(spark, "t_part3.reviews").collect())
    assert left == [("c", ""), ("d", None)]


def test_replace_table_of_another_format_schema_or_partitioning(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS t_other")
    old = f"{root}/old-json"
    spark.createDataFrame([("x", 1)], "review string, stars int").write.json(old)
    spark.sql(f"CREATE TABLE t_other.external (review string, stars int) USING json LOCATION '{old}'")
    spark.sql("CREATE TABLE t_other.owned USING parquet AS SELECT 'kept' AS review")
    for name in ("t_other.external", "t_other.owned"):
        overwrite_table(_reviews(spark, ROWS), name, root)
        assert sorted(map(tuple, read_reviews_table(spark, name).collect()), key=str) == sorted(ROWS, key=str)
    publish_partitioned_reviews(_reviews(spark, ROWS), "t_other.external", root)
    assert [r.review for r in read_app_reviews(spark, "t_other.external", "google", "g.app").collect()] == ["e", "e"]
    # No data of the replaced tables is lost.
    assert spark.read.json(old).count() == 1
    aside = [t.name for t in spark.catalog.listTables("t_other") if t.name.startswith("owned_")]
    assert [r.review for r in spark.table(f"t_other.{aside[0]}").collect()] == ["kept"]
