"""Streaming jobs equal their batch answers and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.plans import reference_sql
from reviewlake.plans import streams as jobs
from reviewlake.streaming import replies
from reviewlake.streaming import reviews as streams
from reviewlake.sources.tables import read_table
from tests.compare import bag, duckdb_rows
from tests.conftest import tables_dir


def _split_source(spark, parts):
    """Copy play_reviews into `parts` Parquet files of a new folder (the stream's input)."""
    rows = read_table(spark, tables_dir("sf0.001"), "play_reviews")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    rows.repartition(parts).write.mode("overwrite").parquet(folder + "/all")
    return rows, folder + "/all"


def test_counts_survive_restart_without_double_counting(spark):
    rows, src = _split_source(spark, 4)
    run = tempfile.mkdtemp(prefix="stream-run-")
    for _ in range(2):
        stream = streams.review_stream(spark, src, max_files_per_trigger=1)
        streams.run_complete(streams.rating_counts(stream), run + "/out", run + "/ck").awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(run + "/out").collect()), key=str)
    want = sorted(map(tuple, rows.groupBy("app_id", "score").agg(F.count(F.lit(1)).alias("n")).collect()), key=str)
    assert got == want


def test_dedup_emits_each_id_once_across_restarts(spark):
    rows, src = _split_source(spark, 3)
    run = tempfile.mkdtemp(prefix="stream-run-")
    for _ in range(2):
        stream = streams.review_stream(spark, src, max_files_per_trigger=1)
        streams.run_append(streams.distinct_reviews(stream), run + "/out", run + "/ck").awaitTermination()
    out = spark.read.parquet(run + "/out")
    ids = [r.reviewId for r in out.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.reviewId for r in rows.where(F.col("reviewId").isNotNull()).collect()}
    pairs = {(r.reviewId, r.app_id, r.score) for r in rows.collect()}
    assert all((r.reviewId, r.app_id, r.score) in pairs for r in out.collect())


def test_schema_of_stream_source_is_fixed(spark):
    _, src = _split_source(spark, 2)
    assert streams.review_stream(spark, src).schema == schemas.GOOGLE_SCHEMA


def test_overdue_replies_in_any_order_and_after_restarts(spark):
    stored = read_table(spark, tables_dir("odd"), "play_reviews")
    fetched = read_table(spark, tables_dir("odd"), "play_records")
    now = "2025-01-05 00:00:00"
    results = []
    for order in (stored, fetched), (fetched, stored):
        run = tempfile.mkdtemp(prefix="stream-run-")
        folders = {id(stored): run + "/stored", id(fetched): run + "/fetched"}
        for rows in (stored, fetched):
            rows.limit(0).write.parquet(folders[id(rows)])
        for rows in order:  # the second table arrives after a restart, in several batches
            rows.repartition(3).write.mode("append").parquet(folders[id(rows)])
            one = streams.review_stream(spark, run + "/stored", max_files_per_trigger=1)
            two = streams.review_stream(spark, run + "/fetched", max_files_per_trigger=2, schema=schemas.GOOGLE_RECORD_SCHEMA)
            replies.run_reply_states(replies.reply_states(one, two), run + "/out", run + "/ck").awaitTermination()
        results.append(sorted(map(tuple, replies.overdue_replies(spark, run + "/out", now).collect()), key=str))
    assert results[0] == results[1] and len({r[0] for r in results[0]}) == len(results[0]) > 0
    _, expected = duckdb_rows(tables_dir("odd"), reference_sql.STREAM_OVERDUE_REPLIES_SQL)
    assert bag(results[0]) == bag((r[0], r[1], r[2], r[3], r[4]) for r in expected)


@pytest.mark.parametrize("job", [
    jobs.stream_dedup_reviews,
    jobs.stream_term_counts,
    jobs.stream_rating_counts,
    jobs.stream_overdue_replies,
    jobs.stream_low_rating_alerts,
    jobs.stream_hourly_volume,
])
def test_streams_read_tables_of_one_or_many_files(spark, job):
    # Made-up reviews: one bad day of one app, every fifth review answered.
    rows = spark.range(40).select(
        F.format_string("r%02d", "id").alias("reviewId"), F.lit("crashes at login").alias("content"), F.lit(1).alias("score"),
        F.lit("2024-05-01 10:00:00").alias("at"), F.lit("app").alias("app_id"), F.when(F.col("id") % 5 == 0, "sorry").alias("replyContent"),
        F.when(F.col("id") % 5 == 0, "2024-05-01 12:00:00").alias("repliedAt"))
    files, folders = (tempfile.mkdtemp(prefix="stream-tables-") for _ in range(2))
    for name, schema in ("play_reviews", schemas.GOOGLE_SCHEMA), ("play_records", schemas.GOOGLE_RECORD_SCHEMA):
        table = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        table.repartition(3).write.parquet(os.path.join(folders, f"{name}.parquet"))
        pq.write_table(table.toArrow(), os.path.join(files, f"{name}.parquet"))
    one, many = (sorted(map(tuple, job(spark, folder).collect()), key=str) for folder in (files, folders))
    assert one == many and len(one) > 0
