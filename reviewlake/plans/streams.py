"""Streaming jobs over the Google snapshot rows; each returns its final result.

The stored play_reviews table is replayed as a stream, the query runs until
every available file is processed (trigger availableNow) and the sink's
content is read back. Checkpoints and outputs live in a fresh folder under
the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas, session
from reviewlake.functions import default_stop_words
from reviewlake.streaming import replies
from reviewlake.streaming import reviews as streams


def _table(tables_dir: str, name: str) -> str:
    """The place of a table that is one Parquet file or a folder of them.

    A stream takes a single file only as the match of a pattern; this one matches nothing else.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", streams.ROCKSDB_PROVIDER)
    return streams.review_stream(spark, _table(tables_dir, "play_reviews"))


def _complete(spark: SparkSession, result: DataFrame, finish=None) -> DataFrame:
    run = session.new_run_folder(spark, "streams")
    streams.run_complete(result, f"{run}/output", f"{run}/checkpoint", finish).awaitTermination()
    return spark.read.parquet(f"{run}/output")


def stream_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(spark, streams.rating_counts(_source(spark, tables_dir)))


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(spark, streams.hourly_volume(_source(spark, tables_dir)))


def stream_low_rating_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(spark, streams.daily_low_share(_source(spark, tables_dir)),
                     finish=streams.low_rating_alerts)


def stream_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _source(spark, tables_dir)
    return _complete(spark, streams.term_counts(rows, default_stop_words(spark)))


def stream_dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = session.new_run_folder(spark, "streams")
    query = streams.run_append(streams.distinct_reviews(_source(spark, tables_dir)),
                               f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/output")


def stream_overdue_replies(spark: SparkSession, tables_dir: str, now: str = "2025-01-05 00:00:00") -> DataFrame:
    """Low-rated reviews due by `now` without a reply, from both Google tables as streams."""
    stored = _source(spark, tables_dir)
    fetched = streams.review_stream(spark, _table(tables_dir, "play_records"), schema=schemas.GOOGLE_RECORD_SCHEMA)
    run = session.new_run_folder(spark, "streams")
    replies.run_reply_states(replies.reply_states(stored, fetched), f"{run}/output", f"{run}/checkpoint").awaitTermination()
    return replies.overdue_replies(spark, f"{run}/output", now)
