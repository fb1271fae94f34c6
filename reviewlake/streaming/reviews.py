"""Streaming aggregates and deduplication of Google review snapshot rows.

Rows arrive as Parquet files in a folder. Aggregates are complete-mode
results; each micro-batch's full result replaces the output folder, so
replaying a batch after a restart rewrites the same content. Deduplication
appends each new review id once to a Parquet file sink, whose commit log makes
the output exactly-once. All state is checkpointed under the caller's
checkpoint location, so a restarted query neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.functions import clean_review, is_star_rating, parse_review_time, tokenize

# State store for large keyed state (for example every review id seen):
# RocksDB keeps it on local disk with changelog checkpoints instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def review_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  schema: StructType = schemas.GOOGLE_SCHEMA) -> DataFrame:
    """Google snapshot rows, or rows of another `schema`, arriving as Parquet files in `folder`.

    `folder` may be a glob pattern; what it matches are folders or single files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def rating_counts(rows: DataFrame) -> DataFrame:
    """Running rows per (app_id, score); NULLs are their own values."""
    return rows.groupBy("app_id", "score").agg(F.count(F.lit(1)).alias("n"))


def distinct_reviews(rows: DataFrame) -> DataFrame:
    """Each non-NULL review id once (first arrival wins)."""
    return (rows.where(F.col("reviewId").isNotNull())
            .select("reviewId", "app_id", "score")
            .dropDuplicates(["reviewId"]))


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Rows and mean 1-5 score per app and UTC hour of review time."""
    t = parse_review_time("at")
    timed = rows.select("app_id", "score", t.alias("time")).where(F.col("time").isNotNull())
    return (timed.groupBy("app_id", F.window("time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(is_star_rating("score"), F.col("score"))).alias("mean_score"))
            .select("app_id", F.col("w.start").alias("window_start"), "n", "mean_score"))


def daily_low_share(rows: DataFrame) -> DataFrame:
    """Rated rows and share of 1-2 scores per app and UTC day."""
    t = parse_review_time("at")
    rated = (rows.select("app_id", "score", t.alias("time"))
             .where(F.col("time").isNotNull() & is_star_rating("score")))
    return (rated.groupBy("app_id", F.window("time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(F.col("score").isin(1, 2), 1.0).otherwise(0.0)).alias("low_share"))
            .select("app_id", F.to_date("w.start").alias("day"), "n", "low_share"))


def low_rating_alerts(daily: DataFrame, min_rated: int = 20, min_low_share: float = 0.5) -> DataFrame:
    return daily.where((F.col("n") >= min_rated) & (F.col("low_share") >= min_low_share))


def term_counts(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Running occurrences of non-stop-word tokens of the cleaned review text."""
    stop = sorted({w.lower() for w in stop_words})
    terms = rows.select(F.explode(tokenize(clean_review("content"))).alias("term"))
    if stop:
        terms = terms.where(~F.col("term").isin(stop))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def replace_output(path: str, finish=None):
    """foreachBatch writer that replaces `path` with the batch's (complete) result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.write.mode("overwrite").parquet(path)
    return write


def run_complete(result: DataFrame, output: str, checkpoint: str, finish=None,
                 available_now: bool = True) -> StreamingQuery:
    """Run a complete-mode aggregate, keeping its latest full result at `output`."""
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace_output(output, finish)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_append(result: DataFrame, output: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Run an append-mode query into a Parquet file sink (exactly-once output)."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
