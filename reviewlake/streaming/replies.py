"""Low-rated Google reviews left without a reply, from live streams of reviews and replies.

Reviews and replies may arrive in any order and at any time, so no watermark drops a row.
The state keeps, for each review id, the review and the times of its replies. Each
micro-batch writes the reviews whose facts it changed to a folder of its own; a batch that is
repeated after a restart replaces that folder. The latest row of a review tells how it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions import parse_review_time

FACTS = "reviewId string, app_id string, score int, at timestamp, due_at timestamp, answered boolean, batch long"


def low_rated(stored: DataFrame) -> DataFrame:
    """Facts about reviews of one or two stars in rows of the stored snapshot."""
    at = parse_review_time("at")
    kept = F.col("reviewId").isNotNull() & F.col("score").isin(1, 2) & at.isNotNull()
    return stored.where(kept).select("reviewId", F.struct(at.alias("at"), "score", "app_id").alias("review"),
                                     F.lit(None).cast("timestamp").alias("replied_at"))


def replies(rows: DataFrame) -> DataFrame:
    """Facts about replies in rows of the snapshot or of a fetch, whatever the score."""
    time = F.col("repliedAt") if dict(rows.dtypes)["repliedAt"] == "timestamp" else parse_review_time("repliedAt")
    return (rows.where(F.col("reviewId").isNotNull() & F.col("replyContent").isNotNull() & time.isNotNull())
            .select("reviewId", F.lit(None).cast("struct<at: timestamp, score: int, app_id: string>").alias("review"), time.alias("replied_at")))


def reply_states(stored: DataFrame, fetched: DataFrame, hours: int = 48) -> DataFrame:
    """Each low-rated review with its due time and whether a reply came within `hours`.

    Of a repeated review the row smallest in (at, score, app_id) counts.
    """
    facts = low_rated(stored).unionByName(replies(stored)).unionByName(replies(fetched))
    by_review = facts.groupBy("reviewId").agg(F.min("review").alias("review"), F.collect_set("replied_at").alias("replied"))
    due = F.col("review.at") + F.make_dt_interval(hours=F.lit(hours))
    return (by_review.where("review IS NOT NULL").withColumn("due_at", due)
            .select("reviewId", "review.app_id", "review.score", "review.at", "due_at",
                    F.exists("replied", lambda t: t.between(F.col("review.at"), F.col("due_at"))).alias("answered")))


def run_reply_states(states: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the changes of `reply_states` under `output`, one folder for each micro-batch."""
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={number}")

    writer = states.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_replies(spark: SparkSession, output: str, now: str) -> DataFrame:
    """The reviews due by `now` without a reply in time: (reviewId, app_id, score, at, due_at)."""
    columns = ["app_id", "score", "at", "due_at", "answered"]
    latest = (spark.read.schema(FACTS).parquet(output).groupBy("reviewId").agg(F.max_by(F.struct(*columns), "batch").alias("r"))
              .select("reviewId", "r.*"))
    return latest.where(~F.col("answered") & (F.col("due_at") <= F.lit(now).cast("timestamp"))).drop("answered")
