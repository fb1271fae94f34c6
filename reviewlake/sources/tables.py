"""Input tables of a review-collection run, stored as Parquet in one folder.

- target_apps: apps to crawl (the run configuration)
- captures: final HTTP response of each Apple request of this crawl
- play_records: Google reviews fetched in this crawl, typed
- play_reviews, appstore_api_reviews, appstore_web_reviews: the per-app
  snapshots stored by the previous crawl
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from reviewlake import schemas

TARGET_APPS_SCHEMA = StructType([
    StructField("app_id", StringType(), True),
    StructField("store", StringType(), True),
    StructField("country", StringType(), True),
    StructField("added_at", TimestampType(), True),
])

TABLE_SCHEMAS = {
    "target_apps": TARGET_APPS_SCHEMA,
    "captures": schemas.CAPTURES_SCHEMA,
    "play_records": schemas.GOOGLE_RECORD_SCHEMA,
    "play_reviews": schemas.GOOGLE_SCHEMA,
    "appstore_api_reviews": schemas.APPLE_API_SCHEMA,
    "appstore_web_reviews": schemas.APPLE_WEB_SCHEMA,
}

# Stored snapshot table of each feed.
SNAPSHOT_TABLES = {
    schemas.APPLE_API: "appstore_api_reviews",
    schemas.APPLE_WEB: "appstore_web_reviews",
    schemas.GOOGLE: "play_reviews",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its fixed schema (no inference)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def snapshot(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.folder, SNAPSHOT_TABLES[feed])
