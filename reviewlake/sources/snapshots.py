"""Scans of the stored per-app JSON snapshots of the three feeds.

A feed folder holds line-delimited JSON partitioned by app, or the older layout
of one single-line JSON array per app; Spark reads both as one row per review.
Every read passes the feed's fixed schema, so nothing is inferred and app_id is
always taken from inside the record, never from a folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.session import path_exists


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{schemas.FEED_FOLDERS[feed]}"


def scan_feed(spark: SparkSession, root: str, feed: str, mode: str = "PERMISSIVE") -> DataFrame | None:
    """Read one feed's snapshots with its fixed schema; None when the folder is missing."""
    path = feed_path(root, feed)
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(schemas.FEED_SCHEMAS[feed])
            .option("recursiveFileLookup", "true")
            .option("mode", mode)
            .json(path))


def scan_apple_api(spark: SparkSession, root: str) -> DataFrame | None:
    return scan_feed(spark, root, schemas.APPLE_API)


def scan_apple_web(spark: SparkSession, root: str) -> DataFrame | None:
    return scan_feed(spark, root, schemas.APPLE_WEB)


def scan_google(spark: SparkSession, root: str) -> DataFrame | None:
    return scan_feed(spark, root, schemas.GOOGLE)


def scan_snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All three feeds; a missing feed is an empty DataFrame, all missing raises."""
    found = {feed: scan_feed(spark, root, feed) for feed in schemas.FEEDS}
    if all(df is None for df in found.values()):
        raise FileNotFoundError(f"no feed snapshots under {root}")
    return {
        feed: df if df is not None else spark.createDataFrame([], schemas.FEED_SCHEMAS[feed])
        for feed, df in found.items()
    }
