"""The unified cleaned review table (the flagship job) and its inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas, session
from reviewlake.operators.conform import unify
from reviewlake.sinks.snapshots import write_raw_snapshot
from reviewlake.sources.snapshots import scan_snapshots
from reviewlake.sources.tables import Tables


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def store_snapshots(tables: Tables, root: str) -> None:
    """Store each feed's snapshot table as per-app JSON snapshots under `root`.

    The three feeds are independent, so their writes run as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=len(schemas.FEEDS)) as pool:
        for done in [pool.submit(write_raw_snapshot, tables.snapshot(feed), root, feed, compression="gzip")
                     for feed in schemas.FEEDS]:
            done.result()


def all_reviews_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Scan the three feed folders with their fixed schemas, conform, union, clean.

    A missing feed folder counts as empty; all three missing raises.
    """
    feeds = scan_snapshots(spark, root)
    return unify(feeds[schemas.APPLE_API], feeds[schemas.APPLE_WEB], feeds[schemas.GOOGLE])


def reviews_of(tables: Tables) -> DataFrame:
    """Unified cleaned reviews straight from the stored snapshot tables.

    Same rows as storing the tables as JSON snapshots and scanning them back,
    but read from Parquet with column pruning; the reports start here.
    """
    return unify(tables.appstore_api_reviews, tables.appstore_web_reviews, tables.play_reviews)


def all_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three snapshot tables as per-app JSON, read them back and unify."""
    tables = open_tables(spark, tables_dir)
    root = session.new_run_folder(spark, "snapshots")
    store_snapshots(tables, root)
    return all_reviews_from_snapshots(spark, root)
