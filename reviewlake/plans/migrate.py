"""Rewrite stored snapshots into the line-delimited, per-app partitioned layout.

The older layout holds one single-line JSON array per app: each file is one
record for the reader and is parsed by a single task. The new layout writes
one JSON object per line under a folder per app, which Spark splits and reads
in parallel. Old and new layouts live under different roots, so no file is
read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.sinks.snapshots import JSON_OPTIONS, write_raw_snapshot
from reviewlake.sources.snapshots import scan_feed


def snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """(feed, app_id, record): every stored row as one JSON object, nulls kept."""
    out = None
    for feed in schemas.FEEDS:
        rows = scan_feed(spark, root, feed)
        if rows is None:
            continue
        rec = rows.select(F.lit(feed).alias("feed"), "app_id",
                          F.to_json(F.struct(*rows.columns), JSON_OPTIONS).alias("record"))
        out = rec if out is None else out.unionByName(rec)
    if out is None:
        raise FileNotFoundError(f"no feed snapshots under {root}")
    return out


def migrate_snapshots(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Copy every feed's snapshots from `old_root` into the new layout under `new_root`.

    Returns the migrated snapshots read back from the new layout.
    """
    for feed in schemas.FEEDS:
        rows = scan_feed(spark, old_root, feed)
        if rows is not None:
            write_raw_snapshot(rows, new_root, feed, compression="gzip")
    return snapshot_records(spark, new_root)
