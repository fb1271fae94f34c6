"""Per-app JSON snapshot writer.

Each app's snapshot lives in its own folder `<root>/<feed folder>/app=<id>/` as
line-delimited JSON with null fields kept and app_id inside every record. A
write replaces the folders of the apps it covers in one dynamic-partition
overwrite (staged, then moved in at commit), so other apps stay untouched,
a stopped write leaves no partial snapshot and a rerun is idempotent. Files can
be compressed; a large app has several, which are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas

# JSON time format of written snapshots; keeps microseconds and the zone.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": SNAPSHOT_TIME_FORMAT}

# Folder key of the partition holding each app's snapshot.
APP_PARTITION = "app"


def app_partition(app_id: Column) -> Column:
    """The partition value of an app, different for any two apps.

    Spark stores an empty value in the partition of NULL. So ids that are empty or
    hold nothing but underscores get one more underscore.
    """
    return F.when(app_id.rlike(r"\A_*\z"), F.concat(app_id, F.lit("_"))).otherwise(app_id)


def snapshot_lines(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(app, value): each row as one JSON object, keys in column order, nulls kept."""
    columns = columns or rows.columns
    return rows.select(
        app_partition(F.col("app_id")).alias(APP_PARTITION),
        F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS).alias("value"))


def write_raw_snapshot(rows: DataFrame, root: str, feed: str,
                       refreshed_apps: DataFrame | None = None, compression: str = "none") -> None:
    """Replace the snapshot of every app in `rows` (and in `refreshed_apps`).

    `rows` holds the feed's columns including app_id. Apps listed in
    `refreshed_apps` (column app_id) but without rows get an empty snapshot.
    Apps not mentioned keep their snapshot.
    """
    path = f"{root.rstrip('/')}/{schemas.FEED_FOLDERS[feed]}"
    lines = snapshot_lines(rows)
    if refreshed_apps is not None:
        # One blank line per refreshed app: JSON readers skip it, and it makes
        # the overwrite replace that app's folder even when it has no reviews.
        marks = refreshed_apps.select(app_partition(F.col("app_id")).alias(APP_PARTITION),
                                      F.lit("").alias("value"))
        lines = lines.unionByName(marks)
    (lines
     # Rebalance by app: AQE splits an app holding much of the data over
     # several tasks instead of routing it all to one writer.
     .hint("rebalance", APP_PARTITION)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(APP_PARTITION)
     .text(path))

