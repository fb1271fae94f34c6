"""Publishing the unified table: serving table, partitioned catalog table, per-app changes."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.operators import master
from reviewlake.operators.conform import google_reviews
from reviewlake.operators.privacy import masked_reviews, split_reviewers
from reviewlake.operators.ranking import join_null_safe
from reviewlake.plans.ingest import SERVING_TABLE, google_rows, refresh
from reviewlake.plans.reviews import all_reviews, all_reviews_from_snapshots, open_tables, reviews_of, store_snapshots
from reviewlake.sinks.snapshots import write_raw_snapshot
from reviewlake.sinks.tables import (
    delete_apps,
    delete_rows,
    overwrite_table,
    publish_partitioned_reviews,
    read_reviews_table,
    replace_apps,
    replace_table,
)
from reviewlake.sources.snapshots import scan_feed

PARTITIONED_TABLE = "reviews.all_reviews_by_app"
MASTER_TABLE = "reviews.review_master"
MASKED_TABLE = "reviews.masked_reviews"

# Setting that holds the secret of the pseudonyms, for runs that pass none.
SECRET_SETTING = "spark.reviewlake.pseudonym.secret"


def publish_all_reviews(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the serving table reviews.all_reviews with all_reviews; return it read back.

    Its data lies under `warehouse`, which should be lasting storage; the default is a run folder.
    """
    reviews = all_reviews(spark, tables_dir)
    overwrite_table(reviews, SERVING_TABLE, warehouse or session.new_run_folder(spark, "warehouse"))
    return read_reviews_table(spark, SERVING_TABLE)


def publish_catalog_table(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write all_reviews as a Parquet table partitioned by store and app; return it read back.

    Its data lies under `warehouse`, which should be lasting storage; the default is a run folder.
    """
    reviews = all_reviews(spark, tables_dir)
    publish_partitioned_reviews(reviews, PARTITIONED_TABLE, warehouse or session.new_run_folder(spark, "warehouse"))
    return read_reviews_table(spark, PARTITIONED_TABLE)


def delete_by_app(spark: SparkSession, tables_dir: str, app_ids: DataFrame | None = None) -> DataFrame:
    """Publish all_reviews, then delete the given apps' rows (default: Google targets)."""
    tables = open_tables(spark, tables_dir)
    warehouse = session.new_run_folder(spark, "warehouse")
    overwrite_table(all_reviews(spark, tables_dir), SERVING_TABLE, warehouse)
    if app_ids is None:
        app_ids = tables.target_apps.where(F.col("store") == "google").select("app_id")
    delete_apps(spark, SERVING_TABLE, app_ids, warehouse)
    return read_reviews_table(spark, SERVING_TABLE)


def replace_apps_in_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all_reviews partitioned by app, then replace the apps of this Google fetch."""
    tables = open_tables(spark, tables_dir)
    publish_partitioned_reviews(all_reviews(spark, tables_dir), PARTITIONED_TABLE,
                                session.new_run_folder(spark, "warehouse"))
    new_rows = google_reviews(google_rows(tables.play_records))
    replace_apps(new_rows, PARTITIONED_TABLE)
    return read_reviews_table(spark, PARTITIONED_TABLE)


def review_master(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace reviews.review_master with one full record for each review; return it read back.

    Its data lies under `warehouse`, which should be lasting storage; the default is a run folder.
    """
    t = open_tables(spark, tables_dir)
    records = master.review_master(t.play_reviews, t.play_records, t.appstore_api_reviews, t.appstore_web_reviews)
    replace_table(records, MASTER_TABLE, warehouse or session.new_run_folder(spark, "warehouse"))
    return spark.table(MASTER_TABLE)


def publish_masked_reviews(spark: SparkSession, tables_dir: str, secret: str | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Replace reviews.masked_reviews, the review table without personal data; return it read back.

    Pseudonyms stay the same as long as `secret` does. It can also be set as
    spark.reviewlake.pseudonym.secret; without either, a random one is used once and forgotten.
    """
    reviews = reviews_of(open_tables(spark, tables_dir))
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    replace_table(masked_reviews(reviews, secret), MASKED_TABLE, warehouse or session.new_run_folder(spark, "warehouse"))
    return spark.table(MASKED_TABLE)


def erase_from_snapshots(spark: SparkSession, root: str, names: DataFrame) -> None:
    """Remove the reviewers in `names` (column user_name) from all snapshots under `root`.

    Only apps that they reviewed are rewritten.
    """
    for feed in schemas.FEEDS:
        rows = scan_feed(spark, root, feed)
        if rows is None:
            continue
        apps = session.materialize(split_reviewers(rows, feed, names)[0].select("app_id").distinct(), "erased-apps")
        # Written elsewhere first, as the snapshots are replaced where they are read.
        theirs = join_null_safe(rows, apps, ["app_id"], "left_semi")
        kept = session.materialize(split_reviewers(theirs, feed, names)[1], "kept-reviews")
        if not apps.isEmpty():
            write_raw_snapshot(kept, root, feed, refreshed_apps=apps, compression="gzip")


def erase_reviewers(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("khach_vang_lai",)) -> DataFrame:
    """Erase reviewers from the snapshots and the serving table, then run the day's refresh without them."""
    tables = open_tables(spark, tables_dir)
    root, warehouse = session.new_run_folder(spark, "snapshots"), session.new_run_folder(spark, "warehouse")
    store_snapshots(tables, root)
    overwrite_table(all_reviews_from_snapshots(spark, root), SERVING_TABLE, warehouse)
    # Spark knows the size of a stored list, so a short one goes to the reviews, not the reviews to it.
    erased = session.materialize(spark.createDataFrame([(name,) for name in names], "user_name string"), "erased-names")
    erase_from_snapshots(spark, root, erased)
    delete_rows(erased, SERVING_TABLE, warehouse)
    return refresh(tables, root, warehouse, erased)
