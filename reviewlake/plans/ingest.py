"""Collection: captured responses and fetched records into per-app snapshots.

All targeted apps are processed by one job per feed instead of one app at a
time. An app's snapshot is replaced only when its crawl is trustworthy: an
Apple API crawl with a rate-limit or server error, or an unparseable page,
keeps the previous snapshot and is reported as not refreshed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.functions import next_offset
from reviewlake.operators.privacy import split_reviewers
from reviewlake.operators.targets import (
    keep_ok_responses,
    select_target_captures,
    select_target_records,
)
from reviewlake.plans.reviews import all_reviews_from_snapshots, open_tables, store_snapshots
from reviewlake.sinks.snapshots import write_raw_snapshot
from reviewlake.sinks.tables import overwrite_table, read_reviews_table
from reviewlake.sources.captures import parse_api_pages, stamp_google_records, unnest_api_pages
from reviewlake.sources.web_pages import extract_web_reviews

SERVING_TABLE = "reviews.all_reviews"


def apple_api_rows(captures: DataFrame) -> DataFrame:
    """API snapshot rows of every status-200 page whose body parses."""
    return unnest_api_pages(keep_ok_responses(parse_api_pages(captures)))


def apple_web_rows(captures: DataFrame) -> DataFrame:
    """Web snapshot rows (date kept as text) of every status-200 web page."""
    pages = keep_ok_responses(captures.where(F.col("feed") == schemas.APPLE_WEB))
    return extract_web_reviews(pages)


def google_rows(records: DataFrame) -> DataFrame:
    return stamp_google_records(records)


def _page_ok():
    """Whether an API page was answered: reviews that parse, or the end of the data."""
    return (F.col("status").isin(200, 404)
            & ~((F.col("status") == 200) & F.col("page.data").isNull()))


def _stored_pages(captures: DataFrame) -> DataFrame:
    """The decoded API pages, written once: rows, outcomes and reports all read them."""
    return session.materialize(parse_api_pages(captures).select("app_id", "status", "page"), "api-pages")


def collect_apple_api(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Review API captures of this crawl as API snapshot rows, written per app.

    The snapshots go under `root`, by default a new folder. Apps with a failed page
    keep the snapshot they have there.
    """
    pages = _stored_pages(open_tables(spark, tables_dir).captures)
    rows = unnest_api_pages(keep_ok_responses(pages))
    ok_apps = (pages.groupBy("app_id").agg(F.bool_and(_page_ok()).alias("ok"))
               .where("ok").select("app_id"))
    write_raw_snapshot(rows.join(ok_apps, "app_id", "left_semi"), root or session.new_run_folder(spark, "snapshots"),
                       schemas.APPLE_API, refreshed_apps=ok_apps, compression="gzip")
    return rows


def collect_apple_web(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Review cards of this crawl's web pages as web snapshot rows, written per app.

    The snapshots go under `root`, by default a new folder. Apps whose page failed
    keep the snapshot they have there.
    """
    tables = open_tables(spark, tables_dir)
    web = tables.captures.where(F.col("feed") == schemas.APPLE_WEB)
    root = root or session.new_run_folder(spark, "snapshots")
    # Cards come from Python parsing: written once, then both stored and returned.
    rows = session.materialize(apple_web_rows(tables.captures), "web-cards")
    ok_apps = (web.groupBy("app_id").agg(F.bool_and(F.col("status") == 200).alias("ok"))
               .where("ok").select("app_id"))
    write_raw_snapshot(rows.join(ok_apps, "app_id", "left_semi"), root, schemas.APPLE_WEB,
                       refreshed_apps=ok_apps, compression="gzip")
    return rows


def collect_google(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """This fetch's Google records as Google snapshot rows, written per app.

    The snapshots go under `root`, by default a new folder, where other apps keep theirs.
    """
    tables = open_tables(spark, tables_dir)
    rows = google_rows(tables.play_records)
    root = root or session.new_run_folder(spark, "snapshots")
    write_raw_snapshot(rows, root, schemas.GOOGLE,
                       refreshed_apps=tables.play_records.select("app_id").distinct(), compression="gzip")
    return rows


def ingest(targets: DataFrame, captures: DataFrame, records: DataFrame, root: str,
           feeds: tuple[str, ...] = schemas.FEEDS, erased: DataFrame | None = None) -> DataFrame:
    """Collect the targeted apps into the snapshots under `root`; return the run report.

    Report columns: feed, app_id, n_reviews (rows in the new snapshot, NULL when
    not refreshed), max_offset (largest cursor of full non-final API pages),
    refreshed. Untargeted apps and apps whose crawl failed keep their snapshot.
    Each feed's apps are replaced in one atomic per-app overwrite, so a run
    stopped midway can simply be run again: finished apps are rewritten with
    the same rows. `feeds` limits the run to some feeds. Reviewers in `erased` (column
    user_name) are kept out of the snapshots, though the report counts their reviews.
    """
    caps = select_target_captures(captures, targets)

    # Apple web page: replaced only when every page request succeeded.
    web = caps.where(F.col("feed") == schemas.APPLE_WEB)
    web_outcome = web.groupBy("app_id").agg(F.bool_and(F.col("status") == 200).alias("refreshed"))
    web_ok = web_outcome.where("refreshed").select("app_id")
    # Cards come from Python parsing: written once, then stored and counted. API pages are
    # decoded at the same time.
    with ThreadPoolExecutor(max_workers=2) as pool:
        decoded = pool.submit(_stored_pages, caps)
        cards = session.materialize(apple_web_rows(web.join(web_ok, "app_id", "left_semi")), "web-cards")
        pages = decoded.result().withColumn("parsed", F.col("page.data").isNotNull())
    web_counts = cards.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_rows"))
    web_report = web_outcome.join(web_counts, "app_id", "left").select(
        "app_id", "refreshed", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.lit(None).cast("long").alias("max_offset"))

    # Apple review API: one outcome per app from page-level facts, no explode.
    full = ((F.col("status") == 200) & F.col("parsed")
            & (F.size("page.data") == schemas.API_PAGE_SIZE))
    cursor = next_offset("page.next")
    api_report = pages.groupBy("app_id").agg(
        F.bool_and(_page_ok()).alias("refreshed"),
        F.sum(F.when((F.col("status") == 200) & F.col("parsed"), F.size("page.data"))
              .otherwise(0)).cast("long").alias("n_rows"),
        F.max(F.when(full, cursor.try_cast("long"))).alias("max_offset"))
    api_ok = api_report.where("refreshed").select("app_id")
    writes = {schemas.APPLE_API: (unnest_api_pages(keep_ok_responses(pages)).join(api_ok, "app_id", "left_semi"), api_ok),
              schemas.APPLE_WEB: (cards, web_ok)}

    # Google records: always a full refresh of the fetched apps.
    recs = select_target_records(records, targets)
    writes[schemas.GOOGLE] = (google_rows(recs), recs.select("app_id").distinct())

    if erased is not None:
        writes = {feed: (split_reviewers(rows, feed, erased)[1], apps) for feed, (rows, apps) in writes.items()}

    # The feeds are independent: their snapshot writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        for done in [pool.submit(write_raw_snapshot, writes[feed][0], root, feed,
                                 refreshed_apps=writes[feed][1], compression="gzip") for feed in feeds]:
            done.result()
    google_report = recs.groupBy("app_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "app_id", F.lit(True).alias("refreshed"), "n_rows",
        F.lit(None).cast("long").alias("max_offset"))

    def shape(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "app_id",
                         F.when(F.col("refreshed"), F.col("n_rows").cast("long")).alias("n_reviews"),
                         F.col("max_offset").cast("long").alias("max_offset"),
                         F.col("refreshed"))

    parts = {schemas.APPLE_API: api_report, schemas.APPLE_WEB: web_report, schemas.GOOGLE: google_report}
    report = None
    for feed in feeds:
        part = shape(parts[feed], feed)
        report = part if report is None else report.unionByName(part)
    # The report is small (one row per app and feed): written once so callers
    # read the run's outcome, not a recomputation over the new snapshots.
    return session.materialize(report, "ingest-report")


def ingest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the previous snapshots, collect this crawl over them, return the run report."""
    tables = open_tables(spark, tables_dir)
    root = session.new_run_folder(spark, "snapshots")
    store_snapshots(tables, root)
    return ingest(tables.target_apps, tables.captures, tables.play_records, root)


def refresh(tables, root: str, warehouse: str | None = None, erased: DataFrame | None = None) -> DataFrame:
    """Collect over snapshots already under `root`, then rebuild and publish the table.

    Reviewers in `erased` (column user_name) are left out of what this crawl brings.
    """
    spark = tables.spark
    ingest(tables.target_apps, tables.captures, tables.play_records, root, erased=erased)
    overwrite_table(all_reviews_from_snapshots(spark, root), SERVING_TABLE,
                    warehouse or session.new_run_folder(spark, "warehouse"))
    return read_reviews_table(spark, SERVING_TABLE)


def refresh_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run: collect into snapshots, then rebuild and publish the serving table."""
    tables = open_tables(spark, tables_dir)
    root = session.new_run_folder(spark, "snapshots")
    store_snapshots(tables, root)
    return refresh(tables, root)
