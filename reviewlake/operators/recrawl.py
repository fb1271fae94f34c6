"""What a repair run has to fetch after a crawl that missed or broke off some fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import next_offset
from reviewlake.operators.targets import apple_targets, google_targets
from reviewlake.sources.captures import with_page_outline

FIRST_OFFSET = "1"
_TARGET = ["app_id", "country"]
_PAGE = [*_TARGET, "page_no"]


def _last_captures(captures: DataFrame) -> DataFrame:
    """One API capture of each page: the greatest in (fetched_at, status, body).

    Bodies are compared only where a page was fetched more than once.
    """
    api = captures.where((F.col("feed") == schemas.APPLE_API) & (F.col("page_no") >= 0))
    repeated = api.groupBy(*_PAGE).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    pages = with_page_outline(api).select(
        *_PAGE, "fetched_at", "status", "body", F.col("page.data").isNotNull().alias("parsed"), F.col("page.next").alias("next"))
    body = F.when(F.col("copies").isNotNull(), F.col("body"))
    return (pages.join(repeated, _PAGE, "left")
            .groupBy(*_PAGE).agg(F.max(F.struct("fetched_at", "status", body.alias("body"), "parsed", "next")).alias("c"))
            .select(*_PAGE, "c.status", "c.parsed", "c.next"))


def _api_breaks(targets: DataFrame, captures: DataFrame) -> DataFrame:
    """Apple targets whose pages do not lead to the end, with the cursor to go on from.

    A page leads on if it parses and has a next link. Reading stops at the first page that
    does not, or after which the next one is missing, so the smallest such page decides;
    pages are never put in order.
    """
    read = (F.col("status") == 200) & F.col("parsed")
    state = (F.when(F.col("status") == 404, "end").when(read & F.col("next").isNull(), "last").when(read, "on").otherwise("broken"))
    pages = _last_captures(captures.join(targets, _TARGET, "left_semi")).select(*_PAGE, state.alias("state"), next_offset("next").alias("offset"))
    following = pages.select(*_TARGET, (F.col("page_no") - 1).alias("page_no"), F.col("state").alias("then"))
    leads_nowhere = F.coalesce(F.col("then"), F.lit("broken")) == "broken"
    done = F.col("state").isin("end", "last") | ((F.col("state") == "on") & (F.col("then") == "end"))
    stops = (pages.join(following, _PAGE, "left")
             .select(*_TARGET, "page_no", "offset", "state", F.coalesce(done, F.lit(False)).alias("done"), leads_nowhere.alias("cut"))
             .groupBy(*_TARGET)
             .agg(F.min_by(F.struct("done", F.when(F.col("state") == "on", F.col("offset")).alias("offset")),
                           F.when(F.col("done") | F.col("cut") | (F.col("state") == "broken"), F.col("page_no"))).alias("stop"),
                  F.min("page_no").alias("first_page")))
    from_start = F.coalesce(F.col("first_page") > 0, F.lit(True))
    return (targets.join(stops, _TARGET, "left")
            .where(from_start | ~F.col("stop.done"))
            .select(*_TARGET, F.when(from_start, FIRST_OFFSET).otherwise(F.coalesce("stop.offset", F.lit(FIRST_OFFSET))).alias("offset")))


def recrawl_queue(targets: DataFrame, captures: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each fetch to repeat: (feed, app_id, country, offset).

    Google apps are listed, without a storefront, if no record of them was fetched; Apple web
    pages if no response has status 200. Apple API crawls are listed if a page is missing,
    failed or does not parse before the last page or a 404; `offset` is the cursor that the
    last page read leads to, '1' if there is none.
    """
    apple = apple_targets(targets)
    no_text = F.lit(None).cast("string")
    web = captures.where((F.col("feed") == schemas.APPLE_WEB) & (F.col("status") == 200))
    parts = [
        _api_breaks(apple, captures).select(F.lit(schemas.APPLE_API).alias("feed"), *_TARGET, "offset"),
        apple.join(web, _TARGET, "left_anti").select(F.lit(schemas.APPLE_WEB).alias("feed"), *_TARGET, no_text.alias("offset")),
        google_targets(targets).join(records, "app_id", "left_anti")
        .select(F.lit(schemas.GOOGLE).alias("feed"), "app_id", no_text.alias("country"), no_text.alias("offset")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
