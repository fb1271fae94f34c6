"""Turn captured crawl responses into feed rows.

The review API pages and Google records of one crawl are processed for all apps
at once as one DataFrame job instead of one app at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, TimestampType, VariantType

from reviewlake import schemas
from reviewlake.functions import format_review_time, next_offset


def _as_written(kind: DataType) -> DataType:
    """`kind` with texts and times as variants, which keep their JSON type."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _as_written(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_as_written(kind.elementType))
    return VariantType() if isinstance(kind, (StringType, TimestampType)) else kind


def _typed(value: Column, kind: DataType) -> Column:
    """`value` as `kind`; texts and times that are no JSON strings are NULL."""
    if isinstance(kind, StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _typed(x, kind.elementType))
    if isinstance(kind, (StringType, TimestampType)):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", kind.simpleString()))
    return value


def with_page(captures: DataFrame) -> DataFrame:
    """Add `page`, the decoded body of review API captures; NULL for other feeds."""
    body = F.when(F.col("feed") == schemas.APPLE_API, F.col("body"))
    return (captures.withColumn("page", F.from_json(body, _as_written(schemas.API_PAGE_SCHEMA)))
            .withColumn("page", _typed(F.col("page"), schemas.API_PAGE_SCHEMA)))


def with_page_outline(captures: DataFrame) -> DataFrame:
    """Like `with_page`, but the reviews in `page.data` have only their id: for counting them.

    Leaves out most of the work, as no other field of a review is converted.
    """
    body = F.when(F.col("feed") == schemas.APPLE_API, F.col("body"))
    link = StructType([StructField("next", StringType(), True)])
    next_page = _typed(F.col("page"), link)["next"]
    return (captures.withColumn("page", F.from_json(body, "data array<struct<id: variant>>, next variant"))
            .withColumn("page", F.when(F.col("page").isNotNull(), F.struct(F.col("page.data").alias("data"), next_page.alias("next")))))


def parse_api_pages(captures: DataFrame) -> DataFrame:
    """Review API captures with the body decoded into `page` (data array, next link).

    A body that is not a JSON object with array `data` gives `page.data` NULL; a
    field of the wrong JSON type inside a review is NULL, the rest is kept.
    """
    return with_page(captures.where(F.col("feed") == schemas.APPLE_API))


def page_is_parseable() -> Column:
    return F.col("page.data").isNotNull()


def unnest_api_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One Apple API snapshot row per element of each page's `data`.

    `offset` is the cursor of the page after this one (digits of the next link),
    `n_batch` the number of reviews on the page; empty pages give no rows.
    """
    return (pages
            .where(page_is_parseable())
            .select(*keep, F.col("app_id"), F.col("page.next").alias("_next"),
                    F.size("page.data").alias("n_batch"),
                    F.explode("page.data").alias("_review"))
            .select(F.col("_review.id").alias("id"),
                    F.col("_review.type").alias("type"),
                    F.col("_review.attributes").alias("attributes"),
                    next_offset("_next").alias("offset"),
                    F.col("n_batch").cast("int").alias("n_batch"),
                    "app_id", *keep))


def stamp_google_records(records: DataFrame, app_id: Column | str | None = None) -> DataFrame:
    """Google snapshot rows: times as 'yyyy-MM-dd HH:mm:ss' text, app_id attached.

    A NULL time stays NULL. `app_id` is the app the records were fetched for: a
    literal id, a Column, or by default the records' own app_id column.
    """
    if app_id is None:
        app = F.col("app_id")
    elif isinstance(app_id, str):
        app = F.lit(app_id)
    else:
        app = app_id
    cols = []
    for field in schemas.GOOGLE_SCHEMA.fields:
        if field.name in ("at", "repliedAt"):
            cols.append(format_review_time(F.col(field.name)).alias(field.name))
        elif field.name == "app_id":
            cols.append(app.cast("string").alias("app_id"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return records.select(*cols)
