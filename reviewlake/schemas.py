"""Fixed, all-nullable schemas of the stored feeds and the unified table.

Snapshots are schemaless JSON on write and read back with these schemas, so an
unknown key is ignored and a missing or mistyped field becomes NULL.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feed names used in reports and as snapshot folder keys.
APPLE_API = "apple_api"
APPLE_WEB = "apple_web"
GOOGLE = "google"
FEEDS = (APPLE_API, APPLE_WEB, GOOGLE)

# Sub-folders of a snapshot root holding each feed's per-app snapshots.
FEED_FOLDERS = {
    APPLE_API: "appstore/app",
    APPLE_WEB: "appstore/web",
    GOOGLE: "google_play",
}

# Number of reviews the Apple review API returns on a full page.
API_PAGE_SIZE = 20

DEVELOPER_RESPONSE = StructType([
    StructField("id", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("modified", TimestampType(), True),
])

API_ATTRIBUTES = StructType([
    StructField("date", TimestampType(), True),
    StructField("developerResponse", DEVELOPER_RESPONSE, True),
    StructField("review", StringType(), True),
    StructField("rating", IntegerType(), True),
    StructField("isEdited", BooleanType(), True),
    StructField("userName", StringType(), True),
    StructField("title", StringType(), True),
])

API_REVIEW = StructType([
    StructField("id", StringType(), True),
    StructField("type", StringType(), True),
    StructField("attributes", API_ATTRIBUTES, True),
])

APPLE_API_SCHEMA = StructType(API_REVIEW.fields + [
    StructField("offset", StringType(), True),
    StructField("n_batch", IntegerType(), True),
    StructField("app_id", StringType(), True),
])

APPLE_WEB_SCHEMA = StructType([
    StructField("user_name", StringType(), True),
    StructField("title", StringType(), True),
    StructField("rating", StringType(), True),
    StructField("review", StringType(), True),
    StructField("review_date", TimestampType(), True),
    StructField("app_id", StringType(), True),
])

# Cards extracted from a web page keep the time as text until the feed is read.
WEB_CARD_SCHEMA = StructType([
    StructField("user_name", StringType(), True),
    StructField("title", StringType(), True),
    StructField("rating", StringType(), True),
    StructField("review", StringType(), True),
    StructField("review_date", StringType(), True),
    StructField("app_id", StringType(), True),
])

_GOOGLE_FIELDS = [
    ("reviewId", StringType()),
    ("userName", StringType()),
    ("userImage", StringType()),
    ("content", StringType()),
    ("score", IntegerType()),
    ("thumbsUpCount", IntegerType()),
    ("reviewCreatedVersion", StringType()),
    ("at", StringType()),
    ("replyContent", StringType()),
    ("repliedAt", StringType()),
    ("appVersion", StringType()),
    ("app_id", StringType()),
]

GOOGLE_SCHEMA = StructType([StructField(n, t, True) for n, t in _GOOGLE_FIELDS])

# Records as fetched from the store: same fields, times still typed.
GOOGLE_RECORD_SCHEMA = StructType([
    StructField(n, TimestampType() if n in ("at", "repliedAt") else t, True)
    for n, t in _GOOGLE_FIELDS
])

FEED_SCHEMAS = {
    APPLE_API: APPLE_API_SCHEMA,
    APPLE_WEB: APPLE_WEB_SCHEMA,
    GOOGLE: GOOGLE_SCHEMA,
}

# Body of one review API page.
API_PAGE_SCHEMA = StructType([
    StructField("data", ArrayType(API_REVIEW, True), True),
    StructField("next", StringType(), True),
])

UNIFIED_COLUMNS = ("review", "rating", "user_name", "review_date", "app_id", "store")

UNIFIED_SCHEMA = StructType([
    StructField("review", StringType(), True),
    StructField("rating", IntegerType(), True),
    StructField("user_name", StringType(), True),
    StructField("review_date", TimestampType(), True),
    StructField("app_id", StringType(), True),
    StructField("store", StringType(), True),
])

CAPTURES_SCHEMA = StructType([
    StructField("feed", StringType(), True),
    StructField("app_id", StringType(), True),
    StructField("country", StringType(), True),
    StructField("page_no", IntegerType(), True),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
])
