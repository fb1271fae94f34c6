"""Reviews without personal data: pseudonyms, masked contacts and erased reviewers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas

# Where each feed holds the reviewer's name.
NAME_FIELDS = {schemas.APPLE_API: "attributes.userName", schemas.APPLE_WEB: "user_name", schemas.GOOGLE: "userName"}

HASH_BLOCK = 64  # bytes of a SHA-256 block

# A stretch without white space that has an @ inside. It is tried only from its start, so long ones take no longer.
EMAIL = r"(?<![^ \t\r\n])[^ \t\r\n]+@[^ \t\r\n]+"
# At least nine digits with at most one space or hyphen between two of them.
PHONE = r"[0-9](?:[ -]?[0-9]){8,}"


def hmac_sha256(text: Column, secret: str) -> Column:
    """The keyed hash (HMAC, RFC 2104) of a text in hexadecimal; NULL stays NULL.

    The plan of a query holds the padded secret, so event logs need the same protection as it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def mask_contacts(text: Column) -> Column:
    """`text` with mail addresses as [email] and phone numbers as [phone]."""
    return F.regexp_replace(F.regexp_replace(text, EMAIL, "[email]"), PHONE, "[phone]")


def masked_reviews(reviews: DataFrame, secret: str) -> DataFrame:
    """Unified reviews with pseudonyms for user names and without contact details in the text.

    Equal names have equal pseudonyms in all apps and stores. Without `secret`, nobody can find
    out whether a pseudonym belongs to a given name.
    """
    return reviews.select(mask_contacts(F.col("review")).alias("review"), "rating", hmac_sha256(F.col("user_name"), secret).alias("reviewer"),
                          "review_date", "app_id", "store")


def split_reviewers(rows: DataFrame, feed: str, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows of a feed: those of the reviewers in `names` (column user_name), and all others.

    Names match exactly. Rows without a name are among the others.
    """
    listed = names.select(F.col("user_name").alias("_listed")).distinct()
    theirs = F.col(NAME_FIELDS[feed]) == F.col("_listed")
    return rows.join(listed, theirs, "left_semi"), rows.join(listed, theirs, "left_anti")
