"""Star rating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LENIENT_INT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_from_label(c: Column | str) -> Column:
    """Text before the first ASCII space of a label such as '4 out of 5'."""
    return F.substring_index(_col(c), " ", 1)


def rating_to_int(c: Column | str) -> Column:
    """Lenient text-to-int: trims, cuts a fraction ('4.5' -> 4), junk gives NULL."""
    return F.regexp_extract(_col(c), _LENIENT_INT, 1).try_cast("int")


def is_star_rating(c: Column | str) -> Column:
    """True for ratings 1 to 5, false otherwise (NULL counts as false)."""
    c = _col(c)
    return F.coalesce(c.between(1, 5), F.lit(False))
