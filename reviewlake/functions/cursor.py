"""Review API cursor handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def next_offset(link: Column | str) -> Column:
    """Digits right after the last 'offset=' of a next-page link.

    NULL when there is no link, no 'offset=' or no digits after the last one.
    """
    link = F.col(link) if isinstance(link, str) else link
    after_last = F.substring_index(link, "offset=", -1)
    digits = F.regexp_extract(after_last, r"^([0-9]+)", 1)
    return F.when(F.instr(link, "offset=") > 0, F.nullif(digits, F.lit("")))
