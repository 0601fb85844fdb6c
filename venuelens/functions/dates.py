"""Strict parsing of go-live times.

Accepted text is exactly ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` (midnight);
anything else, including padding and impossible dates, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def parse_local_timestamp(text: Column) -> Column:
    """Timestamp without time zone from strict text; null for any other text."""
    matched = text.rlike(_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _PATTERN, i).try_cast("int")

    has_time = F.regexp_extract(text, _PATTERN, 4) != ""
    hour = F.when(has_time, part(5)).otherwise(F.lit(0))
    minute = F.when(has_time, part(6)).otherwise(F.lit(0))
    second = F.when(has_time, part(7)).otherwise(F.lit(0))
    stamp = F.try_make_timestamp_ntz(part(1), part(2), part(3), hour, minute, second.cast("decimal(8,6)"))
    # make_timestamp treats second 60 as the next minute; strict text does not.
    return F.when(matched & (second < 60), stamp)


def is_bad_date_text(text: Column) -> Column:
    """True when text is present but is not a valid strict go-live time."""
    return text.isNotNull() & parse_local_timestamp(text).isNull()
