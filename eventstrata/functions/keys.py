"""Raw-zone object keys: building them from a prefix and a clock, and reading them back.

A key has the form ``{prefix}/load_date=YYYY-MM-DD/sample_events_YYYYMMDDTHHMMSSffffff.csv``;
both dates come from one clock reading, and trailing slashes are stripped from the prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_DATE_SEGMENT = r"(?:^|/)load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"
PREFIX_PATTERN = r"^(.*?)/load_date="


def strip_trailing_slashes(prefix: Column) -> Column:
    return F.regexp_replace(prefix, r"/+$", "")


def raw_object_key(prefix: Column, clock: Column) -> Column:
    """Key column from a prefix column and a TIMESTAMP_NTZ clock column."""
    text = clock.cast("string")
    day = F.substring(text, 1, 10)
    # Six fraction digits: the text form drops trailing zeros, so pad them back.
    micros = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 6, "0")
    stamp = F.concat(
        F.regexp_replace(day, "-", ""),
        F.lit("T"),
        F.regexp_replace(F.substring(text, 12, 8), ":", ""),
        micros,
    )
    return F.concat(
        strip_trailing_slashes(prefix),
        F.lit("/load_date="),
        day,
        F.lit("/sample_events_"),
        stamp,
        F.lit(".csv"),
    )


def load_date_of_key(key: Column) -> Column:
    """DATE in the key's ``load_date=YYYY-MM-DD`` segment, null when there is none."""
    text = F.regexp_extract(key, LOAD_DATE_SEGMENT, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def prefix_of_key(key: Column) -> Column:
    """The part of the key before ``/load_date=``, null when the segment is absent."""
    return F.when(key.contains("/load_date="), F.regexp_extract(key, PREFIX_PATTERN, 1))
