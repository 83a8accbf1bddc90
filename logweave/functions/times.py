"""Time expressions that do not depend on the session time zone.

Instants are built from epoch microseconds, days are counted from the epoch
in UTC, and ISO-8601 texts carry their own offset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 with a 1-9 digit fraction and an offset written as Z, +hh:mm or +hhmm.
ISO_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX",
)

# Post creation times look like 'Wed Jan 10 10:00:00 +0000 2024'; the weekday is dropped.
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def instant(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant such as ``2024-04-15T12:00:00Z``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_instant() -> Column:
    return F.timestamp_micros(F.lit(0))


def day_number(ts: Column) -> Column:
    """Whole UTC days since the epoch (floor), as a long."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def day_start(day: Column) -> Column:
    """Start instant of a UTC day number."""
    return F.timestamp_micros(day * F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant, in any session time zone."""
    return F.date_from_unix_date(day_number(ts).cast("int"))


def parse_iso(text: Column) -> Column:
    """Parse ISO-8601 text with an offset; null when it does not parse."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in ISO_PATTERNS])


def parse_iso_or_utc(text: Column) -> Column:
    """Parse ISO-8601 text; without an offset it is in UTC, without a time it is midnight."""
    return F.coalesce(parse_iso(text), parse_iso(F.concat(text, F.lit("Z"))), parse_iso(F.concat(text, F.lit("T00:00:00Z"))))


def parse_post_time(text: Column) -> Column:
    """Parse 'Wed Jan 10 10:00:00 +0000 2024'; null when it does not parse."""
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit(POST_TIME_PATTERN))


def iso_millis_text(ts: Column) -> Column:
    """UTC ISO-8601 text with milliseconds (a .000 fraction omitted) and Z."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    whole = F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss")
    millis = F.date_format(utc_wall, "SSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(whole, F.when(millis == "000", F.lit("")).otherwise(F.concat(F.lit("."), millis)),
                 F.lit("Z")))


def at_least_epoch(ts: Column) -> Column:
    """``ts`` but never before 1970-01-01 UTC (a null becomes the epoch)."""
    return F.greatest(ts, epoch_instant())


def is_usable_time(ts: Column) -> Column:
    """Not null and not before the epoch."""
    return ts.isNotNull() & (F.unix_micros(ts) >= 0)
