"""Time parsing and calendar expressions (session time zone pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout of every timestamp text in the commerce extracts: 24-hour clock.
EXTRACT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = EXTRACT_TIMESTAMP_FORMAT) -> Column:
    """Text to timestamp; text that does not match the layout or names no real instant gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def date_of(c: Column | str) -> Column:
    """Calendar date of a timestamp (or of parsed timestamp text)."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(c), "month")


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Whole epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(_col(c))


def utc_hour(epoch_seconds: Column | str) -> Column:
    """Hour of day (0-23, UTC) of an epoch-seconds value."""
    return F.hour(F.timestamp_seconds(_col(epoch_seconds)))


def iso_weekday(epoch_seconds: Column | str) -> Column:
    """ISO day of week of an epoch-seconds value: Monday 1 ... Sunday 7."""
    return F.weekday(F.timestamp_seconds(_col(epoch_seconds))) + 1


def iso_utc_instant(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z`` as a UTC instant; any other text gives null.

    The shape is checked first so that other layouts the cast would accept (a space for the
    ``T``, a missing zone, seven fraction digits) are rejected; the cast then rejects
    impossible dates such as 30 February.
    """
    text = _col(c)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z$")
    return F.when(shaped, text.try_cast("timestamp"))


def processing_time() -> Column:
    """The wall clock at evaluation, cut to the second."""
    return F.date_trunc("second", F.current_timestamp())
