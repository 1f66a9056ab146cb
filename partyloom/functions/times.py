"""Times in exports. They are always UTC, whatever the time zone of the session."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    substring,
    timestamp_micros,
    unix_seconds,
    when,
)

from partyloom.functions.text import is_missing

# The instants that stand in for an open lower and an open upper bound.
OPEN_FROM = datetime(1800, 1, 1, tzinfo=UTC)
OPEN_TO = datetime(2100, 1, 1, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400
# yyyy-MM-dd[ HH:mm:ss[.SSS]]. A cast alone would also accept padding, other zones and partial dates.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?)?\z"
)


def as_utc(moment: datetime | None = None) -> datetime:
    """``moment`` in UTC, or the present time. A time without a zone is taken to be UTC."""
    if moment is None:
        return datetime.now(UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime | None = None) -> Column:
    """A timestamp literal, by default the present time. Every action of a run sees the same value."""
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def parse_timestamp(text: Column) -> Column:
    """The instant written as ``yyyy-MM-dd[ HH:mm:ss[.SSS]]``; null for other text and impossible dates."""
    zone = when(length(text) == 10, " 00:00:00Z").otherwise("Z")
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, zone).try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """The day of a valid time; null for other text."""
    return when(text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_window_bound(text: Column, open_bound: datetime) -> Column:
    """One end of a validity window: ``open_bound`` if it is missing, null if it is unreadable."""
    return when(is_missing(text), timestamp_literal(open_bound)).otherwise(
        parse_timestamp(text)
    )


def to_utc_date(moment: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
