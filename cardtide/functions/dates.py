"""UTC date and hour helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, used as the capture date of an ingested row."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of(day: date) -> datetime:
    """Return midnight UTC of ``day``. Filters on it are pushed down, unlike on derived dates."""
    return datetime.combine(day, time.min, UTC)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def release_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY/MM/DD`` or ``YYYY-MM-DD`` date, returning null for anything else."""
    iso_date = F.regexp_substr(F.translate(text, "/", "-"), F.lit(_ISO_DATE_PATTERN))
    return iso_date.try_cast("date")
