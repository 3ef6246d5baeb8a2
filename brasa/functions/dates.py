"""Instants and local calendar dates that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.rules import LOCAL_TIME_ZONE

# An ISO-8601 instant: date, 'T', time, optional fraction, then 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"

# The fixed landing-time format, yyyy-MM-ddTHH:mm:ssZ.
INGEST_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# The TIMESTAMP_NTZ epoch, written as text so no session time zone is involved.
_NTZ_EPOCH = "1970-01-01 00:00:00"


def parse_instant(text: Column) -> Column:
    """A TIMESTAMP for an ISO-8601 instant carrying Z or an offset; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ, whatever the session zone."""
    epoch = F.lit(_NTZ_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def local_timestamp(text: Column, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Local wall-clock time in ``tz`` of an ISO-8601 instant string, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_time(parse_instant(text)))


def local_date(text: Column, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Calendar date in ``tz`` of an ISO-8601 instant string; NULL when it does not parse."""
    return F.to_date(local_timestamp(text, tz))


def local_hour(text: Column, tz: str = LOCAL_TIME_ZONE) -> Column:
    """Hour of day 0-23 in ``tz`` of an ISO-8601 instant string."""
    return F.hour(local_timestamp(text, tz))


def ingest_ts_valid(text: Column) -> Column:
    """True when the value is a real instant in the landing format yyyy-MM-ddTHH:mm:ssZ."""
    return F.coalesce(text.rlike(INGEST_TS_PATTERN) & F.try_to_timestamp(text).isNotNull(), F.lit(False))
