"""Parsing, relabelling and formatting of times.

Instants (TimestampType) are converted to wall clocks with an explicit zone,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# The review platform's time text: ISO date-time with milliseconds and a 'Z'.
ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d\.\d{3}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_at(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_iso_millis_z(text: Column | str) -> Column:
    """'2022-06-01T20:30:00.123Z' -> zone-less 2022-06-01 20:30:00.123.

    Only that exact form of a real calendar time parses; any other text and
    NULL give NULL. The written clock is kept, with no zone shift.
    """
    t = _col(text)
    seconds = F.substring(t, 18, 6).try_cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(_int_at(t, 1, 4), _int_at(t, 6, 2), _int_at(t, 9, 2),
                                    _int_at(t, 12, 2), _int_at(t, 15, 2), seconds)
    return F.when(t.rlike(ISO_MILLIS_Z), made)


def label_zone(local: Column | str, zone: str) -> Column:
    """Read a zone-less time's written clock as local time in ``zone`` and
    return the instant: 2022-06-01 20:30 read in Asia/Singapore is 12:30Z."""
    c = _col(local)
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit(zone))


def wall_clock(instant: Column | str, zone: str) -> Column:
    """The zone-less wall clock of an instant in ``zone``, whatever the session's zone."""
    seconds = (F.unix_micros(_col(instant).cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(instant: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(instant, zone))


def format_in_zone(instant: Column | str, zone: str, fmt: str) -> Column:
    """Text of an instant's wall clock in ``zone`` using a datetime pattern."""
    return F.date_format(wall_clock(instant, zone), fmt)


def label_all_zone_less(df: DataFrame, zone: str) -> DataFrame:
    """Relabel every zone-less timestamp column of ``df`` as ``zone`` time."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    return df.withColumns({n: label_zone(n, zone) for n in names}) if names else df
