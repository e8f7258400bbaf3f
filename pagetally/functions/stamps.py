"""Timestamp helpers. Dump lines have no timestamp field, so it is parsed from the file name."""

import operator
import re
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    make_dt_interval,
    substring,
    substring_index,
    to_date,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
)

# Dump file name prefix. Only the format is checked, so month 13 and any suffix are accepted.
DUMP_NAME_PATTERN = r"\Apagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{6})"

ALL_TIME = "all"
HOURS_PER_DAY = 24


class Stamp(NamedTuple):
    """A dump's timestamp as digit strings, such as ("2012", "01", "31", "230000")."""

    year: str
    month: str
    day: str
    hour: str

    @property
    def dump_name(self) -> str:
        """The dump file name for this timestamp, without a suffix."""
        return f"pagecounts-{self.year}{self.month}{self.day}-{self.hour}"

    @classmethod
    def of_file(cls, path: str) -> "Stamp | None":
        """Parse the timestamp from the file name in `path`. Return None if the name is invalid."""
        match = re.match(DUMP_NAME_PATTERN, path.rpartition("/")[2])
        return cls(*match.groups()) if match else None

    @classmethod
    def parse(cls, text: str) -> "Stamp":
        """Parse a `YYYYMMDD-HHMMSS` string."""
        match = re.fullmatch(DUMP_NAME_PATTERN, f"pagecounts-{text}")
        if not match:
            raise ValueError(f"expected a stamp like 20120131-230000, got {text!r}")
        return cls(*match.groups())


def file_name() -> Column:
    """Extract the file name from `file_path`."""
    return substring_index("file_path", "/", -1)


def has_valid_dump_name() -> Column:
    """Check whether the file name in `file_path` matches `DUMP_NAME_PATTERN`."""
    return file_name().rlike(DUMP_NAME_PATTERN)


def stamp_columns(name: Column) -> dict[str, Column]:
    """Extract timestamp columns from a valid dump name by position, avoiding a per-row regex."""
    return {
        "year": substring(name, 12, 4),
        "month": substring(name, 16, 2),
        "day": substring(name, 18, 2),
        "hour": substring(name, 21, 6),
    }


def hour_digits() -> Column:
    """Return the first two digits of the `hour` column, such as 02 for 020001."""
    return substring("hour", 1, 2)


def stamp_date() -> Column:
    """Convert the timestamp columns to a date, or null if the date is invalid."""
    return concat_ws("-", "year", "month", "day").try_cast("date")


def is_valid_hour() -> Column:
    """Check that the timestamp columns form a valid Gregorian date and hour, in year 1 or later.

    String comparisons are cheap and allow predicate pushdown; days 01 to 28 skip date parsing.
    """
    year, month, day, hour = map(col, ("year", "month", "day", "hour"))
    is_valid_day = day.between("01", "28") | stamp_date().isNotNull()
    return (year > "0000") & month.between("01", "12") & (hour < "24") & is_valid_day


def clock_hour() -> Column:
    """Convert valid timestamp columns to a UTC timestamp truncated to the hour."""
    parts = (col("year"), col("month"), col("day"), hour_digits(), lit(0), lit(0))
    return try_make_timestamp_ntz(*(part.try_cast("int") for part in parts))


def period_name(*parts: Column | str) -> Column:
    """Join leading timestamp parts into a label like `2012/01`, or `ALL_TIME` if there are none."""
    return concat_ws("/", *parts) if parts else lit(ALL_TIME)


def hour_number(timestamp: Column | str) -> Column:
    """Return hours since the Unix epoch, for arithmetic independent of the session time zone."""
    return unix_date(to_date(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def hour_from_number(epoch_hours: Column | str) -> Column:
    """Convert an `hour_number` value back to a timestamp."""
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(hours=epoch_hours)


def pack_stamp() -> Column:
    """Encode the timestamp as a YYYYMMDDHHMMSS bigint, faster to group and shuffle than strings."""
    return concat("year", "month", "day", "hour").try_cast("bigint")


def unpack_stamp(packed_col: str) -> dict[str, Column]:
    """Decode a `pack_stamp` column into the four timestamp columns."""
    digits = lpad(col(packed_col).cast("string"), 14, "0")
    return {
        "year": substring(digits, 1, 4),
        "month": substring(digits, 5, 2),
        "day": substring(digits, 7, 2),
        "hour": substring(digits, 9, 6),
    }


def stamp_between(start: datetime, end: datetime) -> Column:
    """Match timestamps from the hour of `start` through the hour of `end`. Naive times are UTC.

    Each column is compared with a literal to allow partition pruning and row group skipping.
    """

    def within_bound(
        timestamp: datetime, minutes_and_seconds: str, compare: Callable
    ) -> Column:
        utc = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        bound = Stamp.parse(f"{utc.year:04}{utc:%m%d-%H}{minutes_and_seconds}")
        predicate = lit(True)
        for column, digits in reversed(bound._asdict().items()):
            predicate = compare(col(column), digits) | (
                (col(column) == digits) & predicate
            )
        return predicate

    return within_bound(start, "0000", operator.gt) & within_bound(
        end, "9999", operator.lt
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
