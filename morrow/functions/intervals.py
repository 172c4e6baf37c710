"""Bucket wall-clock timestamps into regular periods.

All arithmetic uses timezone-naive timestamps. Unlike with ``date_trunc``, neither the session time
zone nor daylight saving time can shift a reading into another period.
"""

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    lit,
    month,
    unix_date,
    year,
)

# Suffix -> (length, base unit, offset of the first period from 1970-01-01, a Thursday).
_UNITS = {
    "s": (1, "seconds", 0),
    "m": (60, "seconds", 0),
    "h": (3600, "seconds", 0),
    "d": (1, "days", 0),
    "w": (7, "days", 4),
    "mo": (1, "months", 0),
    "q": (3, "months", 0),
    "y": (12, "months", 0),
}
_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())


@dataclass(frozen=True)
class Interval:
    """A period length. Periods are keyed by start date, or start timestamp for sub-day units."""

    length: int
    unit: Literal["seconds", "days", "months"]
    offset: int = 0

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse an interval such as ``15m``, ``6h``, ``1d``, ``2w`` or ``1mo``."""
        match = re.fullmatch(r"([1-9]\d*)([a-z]+)", text)
        if not match or match[2] not in _UNITS:
            raise ValueError(
                f"{text!r} is not a count followed by one of {', '.join(_UNITS)}"
            )
        length, unit, offset = _UNITS[match[2]]
        return cls(int(match[1]) * length, unit, offset)

    def floor(self, time: Column) -> Column:
        """Return the start of the period containing `time`."""
        return self.start(self.number(time))

    def following(self, time: Column) -> Column:
        """Return the start of the period after the one containing `time`."""
        return self.start(self.number(time) + 1)

    def number(self, time: Column) -> Column:
        """Return the index of the period containing `time`; consecutive periods differ by one."""
        if self.unit == "days":
            elapsed = unix_date(time.cast("date"))
        elif self.unit == "months":
            day = time.cast("date")
            elapsed = (year(day) - _EPOCH.year) * 12 + month(day) - 1
        else:
            # Count from year 1, because the cast would round pre-1970 timestamps up.
            elapsed = (time - _timestamp_ntz_literal(datetime.min)).cast(
                "long"
            ) - _SECONDS_BEFORE_EPOCH
        if self.length == 1:
            return elapsed.cast("long") - self.offset
        return F.floor((elapsed - self.offset) / self.length)

    def start(self, period_index: Column) -> Column:
        """Return the start of the period with the given index."""
        elapsed = period_index * self.length + self.offset
        if self.unit == "days":
            return date_from_unix_date(elapsed.cast("int"))
        if self.unit == "months":
            return add_months(lit(_EPOCH.date()), elapsed.cast("int"))
        return _timestamp_ntz_literal(_EPOCH) + elapsed.cast("interval second")


def _timestamp_ntz_literal(time: datetime) -> Column:
    return lit(time.isoformat()).cast("timestamp_ntz")


DAY = Interval.parse("1d")
WEEK = Interval.parse("1w")
MONTH = Interval.parse("1mo")
