"""Time buckets, UTC calendar parts and the hour parameter of batch jobs.

Windows are tumbling, epoch-aligned and half-open, ``[start, start + length)``,
and are labelled by their start, exactly as ``F.window`` defines them.  A null
event time belongs to no window.  Calendar parts are UTC parts: the jobs pin
the session time zone to UTC (``netmeter.session.use_utc``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"


def window_start(ts: Column | str, length: str) -> Column:
    """Start of the tumbling, epoch-aligned window of ``length`` holding ``ts``."""
    return F.window(ts, length).start


def hour_start(ts: Column | str) -> Column:
    return window_start(ts, HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant (the session runs in UTC)."""
    return F.to_date(ts)


def partition_parts(ts: Column | str) -> list[Column]:
    """year, month, day and hour of the event time: the lake's folder layout.

    All four are null when the time is null, so such rows land in the
    default partition.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(col).alias("year"),
        F.month(col).alias("month"),
        F.dayofmonth(col).alias("day"),
        F.hour(col).alias("hour"),
    ]


@dataclass(frozen=True)
class LakeHour:
    """One lake partition: the UTC year, month, day and hour of an instant."""

    year: int
    month: int
    day: int
    hour: int

    @classmethod
    def parse(cls, when: str | datetime) -> "LakeHour":
        """Parse an ISO-8601 date-time with offset and convert it to UTC.

        Minutes and seconds are ignored; ``2026-09-05T20:00:00+02:00`` and
        ``2026-09-05T18:30Z`` both name the partition 2026-09-05 hour 18.
        """
        if isinstance(when, str):
            text = when.strip()
            if text.endswith(("Z", "z")):
                text = text[:-1] + "+00:00"
            moment = datetime.fromisoformat(text)
        else:
            moment = when
        if moment.tzinfo is None:
            raise ValueError(f"the hour must carry a UTC offset: {when!r}")
        utc = moment.astimezone(timezone.utc)
        return cls(utc.year, utc.month, utc.day, utc.hour)

    def predicate(self) -> Column:
        """Equality on the four partition columns; prunes lake folders."""
        return (
            (F.col("year") == F.lit(self.year))
            & (F.col("month") == F.lit(self.month))
            & (F.col("day") == F.lit(self.day))
            & (F.col("hour") == F.lit(self.hour))
        )

    def start(self) -> datetime:
        return datetime(self.year, self.month, self.day, self.hour, tzinfo=timezone.utc)

    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}-{self.day:02d}T{self.hour:02d}:00Z"
