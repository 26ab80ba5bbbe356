"""Calendar helpers: event dates, Monday weeks, lookback cutoffs, run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of object names: landing stamp of raw snapshots and the UTC run
# stamp of silver history files.
SNAPSHOT_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def event_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(ts), "week")


def lookback_cutoff(as_of, days: int) -> Column:
    """Midnight ``days`` days before ``as_of`` (a date, text or column; None: today, in UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, (dt.date, str)):
        as_of = F.lit(str(as_of)).cast("date")
    return F.date_sub(as_of, days).cast("timestamp")
