"""Days on which a station's number of docks changed for good.

Observations become one row for each station and day with a count and a sum.
These are all that the means and squared differences of any span of days need,
so a hub station's observations are added up wherever they lie, and the search
sees one short row for each day.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = "station_id string, change_day date, docks_before double, docks_after double"


def daily_docks(observations: DataFrame) -> DataFrame:
    """Per station and day: the number of observations in service and the sum of their docks.

    A station has as many docks as bikes and free slots together. Observations without either are out of service.
    """
    docks = F.col("free_bikes") + F.col("empty_slots")
    in_service = observations.where(docks.isNotNull() & ~((F.col("free_bikes") == 0) & (F.col("empty_slots") == 0)))
    return in_service.groupBy("station_id", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("rows"), F.sum(docks).alias("docks"))


def capacity_changes(daily: DataFrame, least_days: int = 7, least_change: float = 5) -> DataFrame:
    """One row for each day from which a station has another number of docks, with the means before and after.

    A span of days is parted where the squared differences from both means are least, the earliest day
    of several. It is a change if the means differ by ``least_change``, and both parts are searched again.
    Each part must have observations on ``least_days``.
    """

    def of_station(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        rows, docks = (np.append(0, days[name].cumsum()) for name in ("rows", "docks"))
        bounds = [0, *change_points(rows, docks, least_days, least_change), len(days)]
        means = np.diff(docks[bounds]) / np.diff(rows[bounds])
        return days.loc[bounds[1:-1], ["station_id", "day"]].assign(docks_before=means[:-1], docks_after=means[1:]).rename(columns={"day": "change_day"})

    return daily.groupBy("station_id").applyInPandas(of_station, CHANGES)


def change_points(rows: np.ndarray, docks: np.ndarray, least_days: int, least_change: float) -> list[int]:
    """The days at which spans are parted, by running totals up to each day."""
    found, open_spans = [], [(0, len(rows) - 1)]
    while open_spans:
        first, last = open_spans.pop()
        at = np.arange(first + least_days, last - least_days + 1)
        if not len(at):
            continue
        # The squared differences are least where these sums are greatest.
        fit = (docks[at] - docks[first]) ** 2.0 / (rows[at] - rows[first]) + (docks[last] - docks[at]) ** 2.0 / (rows[last] - rows[at])
        near = at[fit >= fit.max() * (1 - 1e-12)]
        split = max(near.tolist(), key=lambda i: (exact_fit(rows, docks, first, i, last), -i))
        before, after = ((docks[b] - docks[a]) / (rows[b] - rows[a]) for a, b in ((first, split), (split, last)))
        if abs(after - before) >= least_change:
            found.append(split)
            open_spans += [(first, split), (split, last)]
    return sorted(found)


def exact_fit(rows: np.ndarray, docks: np.ndarray, first: int, split: int, last: int) -> Fraction:
    """How well two means describe both sides of a split, without rounding."""
    return sum(Fraction(int(docks[b] - docks[a]) ** 2, int(rows[b] - rows[a])) for a, b in ((first, split), (split, last)))
