"""Replays a smoothed forecast as it would have run each day, from what had arrived by then.

A late reading lies in the middle of a series whose later days are already known.
Smoothing a day is a linear step of the level, and steps in a row are one such step
again. So a series is kept as a binary tree of steps: a late reading changes one leaf
and the few nodes above it, and the root gives the forecast.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SmoothingTree:
    """Days in order, of which any may get, change or lose its value; the root sums them up.

    Each node holds how many days have a value, the last of them, the step
    ``level * coef + add`` over all of them, and the level if there was none before.
    """

    def __init__(self, days: int, alpha: float):
        self.alpha, self.leaves = alpha, 1 << max(days - 1, 0).bit_length()
        self.nodes = [(0, -1, 1.0, 0.0, None)] * (2 * self.leaves)

    def set(self, day: int, value: float | None) -> None:
        at = self.leaves + day
        self.nodes[at] = (0, -1, 1.0, 0.0, None) if value is None else (1, day, 1 - self.alpha, self.alpha * value, value)
        while at > 1:
            at //= 2
            n, last, coef, add, level = self.nodes[2 * at]
            m, later, coef_2, add_2, level_2 = self.nodes[2 * at + 1]
            self.nodes[at] = (n + m, later if m else last, coef * coef_2, add * coef_2 + add_2, level * coef_2 + add_2 if n else level_2)

    def forecast(self) -> tuple[int, int, float | None]:
        """Days with a value, the last of them and the smoothed level after it."""
        n, last, _, _, level = self.nodes[1]
        return n, last, level


def forecast_from_arrivals(rows: DataFrame, value: str, alpha: float) -> DataFrame:
    """(ninsee, date, n_known, last_known, predicted, actual, abs_error) for every day that has a value in the end.

    ``rows`` has ninsee, date, received_at and the value, several times for a day if it was
    corrected: the latest to arrive counts, of equal ones the largest. The forecast
    for a day uses earlier days only, and of them what was received before the day began.
    """
    version = F.struct("received_at", F.col(value).cast("double").alias("value"))
    known_from = F.greatest(F.date_add("date", 1), F.date_add(F.to_date("received_at"), 1))
    arrivals = rows.groupBy("ninsee", "date", known_from.alias("known_from")).agg(F.max(version).alias("version")).select("ninsee", "date", "known_from", "version.value")

    def replay(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["known_from", "date"])
        days = sorted(group["date"].unique())
        place = {d: k for k, d in enumerate(days)}
        values = [None if pd.isna(v) else v for v in group["value"]]
        final = dict(zip(group["date"], values, strict=True))  # what arrived last stays
        tree, out, at, events = SmoothingTree(len(days), alpha), [], 0, list(zip(group["known_from"], group["date"], values, strict=True))
        for day in days:
            while at < len(events) and events[at][0] <= day:
                tree.set(place[events[at][1]], events[at][2])
                at += 1
            if final[day] is not None:
                n, last, level = tree.forecast()
                out.append((day, n, days[last] if n else None, level, final[day], abs(final[day] - level) if n else None))
        found = pd.DataFrame(out, columns=["date", "n_known", "last_known", "predicted", "actual", "abs_error"])
        return found.assign(ninsee=group["ninsee"].iloc[0])[["ninsee", *found.columns]]

    return arrivals.groupBy("ninsee").applyInPandas(replay, "ninsee string, date date, n_known long, last_known date, predicted double, actual double, abs_error double")
