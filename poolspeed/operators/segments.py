"""Cutting a series of monthly values where its level changes for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A segment has at least so many values, unless it is the only one.
LEAST = 6


def cuts(x: np.ndarray, least: int = LEAST) -> list[int]:
    """Starts of the segments that fit ``x`` at the lowest cost.

    Cost is the squared distance of the values from their segment's mean, plus
    2 * v * ln(n) for each segment, where v is half the mean squared step from
    one value to the next.  Ties go to fewer segments, then to earlier cuts.
    """
    n = len(x)
    x = x - x[0]  # the cuts do not depend on the level
    price = 2 * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    noise = 1e-12 * (np.sum(x * x) + price)  # costs closer than this are equal

    # For each end: the cost of the best cuts before it, and their starts.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(min(least, n), n + 1):
        found = None
        for start in best:
            if end - start < least and (start, end) != (0, n):
                continue
            part = x[start:end]
            cost, starts = best[start][0] + np.sum((part - part.mean()) ** 2) + price, [*best[start][1], start]
            if found is None or cost < found[0] - noise or (
                    cost <= found[0] + noise and (len(starts), starts) < (len(found[1]), found[1])):
                found = cost, starts
        if found:
            best[end] = found
    return best[n][1]


def segmented(series: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """One row per segment of each key's series: bounds, length, mean and change.

    A series has one value a month, so each fits a task.  Null and NaN values
    are left out.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        x = rows[value].to_numpy()
        starts = cuts(x)
        ends = [*starts[1:], len(x)]
        means = np.array([x[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        months = rows[order].to_numpy()
        return pd.DataFrame({
            key: rows[key].iloc[0], "first_month": months[starts], "last_month": months[np.array(ends) - 1],
            "n_months": np.diff([*starts, len(x)]), "mean": means,
            "change": [None, *np.diff(means)]}).astype({"change": "Float64"})

    kind = {f.name: f.dataType.simpleString() for f in series.schema}
    return (series.where(F.col(value).isNotNull() & ~F.isnan(value)).select(key, order, value)
            .groupBy(key).applyInPandas(cut, f"{key} {kind[key]}, first_month {kind[order]}, last_month {kind[order]},"
                                             " n_months long, mean double, change double"))
