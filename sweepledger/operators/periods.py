"""Cut the history of each key into periods of steady values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_VALUES = 10


def cut_points(counts: np.ndarray, means: np.ndarray, spreads: np.ndarray, least: int = LEAST_VALUES) -> list[int]:
    """Where the periods of one history begin, as positions in its days.

    Days have a number of values, their mean and their summed squared
    difference from it.  Every period holds at least ``least`` values, unless
    there is one period only.  The cut with the smallest cost is chosen: summed
    squared differences from the periods' means, plus ``2 ln(n) v`` a cut for
    ``n`` values of variance ``v``.  Of equal costs the one with fewest cuts counts.
    """
    n = counts.sum()
    means = means - (counts * means).sum() / n
    whole = spreads.sum() + (counts * means**2).sum()
    if whole <= n * 1e-24:  # all values are equal
        return [0]
    penalty, alike = 2 * np.log(n) * whole / n, 1e-12 * whole
    size, total, square = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * means, spreads + counts * means**2))
    days = len(counts)
    # The least cost up to each day's start, the cuts it takes and where its last period begins.
    cost, cuts, begin = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0], cuts[0] = -penalty, -1
    for end in range(1, days + 1):
        first = np.flatnonzero((size[end] - size[:end] >= least) & np.isfinite(cost[:end]))
        if not len(first):
            continue
        inside = square[end] - square[first] - (total[end] - total[first]) ** 2 / (size[end] - size[first])
        costs = cost[first] + inside + penalty
        near = first[costs <= costs.min() + alike]
        best = near[np.argmin(cuts[near])]
        cost[end], cuts[end], begin[end] = costs[first == best][0], cuts[best] + 1, best
    points = [int(begin[days])]
    while points[-1]:
        points.append(int(begin[points[-1]]))
    return points[::-1]


def steady_periods(values: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``(key, first_day, last_day, values, mean, previous_mean)`` for each period of each key.

    Values are summed up by key and day first, so a task holds the days of a
    key and not its values, however many there are.
    """
    days = values.groupBy(key, day).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("spread"),
    )

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(day, ignore_index=True)
        starts = cut_points(own["n"].to_numpy(float), own["mean"].to_numpy(), own["spread"].to_numpy())
        sums = np.add.reduceat((own["n"] * own["mean"]).to_numpy(), starts)
        sizes = np.add.reduceat(own["n"].to_numpy(), starts)
        means = pd.Series(sums / sizes)
        last = [*(s - 1 for s in starts[1:]), len(own) - 1]
        return pd.DataFrame({
            key: own[key].iloc[0], "first_day": own[day].iloc[starts].to_numpy(), "last_day": own[day].iloc[last].to_numpy(),
            "values": sizes, "mean": means, "previous_mean": means.shift(),
        })

    kind = values.schema[key].dataType.simpleString()
    periods = days.groupBy(key).applyInPandas(cut, f"{key} {kind}, first_day date, last_day date, values long, mean double, previous_mean double")
    return periods.withColumn("previous_mean", F.when(~F.isnan("previous_mean"), F.col("previous_mean")))
