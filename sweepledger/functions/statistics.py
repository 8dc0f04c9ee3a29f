"""Exact statistics that no single task could gather the values for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of the sketch that brackets the median.
ACCURACY = 10_000


def exact_median(values: DataFrame, column: str) -> float | None:
    """The median of a column: the mean of the middle two values when their number is even.

    A quantile sketch brackets the middle ranks.  Only the distinct values
    inside the bracket, about one in 2,500, are then sorted.  The column is
    read three times, so pass a stored table.  Null without any value.
    """
    present = values.select(F.col(column).alias("v")).where("v is not null")
    margin = 2 / ACCURACY
    n, bracket = present.agg(F.count("v"), F.percentile_approx("v", [0.5 - margin, 0.5 + margin], ACCURACY)).first()
    if not n:
        return None
    low, high = bracket
    below = present.where(F.col("v") < low).count()
    counts = present.where(F.col("v").between(low, high)).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    last = F.sum("n").over(Window.orderBy("v")) + below
    ranked = counts.select("v", (last - F.col("n") + 1).alias("first"), last.alias("last"))
    middle = [(n + 1) // 2, n // 2 + 1]
    at = [F.max(F.when(F.lit(k).between(F.col("first"), F.col("last")), F.col("v"))) for k in middle]
    return sum(ranked.agg(*at).first()) / 2
