"""Adjust the weights of persons so that they add up to given totals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How far new weights may be from a total, as a share of it.
TOLERANCE = 1e-9
STEPS = 200
GROUPINGS = ["region", "age_group", "sex"]


def takes_part() -> Column:
    """Whether a person's weight is adjusted: it is above 0 and finite, and region, age and sex are known."""
    known = F.col("region").isNotNull() & F.col("sex").isNotNull() & (F.col("age") >= 0)
    return F.coalesce(known & (F.col("weight") > 0) & (F.col("weight") < float("inf")), F.lit(False))


def age_group() -> Column:
    """The first age of a person's group of ten years, as text."""
    return (F.col("age") - F.col("age") % 10).cast("string").alias("age_group")


def fit_factors(weights: np.ndarray, member: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """A factor for each cell, the product of one for each group it is in, so that groups add up to ``totals``.

    ``member`` has a row for each cell and a column for each group, 1 where the
    cell is in the group.  The logarithms of the groups' factors minimise a
    convex function, which Newton steps do.  None if the totals cannot be met.
    """
    if not np.isfinite(totals).all() or (totals <= 0).any() or not member.any(axis=0).all():
        return None
    scale = weights.sum()
    weights, totals = weights / scale, totals / scale

    def state(logs: np.ndarray) -> tuple[float, np.ndarray, float]:
        with np.errstate(over="ignore", invalid="ignore"):
            new = weights * np.exp(member @ logs)
            return new.sum() - totals @ logs, new, np.abs(member.T @ new / totals - 1).max()

    logs = np.zeros(len(totals))
    value, new, error = state(logs)
    for _ in range(STEPS):
        if error < TOLERANCE / 1e4:
            break
        gap = totals - member.T @ new
        step = np.linalg.lstsq(member.T @ (new[:, None] * member), gap, rcond=1e-13)[0]
        size = 1.0
        while size > 1e-10:
            found = state(logs + size * step)
            # Near the solution the function is flat to rounding, and the error tells.
            if found[0] < value - 1e-4 * size * (gap @ step) or (found[0] <= value + 1e-12 and found[2] < error):
                break
            size /= 2
        else:
            break
        logs, (value, new, error) = logs + size * step, found
    return new / weights if error <= TOLERANCE else None


def reweight(people: DataFrame, totals: DataFrame) -> DataFrame:
    """``people`` with a ``new_weight`` that meets the totals of each person's file.

    ``totals`` has ``source_file``, ``grouping`` (``region``, ``age_group`` or
    ``sex``), ``member`` (the region, the first age of ten years, or the sex) and
    ``total``.  A person's weight is multiplied by one factor for the region,
    one for the age group and one for the sex.  Persons without a positive
    weight, region, age or sex keep their weight.  Where a file's totals are
    missing or cannot be met together, the new weight is null.

    Factors are fitted to the summed weights of each file's groups, so a task
    never holds the persons of a file.
    """
    keyed = people.withColumn("adjusted", takes_part()).withColumn("age_group", F.when(F.col("adjusted"), age_group()))
    cells = keyed.where("adjusted").groupBy("source_file", *GROUPINGS).agg(F.sum("weight").alias("weight"))

    def fit(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = {(g, m) for g in GROUPINGS for m in own[g]}
        asked = asked[(asked["total"] != 0) | np.array([pair in names for pair in zip(asked["grouping"], asked["member"])], bool)]
        factors = None
        if len(own) and names <= set(zip(asked["grouping"], asked["member"])):
            member = np.stack([(own[g] == m).to_numpy(float) for g, m in zip(asked["grouping"], asked["member"])], axis=1)
            factors = fit_factors(own["weight"].to_numpy(), member, asked["total"].to_numpy(float))
        return own[["source_file", *GROUPINGS]].assign(factor=np.nan if factors is None else factors)

    # New names keep the sides apart when the totals were worked out from the same persons.
    asked = totals.select(F.col("source_file").alias("file"), "grouping", "member", "total")
    fitted = cells.groupBy("source_file").cogroup(asked.groupBy("file")).applyInPandas(
        fit, "source_file string, region string, age_group string, sex string, factor double",
    )
    met = F.when(~F.isnan("factor"), F.col("weight") * F.col("factor"))
    return keyed.join(fitted, ["source_file", *GROUPINGS], "left").select(
        *people.columns, F.when(F.col("adjusted"), met).otherwise(F.col("weight")).alias("new_weight"),
    )
