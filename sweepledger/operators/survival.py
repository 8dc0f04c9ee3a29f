"""Chances that something lasts beyond a given time, learnt also from cases that were cut off.

The Kaplan-Meier estimate: at each time at which cases ended, the share that
lasts on is multiplied by ``1 - ended / still there``.  A case that was cut off
counts as still there until then, and never as ended.

One key may hold a large share of all cases, so times are cut into slices of
about 4 in 100, and only one row per slice is ordered across slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepledger.operators.sequences import with_previous, with_running

SLICES_PER_DOUBLING = 16


def _slice(time: Column) -> Column:
    return F.when(time > 0, F.floor(F.log2(time) * SLICES_PER_DOUBLING)).otherwise(-(2**31))


def survival_curves(cases: DataFrame, key: str, time: str, ended: str) -> DataFrame:
    """For every time of a case, the share of the key's cases that last longer: ``key, time, alive``.

    ``ended`` tells whether a case ended at its time or was cut off then.
    """
    moments = cases.groupBy(key, time).agg(F.count_if(ended).alias("_ended"), F.count(F.lit(1)).alias("_cases"))
    later = with_running(moments, key, -_slice(F.col(time)), -F.col(time), F.col("_cases"), "_there")
    lasting = 1 - F.col("_ended") / F.col("_there")
    return with_running(later, key, _slice(F.col(time)), F.col(time), lasting, "alive", product=True).select(key, time, "alive")


def with_survival(rows: DataFrame, curves: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``alive``, the share that lasts beyond each row's ``time``; null before a key's first time and for a null one."""
    steps = curves.select(key, F.col(time).alias("_at"), F.lit(0).alias("_asks"), "alive", F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(key, F.col(time).alias("_at"), F.lit(1).alias("_asks"), F.lit(None).cast("double").alias("alive"), F.struct(*rows.columns).alias("_row"))
    both = steps.unionByName(asked)
    found = with_previous(both, key, _slice(F.col("_at")), F.struct("_at", "_asks"), F.col("alive"), "_alive").where("_asks = 1")
    return found.select("_row.*", F.when(F.col("_at").isNotNull(), F.col("_alive")).alias("alive"))
