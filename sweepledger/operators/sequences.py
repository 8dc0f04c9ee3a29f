"""Rows in the order of time: what came before a row, and its position.

One key may hold a large share of all rows, so no task sorts a whole key.
The rows of a key are cut into slices of an hour.  Rows are ordered within
their slice, and only one summary row per slice is ordered across slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 3_600_000_000


def _sliced(rows: DataFrame, at: str | Column) -> DataFrame:
    """Rows with their slice: an hour of the timestamp named ``at``, or the number that it gives."""
    return rows.withColumn("_slice", at if isinstance(at, Column) else F.floor(F.unix_micros(at) / F.lit(SLICE_MICROS)))


def with_previous(rows: DataFrame, key: str, at: str | Column, order: Column, value: Column, name: str) -> DataFrame:
    """Add the last non-null ``value`` among the rows of the same key that come strictly before each row.

    ``order`` must sort rows by ``at`` first: a timestamp, or a column of slice numbers.
    """
    sliced = _sliced(rows, at).withColumns({"_order": order, "_value": value})
    earlier = Window.partitionBy(key, "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(key, "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_order"))).alias("_last"))
    across = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", F.last("_last", ignorenulls=True).over(across).alias("_carried"))
    within = sliced.withColumn("_within", F.last("_value", ignorenulls=True).over(earlier))
    return within.join(carried, [key, "_slice"]).withColumn(name, F.coalesce("_within", "_carried")).select(*rows.columns, name)


def with_position(rows: DataFrame, key: str, at: str, order: Column, name: str) -> DataFrame:
    """Number the rows of each key 1, 2, 3 and so on; ``order`` must sort by the timestamp ``at`` first."""
    sliced = _sliced(rows, at).withColumn("_order", order)
    within = Window.partitionBy(key, "_slice").orderBy("_order")
    across = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    started = slices.select(key, "_slice", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"))
    numbered = sliced.withColumn("_place", F.row_number().over(within)).join(started, [key, "_slice"])
    return numbered.withColumn(name, F.col("_before") + F.col("_place")).select(*rows.columns, name)


def with_running(rows: DataFrame, key: str, at: Column, order: Column, value: Column, name: str, product: bool = False) -> DataFrame:
    """Add the running sum (or product) of ``value`` over the rows of each key, up to the row itself and those level with it.

    ``at`` gives slice numbers that rise with ``order``.
    """
    total = F.product if product else F.sum
    sliced = _sliced(rows, at).withColumns({"_order": order, "_value": value})
    across = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(key, "_slice").agg(total(F.col("_value")).alias("_total"))
    carried = slices.select(key, "_slice", total(F.col("_total")).over(across).alias("_carried"))
    within = sliced.withColumn("_within", total(F.col("_value")).over(Window.partitionBy(key, "_slice").orderBy("_order")))
    before = F.coalesce("_carried", F.lit(1 if product else 0))
    both = F.col("_within") * before if product else F.col("_within") + before
    return within.join(carried, [key, "_slice"]).withColumn(name, both).select(*rows.columns, name)
