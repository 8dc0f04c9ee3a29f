"""Overlapping time windows on a shared key, without comparing all pairs.

Each window is copied into the fixed-width time buckets it touches and the
copies are joined on ``(key, bucket)``.  A pair is kept only in the bucket
that holds the start of its overlap, which both windows touch, so every
overlapping pair is found exactly once and no de-duplication is needed.
The join key includes the bucket, so a key shared by very many windows is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts, width_us: int):
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def overlapping_pairs(
    windows: DataFrame, key: str, id_col: str, start: str, end: str, bucket_seconds: int = 86400
) -> DataFrame:
    """All pairs ``a < b`` of windows on the same key whose closed intervals overlap.

    Returns ``key, a_<id>, b_<id>, overlap_start, overlap_end`` plus the
    other columns of both windows prefixed ``a_`` and ``b_``.  Windows whose
    end precedes their start overlap nothing.
    """
    width = int(bucket_seconds) * 1_000_000
    w = windows.where(F.col(start) <= F.col(end))
    spread = w.withColumn("_bucket", F.explode(F.sequence(_bucket(F.col(start), width), _bucket(F.col(end), width))))
    cols = [c for c in windows.columns if c != key]
    a = spread.select(key, "_bucket", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = spread.select(key, "_bucket", *[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = a.join(b, [key, "_bucket"]).where(F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
    ostart = F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))
    oend = F.least(F.col(f"a_{end}"), F.col(f"b_{end}"))
    return (
        pairs.where((ostart <= oend) & (F.col("_bucket") == _bucket(ostart, width)))
        .withColumn("overlap_start", ostart)
        .withColumn("overlap_end", oend)
        .drop("_bucket")
    )


def overlap_links(windows: DataFrame, key: str, label: str, start: str, end: str, bucket_seconds: int = 86400) -> DataFrame:
    """Links that join the labels of overlapping windows into the same groups as all overlapping pairs would.

    Within each key and time bucket, windows sorted by start form stretches
    without a gap.  Every label of a stretch is linked to its smallest one,
    so the number of links grows with the windows, not with their pairs.
    Returns distinct ``key, src, dst`` with different labels.
    """
    width = int(bucket_seconds) * 1_000_000
    touched = F.sequence(_bucket(F.col(start), width), _bucket(F.col(end), width))
    spread = windows.where(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(touched))
    by_start = Window.partitionBy(key, "_bucket").orderBy(start, end, label)
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = spread.withColumn("_opens", F.when(F.col(start) <= reached, 0).otherwise(1))
    stretches = opens.withColumn("_stretch", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    smallest = F.min(label).over(Window.partitionBy(key, "_bucket", "_stretch"))
    return stretches.select(key, F.col(label).alias("src"), smallest.alias("dst")).where("src != dst").distinct()
