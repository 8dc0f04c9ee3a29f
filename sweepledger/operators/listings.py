"""Operators over listings of output roots.

A *listing* is every row of one ``(job_id, phase)``: the direct children of
the job's output root, taken ``before`` its setup or ``after`` its last
batch.  Listings can be delivered twice, so every operator here first
reduces to one row per ``(job_id, phase, name)``.  Most diffs are written as
one aggregation keyed by ``(job_id, name)`` rather than as a join of two
listings: each key is decided in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepledger.operators.sequences import with_previous

BEFORE = "before"
AFTER = "after"


def phase_rank(phase: Column) -> Column:
    """Order of phases within one job: ``before`` comes first."""
    return F.when(phase == BEFORE, F.lit(0)).when(phase == AFTER, F.lit(1)).otherwise(F.lit(2))


def listing_order(listed_at: str = "listed_at", job_id: str = "job_id", phase: str = "phase") -> Column:
    """Sort key of listings of one root: time, then job, then before-before-after."""
    return F.struct(
        F.col(listed_at).alias("listed_at"), F.col(job_id).alias("job_id"), phase_rank(F.col(phase)).alias("phase_rank")
    )


def entries(listing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(job_id, phase, name)``; repeated deliveries count once."""
    cols = columns or listing.columns
    keep = list(dict.fromkeys(["job_id", "phase", "name", *cols]))
    return listing.select(*keep).dropDuplicates(["job_id", "phase", "name"])


def listings(listing: DataFrame) -> DataFrame:
    """One row per listing: ``root, job_id, phase, listed_at`` and its sort key.

    With root and label among the keys, the entries are counted down by
    hashing; texts as results would have each task sort all its entries.
    """
    named = listing.groupBy("job_id", "phase", "root", "scenario").agg(F.max("listed_at").alias("listed_at"))
    return (
        named.groupBy("job_id", "phase")
        .agg(F.first("root").alias("root"), F.first("scenario").alias("scenario"), F.max("listed_at").alias("listed_at"))
        .withColumn("order", listing_order())
    )


def drop_log_entries(df: DataFrame, column: str = "name", suffix: str = "logs") -> DataFrame:
    """Drop entries whose name ends in ``suffix`` (case-sensitive)."""
    return df.where(~F.col(column).endswith(suffix))


def new_entries(after: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` whose keys do not occur in ``before``: an anti join."""
    return after.join(before.select(*keys), keys, "left_anti")


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys brought together before they are aggregated.

    Where nearly every row has a key of its own, combining rows before the
    shuffle saves little and takes the memory of all rows that a task reads.
    """
    return rows.repartition(*keys)


def phase_presence(listing: DataFrame) -> DataFrame:
    """Per ``(job_id, name)``: whether it is in the before and in the after listing.

    Also carries the root and label of the job and, for each phase, the
    entry's modification time and size.  One aggregation.
    """
    is_before = F.col("phase") == BEFORE
    is_after = F.col("phase") == AFTER
    return gathered(listing, "job_id", "name").groupBy("job_id", "name").agg(
        F.max(is_before).alias("in_before"),
        F.max(is_after).alias("in_after"),
        F.first("root", ignorenulls=True).alias("root"),
        F.first("scenario", ignorenulls=True).alias("scenario"),
        F.max(F.when(is_before, F.col("modified_at"))).alias("modified_before"),
        F.max(F.when(is_after, F.col("modified_at"))).alias("modified_after"),
        F.max(F.when(is_before, F.col("size_bytes"))).alias("size_before"),
        F.max(F.when(is_after, F.col("size_bytes"))).alias("size_after"),
    )


def jobs_with(listing: DataFrame, phase: str) -> DataFrame:
    """The job ids that have a listing of ``phase``."""
    return listing.where(F.col("phase") == phase).select("job_id").distinct()


def collect_new_outputs(listing: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Per finished job, the names of its after listing that its before listing lacks.

    A job without a before listing found its root empty or missing, so all its
    names are new.
    Names ending in ``logs`` are dropped.  ``snapshot`` may give the stored
    before listings; by default they are taken from ``listing``.
    """
    after = listing.where(F.col("phase") == AFTER).select("job_id", "phase", "scenario", "root", "name")
    before_src = listing if snapshot is None else snapshot.withColumn("phase", F.lit(BEFORE))
    before = before_src.where(F.col("phase") == BEFORE).select("job_id", "phase", "scenario", "root", "name")
    both = drop_log_entries(after.unionByName(before))
    flags = gathered(both, "job_id", "name").groupBy("job_id", "name").agg(
        F.max(F.col("phase") == BEFORE).alias("in_before"),
        F.max(F.col("phase") == AFTER).alias("in_after"),
        F.first(F.when(F.col("phase") == AFTER, F.col("scenario")), ignorenulls=True).alias("scenario"),
        F.first(F.when(F.col("phase") == AFTER, F.col("root")), ignorenulls=True).alias("root"),
    )
    return flags.where(F.col("in_after") & ~F.col("in_before")).select("job_id", "scenario", "root", "name")


def previous_listing(listing: DataFrame) -> DataFrame:
    """Each listing with the listing that precedes it on the same root.

    Listings are ordered within slices of time, so no task sorts all
    listings of a root.
    """
    this = F.struct("job_id", "phase", "listed_at")
    found = with_previous(listings(listing), "root", "listed_at", F.col("order"), this, "previous")
    return found.select(
        "root", "job_id", "phase", "listed_at", "order",
        F.col("previous.job_id").alias("prev_job_id"),
        F.col("previous.phase").alias("prev_phase"),
        F.col("previous.listed_at").alias("previous_listed_at"),
    )


def latest_entries(listing: DataFrame) -> DataFrame:
    """The entries of each root's latest listing, once each."""
    latest = listings(listing).groupBy("root").agg(F.max_by(F.struct("job_id", "phase"), "order").alias("latest"))
    chosen = latest.select("root", "latest.job_id", "latest.phase")
    return listing.join(chosen, ["root", "job_id", "phase"], "left_semi").dropDuplicates(["root", "name"])


def latest_after_listing(listing: DataFrame) -> DataFrame:
    """Per label, its latest finished run: the after listing of greatest time, then job."""
    after = listings(listing.where(F.col("phase") == AFTER))
    return after.groupBy("scenario").agg(
        F.max_by(F.struct("job_id", "root", "listed_at"), F.struct("listed_at", "job_id")).alias("latest")
    ).select("scenario", F.col("latest.job_id").alias("job_id"), F.col("latest.root").alias("root"),
             F.col("latest.listed_at").alias("listed_at"))

