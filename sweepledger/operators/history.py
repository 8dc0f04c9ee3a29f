"""What every output root held, at any past moment.

The history of a root is a table of *spells*: a name, the first listing of an
unbroken series that holds it (``seen_from``), and the next listing after the
series (``gone_at``), null while the latest listing holds the name.  It takes a
row for each change, not one for each entry of each listing.

A history is stored as a table of spells and one of the listings seen.  A
delivery may bring listings of any time.  Only spells of the roots that it
touches are worked out again: new listings part the stored ones into stretches,
a spell is cut into the stretches that it covers, each name that a new listing
holds is a piece of its own, and pieces without a listing between them are joined.  So the stored listings' entries are
never needed again, and a late, repeated or reordered delivery ends in the same
history.

Every merge writes a new version of the roots it touches; a root's newest
version counts.  ``compact`` drops the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepledger.operators.listings import phase_rank
from sweepledger.operators.sequences import SLICE_MICROS, with_position, with_previous, with_running
from sweepledger.sources.tables import store_table

SPELLS = "root string, name string, seen_from timestamp, gone_at timestamp"
LISTINGS = "root string, listed_at timestamp, job_id long, phase int"


def _stored(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest rows of each root in a versioned table, or the newest ones before a version; none if the table does not exist yet."""
    full = f"{schema}, version int"
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], full)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    newest = rows.groupBy("root").agg(F.max("version").alias("version"))
    return rows.join(newest, ["root", "version"], "left_semi").drop("version")


def _with_stretches(placed: DataFrame) -> DataFrame:
    """Number the unbroken series of stored listings of each root: ``opens`` is 1 where one begins, ``stretch`` counts those begun."""
    follows = with_previous(placed, "root", "listed_at", F.col("listed_at"), F.col("fresh"), "follows")
    opens = (~F.col("fresh") & F.coalesce("follows", F.lit(True))).cast("long")
    hour = F.floor(F.unix_micros("listed_at") / F.lit(SLICE_MICROS))
    return with_running(follows.withColumn("opens", opens).drop("follows"), "root", hour, F.col("listed_at"), F.col("opens"), "stretch")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: ``root, name, seen_from, gone_at``."""
    return _stored(spark, f"{path}/spells", SPELLS).where("name is not null")


def contents_at(history: DataFrame, at: Column) -> DataFrame:
    """``(root, name)`` of everything that the roots' latest listings at or before ``at`` held."""
    return history.where((F.col("seen_from") <= at) & (F.col("gone_at").isNull() | (F.col("gone_at") > at))).select("root", "name")


def merge_listings(listing: DataFrame, path: str, version: int) -> None:
    """Merge a delivery of listings into the history at ``path``, as its ``version``.

    Versions must rise from merge to merge; a merge that is repeated with its
    version replaces itself.  Of several listings of a root at one time the
    last counts, by job and with ``before`` first.
    """
    spark = listing.sparkSession
    own = F.struct(F.col("job_id"), F.col("phase"))
    ranked = listing.select("root", "name", "listed_at", "job_id", phase_rank(F.col("phase")).alias("phase"))
    known = _stored(spark, f"{path}/listings", LISTINGS, version)
    # For each moment of a root the listing that counts, and whether the delivery brings it.
    delivered = ranked.groupBy("root", "listed_at").agg(F.max(own).alias("own"))
    touched = delivered.select("root").distinct()
    before = known.join(touched, "root", "left_semi").select("root", "listed_at", own.alias("stored"))
    moments = delivered.join(before, ["root", "listed_at"], "full").select(
        "root", "listed_at", F.greatest("own", "stored").alias("own"), (F.col("stored").isNull() | (F.col("own") > F.col("stored"))).alias("fresh"),
    ).withColumn("fresh", F.coalesce("fresh", F.lit(False)))
    placed = store_table(with_position(moments, "root", "listed_at", F.col("listed_at"), "place"), f"{path}/places/version={version}")
    placed = store_table(_with_stretches(placed), f"{path}/moments/version={version}")

    # Pieces that lie on stored listings only: each spell without the new listings inside it.
    at = {side: placed.select("root", F.col("listed_at").alias(time), F.col("place").alias(side)) for side, time in (("low", "seen_from"), ("high", "gone_at"))}
    opened = placed.select("root", F.col("listed_at").alias("seen_from"), F.col("place").alias("low"), (F.col("stretch") + F.col("fresh").cast("long")).alias("first"))
    closed = placed.select("root", F.col("listed_at").alias("gone_at"), F.col("place").alias("high"), (F.col("stretch") - F.col("opens")).alias("last"))
    ends = placed.groupBy("root").agg((F.max("place") + 1).alias("end"), F.max("stretch").alias("stretches"))
    stretches = placed.where("not fresh").groupBy("root", "stretch").agg(F.min("place").alias("begin"), F.max("place").alias("until"))
    spells = _stored(spark, f"{path}/spells", SPELLS, version).where("name is not null").join(touched, "root", "left_semi")
    ranges = spells.join(opened, ["root", "seen_from"]).join(closed, ["root", "gone_at"], "left").join(ends, "root").select(
        "root", "name", "low", F.coalesce("high", "end").alias("high"), "first", F.coalesce("last", "stretches").alias("last"),
    )
    covered = ranges.where("first <= last").withColumn("stretch", F.explode(F.sequence("first", "last"))).join(stretches, ["root", "stretch"])
    kept = covered.select("root", "name", F.greatest("low", "begin").alias("low"), F.least(F.col("high") - 1, F.col("until")).alias("high"))
    entries = ranked.withColumn("own", own).join(placed.where("fresh"), ["root", "listed_at", "own"]).select("root", "name", F.col("place").alias("low"), F.col("place").alias("high"))
    pieces = kept.unionByName(entries.distinct())

    by_place = Window.partitionBy("root", "name").orderBy("low")
    opened = pieces.withColumn("opens", F.when(F.lag("high").over(by_place) == F.col("low") - 1, 0).otherwise(1)).withColumn("series", F.sum("opens").over(by_place))
    series = opened.groupBy("root", "name", "series").agg(F.min("low").alias("low"), (F.max("high") + 1).alias("high"))
    merged = series.join(at["low"], ["root", "low"]).join(at["high"], ["root", "high"], "left").select("root", "name", "seen_from", "gone_at")
    # A row without a name marks a root's version, so that a root that was emptied replaces its older spells too.
    marks = touched.select("root", *[F.lit(None).cast(kind).alias(name) for name, kind in (("name", "string"), ("seen_from", "timestamp"), ("gone_at", "timestamp"))])
    merged.unionByName(marks).write.mode("overwrite").parquet(f"{path}/spells/version={version}")
    placed.select("root", "listed_at", "own.*").write.mode("overwrite").parquet(f"{path}/listings/version={version}")


def compact(spark: SparkSession, path: str, into: str) -> None:
    """Write the newest version of every root to a new history at ``into``, as version 0."""
    _stored(spark, f"{path}/spells", SPELLS).write.parquet(f"{into}/spells/version=0")
    _stored(spark, f"{path}/listings", LISTINGS).write.parquet(f"{into}/listings/version=0")
