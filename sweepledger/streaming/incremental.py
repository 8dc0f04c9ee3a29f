"""Incremental versions of the bookkeeping jobs, on Structured Streaming.

Every job here is a ``foreachBatch`` sink.  Micro-batch ``N`` reads only
what earlier micro-batches stored (``batch_id < N``) plus its own rows, and
writes everything it produces into ``batch_id=N`` partitions with dynamic
partition overwrite.  A micro-batch that is replayed after a failure, which
Structured Streaming does with exactly the same input, therefore rewrites
exactly the same partitions: no row is lost or written twice, and the
checkpoint folder carries the progress across restarts.

Arrival order does not matter, and neither does how a listing or a log is cut
into files.  Whatever a micro-batch touches is worked out again from all rows
that have arrived, and the newest result replaces the older one, also when
the newest is empty.  Stored rows are partitioned by micro-batch and by a hash
of their key, so a micro-batch reads the parts that it touches and not the
whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepledger.operators import listings as lst
from sweepledger.operators import manifests as mf
from sweepledger.operators import runs as rn
from sweepledger.operators import scenarios as sc

LISTING_KEEP = ["job_id", "scenario", "phase", "listed_at", "root", "name"]
LOG_KEEP = ["job_id", "log_file", "line_no", "line", "host"]
# Stored rows are dealt into so many parts by a hash of their key.
STATE_PARTS = 16


def _read_prior(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows stored by micro-batches before ``batch_id``; empty when none were stored."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df.where(F.col("batch_id") < batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Write ``df`` as the partitions of ``batch_id`` in ``path``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts, "batch_id")
        .parquet(path)
    )


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(STATE_PARTS)).cast("int")


def remember(spark: SparkSession, rows: DataFrame, path: str, key: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's rows and return all rows so far of the keys that it touches.

    The keys of each micro-batch are stored beside its rows.  They tell which
    earlier micro-batches hold rows of the keys touched now; the others are
    not read.
    """
    _write_batch(rows.withColumn("part", _part(key)), path, batch_id, "part")
    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType())])
    stored = _read_prior(spark, path, schema, batch_id + 1)
    _write_batch(stored.where(F.col("batch_id") == batch_id).select(key, "part").distinct(), f"{path}-keys", batch_id)
    keys = _read_prior(spark, f"{path}-keys", T.StructType([schema[key], schema["part"]]), batch_id + 1)
    touched = keys.where(F.col("batch_id") == batch_id).select(key)
    held = keys.join(touched, key, "left_semi").agg(F.collect_set("batch_id"), F.collect_set("part")).first()
    known = stored.where(F.col("part").isin(held[1]) & F.col("batch_id").isin(held[0]))
    return known.drop("part", "batch_id").join(touched, key, "left_semi")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by a job's micro-batches, without the batch column."""
    return _read_prior(spark, path, schema, 2**62).drop("batch_id")


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Merge-on-read: for each key, the rows written by its latest micro-batch."""
    last = df.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, [key, "batch_id"], "left_semi").drop("batch_id")


def run_stream(source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# New outputs per finished run ------------------------------------------------

NEW_OUTPUT_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("scenario", T.StringType()),
    T.StructField("root", T.StringType()), T.StructField("name", T.StringType()),
])


def new_outputs_processor(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that works out the new outputs of every run a batch touches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        cur = batch.select("job_id", "scenario", "phase", "root", "name").dropDuplicates(["job_id", "phase", "name"])
        known = remember(spark, cur, f"{out_dir}/state/entries", "job_id", batch_id)
        # A row without a name marks the run as worked out, so that an empty result replaces an older one too.
        marks = cur.select("job_id", *[F.lit(None).cast("string").alias(c) for c in ("scenario", "root", "name")]).distinct()
        _write_batch(lst.collect_new_outputs(known).unionByName(marks), f"{out_dir}/result", batch_id)

    return process


def read_new_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current new outputs of every run."""
    written = _read_prior(spark, f"{out_dir}/result", NEW_OUTPUT_SCHEMA, 2**62)
    return latest_per_key(written, "job_id").where(F.col("name").isNotNull()).select(*NEW_OUTPUT_SCHEMA.names)


# Live run status --------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("scenario", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("batches_total", T.LongType()), T.StructField("last_batch", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error_line", T.StringType()),
])


def run_status_processor(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that works out the status of every job a batch touches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        cur = batch.select(*LOG_KEEP).dropDuplicates(["job_id", "log_file", "line_no"])
        known = remember(spark, cur, f"{out_dir}/state/lines", "job_id", batch_id)
        _write_batch(rn.run_records(known).select(*rn.RUN_COLUMNS), f"{out_dir}/status", batch_id)

    return process


def read_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live status table: each job's row from the latest batch that touched it."""
    written = _read_prior(spark, f"{out_dir}/status", STATUS_SCHEMA, 2**62)
    return latest_per_key(written, "job_id").select(*STATUS_SCHEMA.names)


# Scenario intake -------------------------------------------------------------


def intake_processor(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that validates arriving requests and quarantines failures."""

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = sc.validate_requests(batch.select(*sc.SETTINGS, "submitted_at"))
        _write_batch(checked, f"{out_dir}/validated", batch_id)
        _write_batch(sc.failing(checked), f"{out_dir}/quarantine", batch_id)

    return process


# Manifests -------------------------------------------------------------------

PUBLISHED_SCHEMA = T.StructType([T.StructField("scenario", T.StringType()), T.StructField("job_id", T.LongType())])


def publish_processor(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that rewrites the manifests of the scenarios a batch touches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        cur = batch.select(*LISTING_KEEP).dropDuplicates(["job_id", "phase", "name"])
        known = remember(spark, cur, f"{out_dir}/state/entries", "scenario", batch_id)
        latest, lines = mf.latest_run_lines(known)
        _write_batch(latest.select("scenario", "job_id"), f"{out_dir}/state/published", batch_id)
        mf.write_manifests(lines, latest, f"{out_dir}/manifests")

    return process


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current manifests: ``scenario, job_id, manifest, line_count``."""
    jobs = latest_per_key(_read_prior(spark, f"{out_dir}/state/published", PUBLISHED_SCHEMA, 2**62), "scenario")
    return mf.with_manifests(spark, jobs.select("scenario", "job_id"), f"{out_dir}/manifests")
