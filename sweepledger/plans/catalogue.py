"""A catalogue of published outputs with the settings that produced them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.operators.manifests import latest_run_lines
from sweepledger.plans.launches import trace_run_settings
from sweepledger.plans.runs import OUTPUT_NAME
from sweepledger.session import new_work_path
from sweepledger.sources.tables import read_table, store_table


def batch_of_seed(seed: Column) -> tuple[Column, Column]:
    """Whether a batch of the row's run has ``seed``, and which one if only one has.

    Differences and products of 64-bit settings are taken as decimals, which hold them.
    """
    wide = lambda c: c.cast("decimal(19,0)")
    step, batches = F.col("runs_per_batch"), F.col("batches")
    ahead = wide(seed) - wide(F.col("starting_seed"))
    within = (F.abs(ahead) <= (wide(batches) - 1) * F.abs(wide(step))) & ((ahead == 0) | ((ahead > 0) == (step > 0)))
    used = (batches > 0) & F.when(step == 0, ahead == 0).otherwise(within & (ahead % wide(F.when(step != 0, step)) == 0))
    number = F.when(used & (batches == 1), F.lit(1)).when(used & (step != 0), (ahead / wide(F.when(step != 0, step))).cast("long") + 1)
    return F.coalesce(used, F.lit(False)), number.cast("long")


def published_results(listing: DataFrame, traced: DataFrame) -> DataFrame:
    """Every path of the current manifests with its run's settings, and the batch and seed that its name tells.

    Entries that are not named like a batch's output, and those of runs whose
    settings are not known for certain, have neither batch nor seed.
    """
    _, lines = latest_run_lines(listing)
    settings = ["first_year", "last_year", "population", "runs_per_batch"]
    known = traced.where("match = 'found'").select("job_id", *settings, "starting_seed", "batches")
    text = F.when(F.col("name").rlike(OUTPUT_NAME), F.substring("name", 16, 64))
    seed = text.try_cast("long")
    # Seeds are written without leading zeros.
    named = lines.join(known, "job_id", "left").withColumn("seed", F.when(seed.cast("string") == text, seed))
    used, batch = batch_of_seed(F.col("seed"))
    return named.select("scenario", "path", "job_id", batch.alias("batch"), F.when(used, F.col("seed")).alias("batch_seed"), *settings)


def catalogue_published_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue of all published outputs as a table, as manifests hold only paths."""
    results = published_results(read_table(spark, tables_dir, "output_listing"), trace_run_settings(spark, tables_dir))
    return store_table(results, new_work_path(spark, "catalogue"))
