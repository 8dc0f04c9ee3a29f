"""Bookkeeping queries over the scenario requests.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.functions.text import unicode_normal_form
from sweepledger.operators import scenarios as ops
from sweepledger.operators.graph import connected_components
from sweepledger.session import new_work_path
from sweepledger.sources.tables import read_table, store_table

PLAN_COLUMNS = ["scenario", "batch", "batch_seed", "population", "runs_per_batch", "first_year", "last_year", "model_path"]


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenario_requests")


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request row with the first of its eight settings that is null or empty."""
    return ops.check_required(requests(spark, tables_dir).select(*ops.SETTINGS))


def coerce_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct numeric setting text with how it reads as a 64-bit integer."""
    texts = (
        requests(spark, tables_dir)
        .select(F.explode(F.array(*[F.col(c) for c in ops.NUMERIC_SETTINGS])).alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .distinct()
    )
    read = ops.coerce_int(texts.withColumn("value", F.col("text")), ["value"])
    return read.select("text", F.col("invalid_field").isNull().alias("valid"), "value")


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row typed, with its first missing or invalid setting."""
    return ops.validate_requests(requests(spark, tables_dir))


def write_validated_requests(requests_df: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store all requests as validated, and the failing ones as ``quarantine``; returns both tables."""
    checked = store_table(ops.validate_requests(requests_df), f"{out_dir}/validated")
    return checked, store_table(ops.failing(checked), f"{out_dir}/quarantine")


def validate_scenario_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all requests, store them and quarantine those with a failing setting."""
    return write_validated_requests(requests(spark, tables_dir), new_work_path(spark, "requests"))[0]


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = checked_requests(spark, tables_dir)
    return checked.where(F.col("missing_field").isNull() & F.col("invalid_field").isNull())


def quarantined_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request rows that fail validation, with the failing field."""
    return ops.failing(checked_requests(spark, tables_dir))


def expand_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seeded row per batch of every distinct fully valid settings tuple.

    A batch seed outside signed 64 bits makes the job fail.
    """
    tuples = valid_requests(spark, tables_dir).select(*ops.SETTINGS).distinct()
    return ops.expand_batches(tuples).select(
        "scenario", "batch", "batch_seed", "first_year", "last_year", "population",
        "starting_seed", "runs_per_batch", "batches", "model_path",
    )


def sweep_plan(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(usable scenarios, rejected labels)`` of the whole request table."""
    return ops.plan_sweep(requests(spark, tables_dir))


def planned_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seeded row per batch of each label's usable latest request."""
    usable, _ = sweep_plan(spark, tables_dir)
    return ops.plan_rows(usable).select(*PLAN_COLUMNS)


def write_sweep_plan(requests_df: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the batch plan and the rejected labels under ``out_dir``; returns both tables.

    Both are replaced whole on every run, so a rerun never mixes two plans.
    """
    usable, rejected = ops.plan_sweep(requests_df)
    plan = store_table(ops.plan_rows(usable).select(*PLAN_COLUMNS), f"{out_dir}/batch_plan")
    return plan, store_table(rejected, f"{out_dir}/rejected_scenarios")


def plan_scenario_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sweep's plan and return its batches."""
    return write_sweep_plan(requests(spark, tables_dir), new_work_path(spark, "sweep-plan"))[0]


def rejected_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sweep's plan and return the labels it sets aside, with the reason."""
    return write_sweep_plan(requests(spark, tables_dir), new_work_path(spark, "sweep-plan"))[1]


def _planned_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable scenarios that have at least one batch, with a comparable model path."""
    usable, _ = sweep_plan(spark, tables_dir)
    return usable.where(F.col("batches") > 0).withColumn("model_key", ops.strip_one_slash(F.col("model_path")))


def find_duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned scenarios that would run the same simulation under another label.

    Two plans are equal when their years, population, runs per batch, model
    directory and full list of (batch, seed) agree.  With the stride in the
    key, the seed list is equal exactly when the batch count and the first
    seed are, so a plain grouping finds the groups without comparing lists.
    """
    key = ["first_year", "last_year", "population", "runs_per_batch", "model_key", "batches", "starting_seed"]
    planned = _planned_settings(spark, tables_dir)
    groups = (
        planned.groupBy(*key)
        .agg(F.min("scenario").alias("group"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return planned.join(groups, key, "inner").select("scenario", "group", "group_size")


def seed_collision_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned scenarios linked, directly or transitively, by a reused batch seed.

    Scenarios are linked when they share model directory, population, years
    and a batch seed.  Each shared seed key links its scenarios to the key's
    smallest label (a star, never all pairs); connected components then
    merge the stars across keys.
    """
    plan = ops.plan_rows(_planned_settings(spark, tables_dir).drop("model_key")).withColumn(
        "model_key", ops.strip_one_slash(F.col("model_path"))
    )
    key = ["model_key", "population", "first_year", "last_year", "batch_seed"]
    uses = store_table(plan.select(*key, "scenario").distinct(), new_work_path(spark, "seed-uses"))
    hub = uses.groupBy(*key).agg(F.min("scenario").alias("hub"), F.count(F.lit(1)).alias("n"))
    edges = (
        uses.join(hub.where(F.col("n") > 1), key, "inner")
        .where(F.col("scenario") != F.col("hub"))
        .select(F.col("scenario").alias("src"), F.col("hub").alias("dst"))
    )
    components = connected_components(spark, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    shared = (
        uses.select("scenario", "batch_seed").distinct()
        .join(components, components["node"] == F.col("scenario"), "inner")
        .groupBy("component", "batch_seed")
        .agg(F.count(F.lit(1)).alias("users"))
        .where(F.col("users") > 1)
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("shared_seeds"))
    )
    return (
        components.join(sizes, "component")
        .join(shared, "component", "left")
        .select(
            F.col("node").alias("scenario"),
            F.col("component").alias("group"),
            "group_size",
            F.coalesce(F.col("shared_seeds"), F.lit(0)).cast("long").alias("shared_seeds"),
        )
    )


def sweep_workload_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned batches, runs and person-years per model directory."""
    plan = planned_batches(spark, tables_dir).withColumn("model_key", ops.strip_one_slash(F.col("model_path")))
    dec = "decimal(38,0)"
    years = F.greatest(F.col("last_year").cast(dec) - F.col("first_year").cast(dec) + F.lit(1), F.lit(0).cast(dec))
    person_years = F.col("population").cast(dec) * years * F.col("runs_per_batch").cast(dec)
    return plan.groupBy(F.col("model_key").alias("model_path")).agg(
        F.count_distinct("scenario").alias("scenarios"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("runs_per_batch").alias("runs"),
        F.sum(person_years).cast(dec).alias("person_years"),
    )


def near_duplicate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that differ only in case, Unicode form or surrounding white space."""
    labels = requests(spark, tables_dir).select("scenario").where(F.col("scenario").isNotNull()).distinct()
    normal = labels.withColumn("normal_form", unicode_normal_form(F.col("scenario")))
    shared = normal.groupBy("normal_form").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return normal.join(shared, "normal_form").select("scenario", "normal_form", "variants")


def registry_rows(versions: DataFrame) -> DataFrame:
    """Registry rows: each non-null label's current settings, versions and conflict flag."""
    latest = ops.latest_version_per_label(versions.where(F.col("scenario").isNotNull()))
    return latest.select(
        "scenario", *[F.when(~F.col("conflict"), F.col(c)).alias(c) for c in ops.SETTINGS[1:]], "submitted_at", "versions", "conflict",
    )


def empty_registry(spark: SparkSession) -> DataFrame:
    """The stored form of a registry that knows no label: no setting versions."""
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in ops.SETTINGS) + ", last_at timestamp")


def merge_into_registry(stored: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Merge a delivery of requests into a stored registry, as a new stored registry at ``path``.

    A registry is stored as its setting versions with their latest times.
    Deliveries may come in any order and any number of times.
    """
    return store_table(ops.merge_versions(stored, delivery), path)


def registry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The registry ``after`` a merge, and whether each label was ``added``, ``updated`` or ``kept`` by it."""
    state = F.struct(*ops.SETTINGS[1:], "submitted_at", "conflict")
    old = registry_rows(before).select("scenario", state.alias("old"))
    new = registry_rows(after).withColumn("new", state)
    change = F.when(F.col("old").isNull(), "added").when(F.col("old") != F.col("new"), "updated").otherwise("kept")
    return new.join(old, "scenario", "left").withColumn("change", change).drop("old", "new")


def scenario_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every request into a registry and return its rows, later submissions winning."""
    stored = merge_into_registry(empty_registry(spark), requests(spark, tables_dir), new_work_path(spark, "registry"))
    return registry_rows(stored)
