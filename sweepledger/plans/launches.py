"""Launching a sweep: which settings past runs had, how long planned ones take, and who goes first.

Each public function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.functions.statistics import exact_median
from sweepledger.functions.time import seconds_between, utc_date
from sweepledger.operators import runs as rn
from sweepledger.operators import scenarios as sc
from sweepledger.operators.combinations import above_average, common_combinations
from sweepledger.operators.periods import steady_periods
from sweepledger.operators.sequences import with_position, with_previous
from sweepledger.operators.survival import survival_curves, with_survival
from sweepledger.session import new_work_path
from sweepledger.sources.tables import read_table, store_table

# The cluster ends a job after two days.
LIMIT_HOURS = 48
CALL_SETTINGS = [c for c in sc.SETTINGS if c != "scenario"]
# Settings are risky when at least this many runs share them and these fail so many times as often as all runs.
RISKY_RUNS = 20
RISKY_TIMES = 2


def run_settings(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Each started run with the settings that its label had when it started.

    The request is the label's latest one before the end of the second that
    the start banner names.  ``match`` is ``none`` without such a request,
    ``ambiguous`` when requests of that moment differ, else ``found``.
    ``superseded`` tells whether a later request of the label has other settings.
    """
    typed = sc.validate_requests(requests.where("scenario is not null"))
    settings = F.struct(*CALL_SETTINGS)
    versions = typed.groupBy("scenario", settings.alias("settings"), "submitted_at").agg(F.count(F.lit(1)).alias("copies"))
    moments = versions.groupBy("scenario", "submitted_at").agg(F.min("settings").alias("settings"), (F.count(F.lit(1)) > 1).alias("differ"))
    asked = moments.select(
        "scenario", F.col("submitted_at").alias("at"), F.lit(None).cast("long").alias("job_id"), F.lit(None).cast("timestamp").alias("started_at"),
        F.struct("submitted_at", "settings", "differ").alias("request"),
    )
    started = records.where("started_at is not null").select(
        "scenario", (F.col("started_at") + F.expr("interval 1 second")).alias("at"), "job_id", "started_at",
        F.lit(None).cast(asked.schema["request"].dataType).alias("request"),
    )
    # At equal times the run comes first, as its request must be earlier.
    order = F.struct("at", F.col("request").isNotNull())
    placed = with_previous(started.unionByName(asked), "scenario", "at", order, F.col("request"), "found").where("job_id is not null")

    # The latest time at which a label had settings other than the given ones: that of its newest settings or of the next.
    latest = versions.groupBy("scenario", "settings").agg(F.max("submitted_at").alias("last_at"))
    newest = latest.groupBy("scenario").agg(F.max(F.struct("last_at", "settings")).alias("newest"))
    other = latest.join(newest, "scenario").where(~F.col("settings").eqNullSafe(F.col("newest.settings")))
    second = other.groupBy("scenario").agg(F.max("last_at").alias("second_at"))
    ends = newest.join(second, "scenario", "left")

    differs = ~F.col("found.settings").eqNullSafe(F.col("newest.settings"))
    changed_at = F.when(differs, F.col("newest.last_at")).otherwise(F.col("second_at"))
    match = F.when(F.col("found").isNull(), "none").when(F.col("found.differ"), "ambiguous").otherwise("found")
    certain = F.col("match") == "found"
    return placed.join(ends, "scenario", "left").withColumn("match", match).select(
        "job_id", "scenario", "started_at", *[F.when(certain, F.col(f"found.settings.{c}")).alias(c) for c in CALL_SETTINGS],
        F.col("found.submitted_at").alias("submitted_at"), "match",
        F.when(certain, F.coalesce(changed_at > F.col("found.submitted_at"), F.lit(False))).alias("superseded"),
    )


def trace_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings each run was started with, and whether its label has changed since."""
    records = rn.run_records(read_table(spark, tables_dir, "launcher_log"))
    return run_settings(records, read_table(spark, tables_dir, "scenario_requests"))


def work_per_batch() -> Column:
    """Simulated person-years of one batch as a double, which any 64-bit settings fit; negative factors count as 0."""
    years = F.col("last_year").cast("double") - F.col("first_year").cast("double") + 1
    factors = [F.col("runs_per_batch").cast("double"), F.col("population").cast("double"), years]
    runs, people, length = [F.greatest(f, F.lit(0.0)) for f in factors]
    return runs * people * length


def forecast_run_times(planned: DataFrame, traced: DataFrame, records: DataFrame, work_path: str) -> DataFrame:
    """Expected hours of each planned scenario at the median pace of past runs.

    Past runs are the finished ones whose settings are certain.  Their paces
    are stored at ``work_path``.  Without any the forecasts are null.
    """
    finished = records.where("status = 'finished'").select("job_id", "finished_at")
    past = traced.where("match = 'found'").withColumn("work", work_of_scenario()).where("work > 0").join(finished, "job_id")
    paces = store_table(past.select((seconds_between(F.col("started_at"), F.col("finished_at")) / F.col("work")).alias("pace")), work_path)
    hours_per_batch = F.lit(exact_median(paces, "pace")).cast("double") * work_per_batch() / 3600
    expected = F.col("hours_per_batch") * F.col("batches")
    fitting = F.floor(F.try_divide(F.lit(float(LIMIT_HOURS)), F.col("hours_per_batch")))
    return planned.withColumn("hours_per_batch", hours_per_batch).select(
        "scenario", "batches", expected.alias("expected_hours"), (expected > LIMIT_HOURS).alias("over_limit"),
        F.when(expected <= LIMIT_HOURS, F.col("batches")).when(expected > LIMIT_HOURS, F.least("batches", fitting)).alias("batches_in_limit"),
    )


def forecast_time_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected run time of each planned scenario, and how many of its batches fit the cluster's limit."""
    requests = read_table(spark, tables_dir, "scenario_requests")
    records = store_table(rn.run_records(read_table(spark, tables_dir, "launcher_log")), new_work_path(spark, "runs"))
    planned = sc.plan_sweep(requests)[0].where("batches > 0")
    return forecast_run_times(planned, run_settings(records, requests), records, new_work_path(spark, "paces"))


def work_of_scenario() -> Column:
    """Simulated person-years of all batches of a scenario."""
    return work_per_batch() * F.greatest(F.col("batches"), F.lit(0)).cast("double")


def slowest_pace(work: Column, limit: Column) -> Column:
    """The largest pace with ``pace * work <= limit`` as doubles multiply; null without work."""
    near = F.try_divide(limit, work)
    return F.coalesce(*[F.when(near * F.lit(1 + k * 2.0**-52) * work <= limit, near * F.lit(1 + k * 2.0**-52)) for k in (2, 1, 0, -1, -2)])


def finish_chances(planned: DataFrame, traced: DataFrame, records: DataFrame, work_path: str) -> DataFrame:
    """Each planned scenario's chance to finish within the cluster's limit, from past runs of its model directory.

    A run that the cluster cut off took at least the limit, and is counted as
    such (Kaplan-Meier), so that long runs are not left out.  The paces of past
    runs, in seconds for a unit of work, and the work of the planned scenarios
    are stored under ``work_path``.  The chance is 1 without work, and null for a directory without past runs.
    """
    limit = F.lit(LIMIT_HOURS * 3600.0)
    directory = sc.strip_one_slash(F.col("model_path")).alias("directory")
    ended = records.where("status in ('finished', 'timed_out')").select("job_id", "finished_at", "status")
    seconds = F.when(F.col("status") == "finished", seconds_between(F.col("started_at"), F.col("finished_at"))).otherwise(limit)
    past = traced.where("match = 'found'").withColumn("work", work_of_scenario()).where("work > 0").join(ended, "job_id")
    paces = past.select(directory, (seconds / F.col("work")).alias("pace"), (F.col("status") == "finished").alias("ended")).where("pace is not null")
    paces = store_table(paces, f"{work_path}/paces")
    counts = paces.groupBy("directory").agg(F.count_if("ended").alias("finished_runs"), F.count_if(~F.col("ended")).alias("cut_off_runs"))

    asked = store_table(planned.select("scenario", directory, work_of_scenario().alias("work")), f"{work_path}/planned")
    asked = store_table(asked.withColumn("pace", slowest_pace(F.col("work"), limit)), f"{work_path}/asked")
    found = with_survival(asked, survival_curves(paces, "directory", "pace", "ended"), "directory", "pace").join(counts, "directory", "left")
    chance = F.when(F.col("work") == 0, 1.0).when(F.col("finished_runs").isNotNull(), 1 - F.coalesce("alive", F.lit(1.0)))
    return found.select("scenario", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("finished_runs", "cut_off_runs")], chance.alias("chance"))


def forecast_finish_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each planned scenario to finish before the cluster ends it."""
    requests = read_table(spark, tables_dir, "scenario_requests")
    records = store_table(rn.run_records(read_table(spark, tables_dir, "launcher_log")), new_work_path(spark, "runs"))
    planned = sc.plan_sweep(requests)[0].where("batches > 0")
    return finish_chances(planned, run_settings(records, requests), records, new_work_path(spark, "paces"))


def launch_queue(planned: DataFrame) -> DataFrame:
    """Launcher calls in turns: calls of the same turn use different model directories.

    Runs that share a directory would claim each other's outputs.  Within a
    directory the earliest submission goes first.
    """
    keyed = planned.where("batches > 0").withColumn("directory", sc.strip_one_slash(F.col("model_path")))
    queued = with_position(keyed, "directory", "submitted_at", F.struct("submitted_at", "scenario"), "turn")
    return queued.select(
        F.col("turn").cast("long"), "scenario", "first_year", "last_year", "population", "starting_seed", "runs_per_batch", "batches", "model_path",
    )


def plan_launch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sweep's launcher calls as a queue without two runs in one model directory at once."""
    usable, _ = sc.plan_sweep(read_table(spark, tables_dir, "scenario_requests"))
    return store_table(launch_queue(usable), new_work_path(spark, "launch-queue"))


def node_periods(traced: DataFrame, records: DataFrame) -> DataFrame:
    """The periods in which each compute node kept its pace, and how much slower it was than in the period before."""
    finished = records.where("status = 'finished'").select("job_id", "finished_at", "host")
    past = traced.where("match = 'found'").withColumn("work", work_of_scenario()).where("work > 0").join(finished, "job_id")
    timed = past.withColumn("seconds", seconds_between(F.col("started_at"), F.col("finished_at"))).where("seconds > 0")
    paces = timed.select("host", utc_date(F.col("started_at")).alias("day"), F.ln(F.col("seconds") / F.col("work")).alias("pace"))
    return steady_periods(paces, "host", "day", "pace").select(
        "host", "first_day", "last_day", F.col("values").alias("runs"), F.exp(F.col("mean") - F.col("previous_mean")).alias("slowdown"),
    )


def find_node_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days from which compute nodes became slower or faster, as slow nodes push runs over the time limit."""
    records = store_table(rn.run_records(read_table(spark, tables_dir, "launcher_log")), new_work_path(spark, "runs"))
    return node_periods(run_settings(records, read_table(spark, tables_dir, "scenario_requests")), records)


def risky_settings(traced: DataFrame, records: DataFrame, work_path: str, least: int = RISKY_RUNS, times: int = RISKY_TIMES) -> DataFrame:
    """Combinations of settings that ``least`` runs share and that fail ``times`` as often as all runs; settings left open are null."""
    ended = records.where("status in ('finished', 'failed', 'timed_out')").select("job_id", (F.col("status") != "finished").alias("failed"))
    known = traced.where("match = 'found'").dropna(subset=CALL_SETTINGS).withColumn("model_path", sc.strip_one_slash(F.col("model_path")))
    cases = store_table(known.join(ended, "job_id").select(*CALL_SETTINGS, "failed"), f"{work_path}/cases")
    total, failed = cases.agg(F.count(F.lit(1)), F.count_if("failed")).first()
    common = common_combinations(cases, CALL_SETTINGS, "failed", least, f"{work_path}/settings")
    return above_average(common, total, failed, times).select(
        *CALL_SETTINGS, F.col("cases").alias("runs"), F.col("flagged").alias("failed_runs"), (F.col("flagged") / F.col("cases")).alias("failure_share"),
    )


def find_risky_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combinations of settings whose runs fail unusually often, to avoid them in the next sweep."""
    records = store_table(rn.run_records(read_table(spark, tables_dir, "launcher_log")), new_work_path(spark, "runs"))
    return risky_settings(run_settings(records, read_table(spark, tables_dir, "scenario_requests")), records, new_work_path(spark, "risky-settings"))
