"""Run records from the launcher's console lines.

Every run (scheduler job) ships its stdout and stderr line by line; lines
arrive out of order and re-shipped chunks repeat ``(log_file, line_no)``.
``console_lines`` tags each line with what it says, and ``run_records``
folds the lines of a job into one record with a single aggregation keyed
by ``job_id``, which combines map-side; repeated lines fold to the same
record, so they are not removed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepledger.functions.time import banner_time

# Launcher banner: '##------ <time> ------## - Started scenario <label>' (or Finished).
BANNER = r"^##------ (.*) ------## - (Started|Finished) scenario (.*)$"
# Launcher progress line: 'Running simulation, batch <b> of <n>'.
BATCH_LINE = r"^Running simulation, batch (\d+) of (\d+)\s*$"
# Starts of stderr lines that mean the request itself was unusable.
MISSING_SETTING = "Missing required environment variable:"
BAD_NUMBER = "ValueError:"
NO_MODEL_DIR = "MODEL_PATH is not a directory:"
# Markers of how a run ended, anywhere in a line.
TIME_LIMIT = "DUE TO TIME LIMIT"
OUT_OF_MEMORY = "OutOfMemoryError"
NON_ZERO_EXIT = "non-zero exit status"


def console_lines(log: DataFrame) -> DataFrame:
    """Each console line with the facts it states.

    Re-shipped copies of a line are kept: every fold over lines here is a
    minimum, maximum or "any", which a repeated identical line cannot
    change, so removing copies first would only add a shuffle of all lines.
    """
    lines = log.select("job_id", "log_file", "line_no", "line", "host")
    line = F.col("line")
    is_banner = line.rlike(BANNER)
    kind = F.regexp_extract(line, BANNER, 2)
    is_batch = line.rlike(BATCH_LINE)
    is_err = F.col("log_file").endswith(".err")
    return lines.select(
        "job_id", "log_file", "line_no", "line", "host",
        is_err.alias("is_err"),
        (is_banner & (kind == "Started")).alias("is_started"),
        (is_banner & (kind == "Finished")).alias("is_finished"),
        F.when(is_banner, F.regexp_extract(line, BANNER, 3)).alias("label"),
        F.when(is_banner, banner_time(F.regexp_extract(line, BANNER, 1))).alias("banner_at"),
        F.when(is_batch, F.regexp_extract(line, BATCH_LINE, 1).try_cast("long")).alias("batch"),
        F.when(is_batch, F.regexp_extract(line, BATCH_LINE, 2).try_cast("long")).alias("of"),
    )


def ends_run() -> Column:
    """Whether a console line tells by itself that its run has ended, well or not."""
    line, err = F.col("line"), F.col("log_file").endswith(".err")
    refused = line.startswith(MISSING_SETTING) | line.startswith(BAD_NUMBER) | line.startswith(NO_MODEL_DIR)
    return (F.regexp_extract(line, BANNER, 2) == "Finished") | (err & refused) | line.contains(TIME_LIMIT) | line.contains(NON_ZERO_EXIT)


def run_records(log: DataFrame) -> DataFrame:
    """One record per job: label, times, batch progress, status and failure class."""
    c = console_lines(log)
    line = F.col("line")
    err = F.col("is_err")
    pos = F.struct("log_file", "line_no")
    agg = c.groupBy("job_id").agg(
        F.min(F.when(F.col("is_started"), F.struct(pos.alias("pos"), F.col("label").alias("label"), F.col("banner_at").alias("at")))).alias("started"),
        F.min(F.when(F.col("is_finished"), F.struct(pos.alias("pos"), F.col("banner_at").alias("at")))).alias("finished"),
        F.max(F.when(F.col("batch").isNotNull(), F.struct(F.col("batch").alias("b"), F.col("of").alias("n")))).alias("progress"),
        F.max(F.when(err, F.struct(F.col("line_no").alias("line_no"), line.alias("line")))).alias("last_err"),
        F.max(err & line.startswith(MISSING_SETTING)).alias("missing_setting"),
        F.max(err & line.startswith(BAD_NUMBER)).alias("bad_number"),
        F.max(err & line.startswith(NO_MODEL_DIR)).alias("no_model_dir"),
        F.max(line.contains(TIME_LIMIT)).alias("time_limit"),
        F.max(line.contains(OUT_OF_MEMORY)).alias("out_of_memory"),
        F.max(line.contains(NON_ZERO_EXIT)).alias("non_zero_exit"),
        F.min("host").alias("host"),
    )
    has_finished = F.col("finished").isNotNull()
    config_error = F.col("missing_setting") | F.col("bad_number") | F.col("no_model_dir")
    status = (
        F.when(has_finished, F.lit("finished"))
        .when(config_error, F.lit("config_error"))
        .when(F.col("time_limit"), F.lit("timed_out"))
        .when(F.col("non_zero_exit"), F.lit("failed"))
        .otherwise(F.lit("unknown"))
    )
    failure_class = (
        F.when(has_finished, F.lit("finished"))
        .when(F.col("missing_setting"), F.lit("missing_setting"))
        .when(F.col("bad_number"), F.lit("bad_number"))
        .when(F.col("no_model_dir"), F.lit("no_model_dir"))
        .when(F.col("time_limit"), F.lit("time_limit"))
        .when(F.col("out_of_memory"), F.lit("out_of_memory"))
        .when(F.col("non_zero_exit"), F.lit("model_exception"))
        .otherwise(F.lit("unknown"))
    )
    return agg.select(
        "job_id",
        F.col("started.label").alias("scenario"),
        F.col("started.at").alias("started_at"),
        F.col("finished.at").alias("finished_at"),
        F.col("progress.n").alias("batches_total"),
        F.col("progress.b").alias("last_batch"),
        status.alias("status"),
        F.col("last_err.line").alias("error_line"),
        has_finished.alias("has_finished"),
        failure_class.alias("failure_class"),
        "host",
    )


RUN_COLUMNS = ["job_id", "scenario", "started_at", "finished_at", "batches_total", "last_batch", "status", "error_line"]


def latest_run_per_label(runs: DataFrame) -> DataFrame:
    """Per label, its run with the greatest start time (ties: greater job id)."""
    return runs.where(F.col("scenario").isNotNull()).groupBy("scenario").agg(
        F.max_by(F.struct("job_id", "status", "last_batch", F.col("started_at").alias("at")), F.struct("started_at", "job_id")).alias("latest")
    ).select(
        "scenario",
        F.col("latest.job_id").alias("latest_job"),
        F.col("latest.status").alias("latest_status"),
        F.col("latest.last_batch").alias("latest_last_batch"),
        F.col("latest.at").alias("latest_started_at"),
    )
