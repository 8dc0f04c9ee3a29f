"""Scenario operators: presence checks, numeric coercion, validation, batches.

A scenario request carries eight settings as raw text.  ``check_required``
names the first missing one, ``coerce_int`` types the numeric ones,
``validate_requests`` does both in field order, and ``expand_batches`` turns
a typed scenario into one seeded row per batch.  ``plan_sweep`` picks each
label's latest request and returns the batch plan and the rejected labels.
All of it is column arithmetic and small aggregations, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepledger.functions.numeric import TWO_POW_63, numeric_text_double

# The eight settings of a scenario request, in the order they are checked.
SETTINGS = [
    "scenario", "first_year", "last_year", "population", "starting_seed",
    "runs_per_batch", "batches", "model_path",
]
# The settings that must read as integers.
NUMERIC_SETTINGS = ["first_year", "last_year", "population", "starting_seed", "runs_per_batch", "batches"]

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
# Batches are generated in chunks so that no single array holds a huge sweep.
BATCH_CHUNK = 4096


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def check_required(df: DataFrame, fields: list[str] = SETTINGS) -> DataFrame:
    """Add ``missing_field``: the first of ``fields`` that is null or empty.

    Whitespace is not trimmed, so ``' '`` and ``'0'`` count as present.
    """
    first = F.coalesce(*[F.when(_missing(F.col(f)), F.lit(f)) for f in fields], F.lit(None).cast("string"))
    return df.withColumn("missing_field", first)


def with_numeric_values(df: DataFrame, fields: list[str] = NUMERIC_SETTINGS) -> DataFrame:
    """Add ``_v_<field>``: each field read as a long, null when missing or invalid.

    The texts are read in a generator step of one row each.  The optimizer
    cannot copy its expressions into later filters and checks, so each pattern
    and cast is evaluated once and the compiled code stays small.
    """
    doubles = F.struct(*[numeric_text_double(F.col(f)).alias(f"_d_{f}") for f in fields])
    read = df.select("*", F.inline(F.array(doubles)))
    values = {f"_v_{f}": F.when(F.abs(F.col(f"_d_{f}")) < F.lit(TWO_POW_63), F.col(f"_d_{f}").cast("long")) for f in fields}
    return read.withColumns(values).drop(*[f"_d_{f}" for f in fields])


def coerce_int(df: DataFrame, fields: list[str] = NUMERIC_SETTINGS) -> DataFrame:
    """Replace each field by its long value and add ``invalid_field``.

    ``invalid_field`` is the first field that is present but does not read
    as a 64-bit integer; missing fields are not invalid.
    """
    valued = with_numeric_values(df, fields)
    invalid = F.coalesce(
        *[F.when(~_missing(F.col(f)) & F.col(f"_v_{f}").isNull(), F.lit(f)) for f in fields],
        F.lit(None).cast("string"),
    )
    out = valued.withColumn("invalid_field", invalid)
    return out.withColumns({f: F.col(f"_v_{f}") for f in fields}).drop(*[f"_v_{f}" for f in fields])


def first_failure(fields: list[str] = SETTINGS, numeric: list[str] = NUMERIC_SETTINGS) -> Column:
    """Struct ``(kind, field)`` of the first failing setting, in field order.

    Expects the ``_v_<field>`` columns of ``with_numeric_values``.
    """
    checks = []
    for f in fields:
        c = F.col(f)
        checks.append(F.when(_missing(c), F.struct(F.lit("missing").alias("kind"), F.lit(f).alias("field"))))
        if f in numeric:
            checks.append(
                F.when(F.col(f"_v_{f}").isNull(), F.struct(F.lit("invalid").alias("kind"), F.lit(f).alias("field")))
            )
    return F.coalesce(*checks)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Type every request row and name its first missing or invalid setting.

    One row per input row.  ``missing_field`` and ``invalid_field`` are never
    both set; both null means the row is valid.  Numeric columns hold their
    own value, null when missing or invalid, whatever comes first.
    """
    typed = with_numeric_values(requests).withColumn("_fail", first_failure())
    return typed.select(
        *[F.col(f"_v_{f}").alias(f) if f in NUMERIC_SETTINGS else F.col(f) for f in SETTINGS],
        *[c for c in requests.columns if c not in SETTINGS],
        F.when(F.col("_fail.kind") == "missing", F.col("_fail.field")).alias("missing_field"),
        F.when(F.col("_fail.kind") == "invalid", F.col("_fail.field")).alias("invalid_field"),
    )


def last_seed(starting_seed: Column, runs_per_batch: Column, batches: Column) -> Column:
    """Seed of the last batch as DECIMAL(38,0), which cannot overflow."""
    dec = "decimal(38,0)"
    return starting_seed.cast(dec) + (batches.cast(dec) - F.lit(1)) * runs_per_batch.cast(dec)


def seed_overflows(starting_seed: Column, runs_per_batch: Column, batches: Column) -> Column:
    """True when some batch seed falls outside signed 64 bits.

    Seeds are linear in the batch number, so only the first and the last
    batch need checking; a sweep without batches never overflows.
    """
    last = last_seed(starting_seed, runs_per_batch, batches)
    return (batches > 0) & ((last < F.lit(LONG_MIN)) | (last > F.lit(LONG_MAX)))


def expand_batches(scenarios: DataFrame, on_overflow: str = "error") -> DataFrame:
    """One row per batch ``1..batches`` with ``batch_seed``; ``batches <= 0`` gives none.

    ``batch_seed = starting_seed + (batch - 1) * runs_per_batch``.  A seed
    outside signed 64 bits raises (``on_overflow='error'``); callers that
    have already removed such scenarios may pass ``'ignore'``.  Batches are
    generated in chunks of ``BATCH_CHUNK`` so a huge sweep never becomes one
    huge array.
    """
    s = scenarios
    if on_overflow == "error":
        guard = F.when(
            seed_overflows(F.col("starting_seed"), F.col("runs_per_batch"), F.col("batches")),
            F.raise_error(F.concat(F.lit("batch seed outside signed 64 bits for scenario "), F.coalesce(F.col("scenario"), F.lit("<null>")))),
        )
        s = s.withColumn("_guard", guard)
    n_chunks = F.ceil(F.col("batches") / F.lit(BATCH_CHUNK)).cast("long")
    chunked = s.withColumn(
        "_chunk", F.explode(F.when(F.col("batches") > 0, F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    )
    lo = F.col("_chunk") * BATCH_CHUNK + 1
    hi = F.least(F.col("batches"), (F.col("_chunk") + 1) * BATCH_CHUNK)
    batched = chunked.withColumn("batch", F.explode(F.sequence(lo, hi)))
    seed = (
        F.col("starting_seed").cast("decimal(38,0)")
        + (F.col("batch") - 1).cast("decimal(38,0)") * F.col("runs_per_batch").cast("decimal(38,0)")
    ).cast("long")
    if on_overflow == "error":
        # Referencing the guard keeps it from being pruned away.
        seed = F.when(F.col("_guard").isNull(), seed)
    out = batched.withColumn("batch_seed", seed)
    return out.drop("_chunk", "_guard")


def setting_versions(requests: DataFrame) -> DataFrame:
    """Every distinct tuple of the eight settings with the latest time it was submitted (``last_at``)."""
    return requests.groupBy(*SETTINGS).agg(F.max("submitted_at").alias("last_at"))


def merge_versions(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored setting versions with a delivery of requests merged in.

    Late and repeated deliveries change nothing that a newer one has set.
    """
    return stored.unionByName(setting_versions(delivery)).groupBy(*SETTINGS).agg(F.max("last_at").alias("last_at"))


def latest_version_per_label(versions: DataFrame) -> DataFrame:
    """Each label's latest settings, and whether they are ambiguous.

    Returns one row per distinct label value (null included) with the
    settings of its latest submission, ``submitted_at`` (the latest time),
    ``versions`` (distinct eight-setting tuples) and ``conflict`` (two
    different tuples share the latest time).  Both steps combine rows before
    the shuffle, so no task holds all rows of one label.
    """
    others = SETTINGS[1:]
    moments = versions.groupBy("scenario", "last_at").agg(F.min(F.struct(*others)).alias("chosen"), F.count(F.lit(1)).alias("n"))
    latest = moments.groupBy("scenario").agg(F.max(F.struct("last_at", "chosen", "n")).alias("latest"), F.sum("n").alias("versions"))
    return latest.select(
        "scenario", *[F.col(f"latest.chosen.{c}").alias(c) for c in others],
        F.col("latest.last_at").alias("submitted_at"), F.col("versions").cast("long").alias("versions"), (F.col("latest.n") > 1).alias("conflict"),
    )


def latest_request_per_label(requests: DataFrame) -> DataFrame:
    """``latest_version_per_label`` of all versions in a table of requests."""
    return latest_version_per_label(setting_versions(requests))


def failing(checked: DataFrame) -> DataFrame:
    """The validated requests with a missing or invalid setting."""
    return checked.where(F.col("missing_field").isNotNull() | F.col("invalid_field").isNotNull())


def plan_sweep(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the requests into a batch plan and the rejected labels.

    Per label the latest submission is chosen; two different settings at
    that instant make the label ``ambiguous``.  The chosen row must pass
    ``validate_requests`` (reason ``missing_field:<f>`` or
    ``invalid_field:<f>``) and have every batch seed inside signed 64 bits
    (``seed_overflow``).  Returns ``(plan, rejected)``: the plan has one row
    per (scenario, batch) plus the typed settings; ``rejected`` has
    ``scenario, reason, submitted_at``.  Usable labels with ``batches <= 0``
    are neither planned rows nor rejected.
    """
    chosen = latest_request_per_label(requests)
    checked = validate_requests(chosen.drop("versions"))
    overflow = seed_overflows(F.col("starting_seed"), F.col("runs_per_batch"), F.col("batches"))
    reason = (
        F.when(F.col("conflict"), F.lit("ambiguous"))
        .when(F.col("missing_field").isNotNull(), F.concat(F.lit("missing_field:"), F.col("missing_field")))
        .when(F.col("invalid_field").isNotNull(), F.concat(F.lit("invalid_field:"), F.col("invalid_field")))
        .when(overflow, F.lit("seed_overflow"))
    )
    judged = checked.withColumn("reason", reason)
    usable = judged.where(F.col("reason").isNull()).drop("reason", "conflict", "missing_field", "invalid_field")
    rejected = judged.where(F.col("reason").isNotNull()).select("scenario", "reason", "submitted_at")
    return usable, rejected


def plan_rows(usable: DataFrame) -> DataFrame:
    """The batch plan of usable scenarios: one row per (scenario, batch)."""
    return expand_batches(usable, on_overflow="ignore").select(
        "scenario", "batch", "batch_seed", "population", "runs_per_batch", "first_year", "last_year", "model_path",
        "starting_seed", "batches",
    )


def strip_one_slash(path: Column) -> Column:
    """The path with one trailing ``/`` removed, as model directories compare."""
    return F.regexp_replace(path, "/$", "")
