"""Ingest initial-population CSV files as one typed table with provenance.

Files are selected by a glob on their base name (``pathGlobFilter``), so
``*`` never crosses a ``/``; a ``.csv.bak`` copy or a lower-case country
code does not match.  Files are read as lines, keeping each line's number,
so that a malformed line can be quarantined with its file and line number.
Each line is parsed with Spark's own CSV parser (``from_csv``, double-quote
quoting, empty field = null) and every field is cast with ``try_cast``; a
line with another field count or an unparsable value goes to quarantine.
The header of every matched file must equal the schema's names in order,
else the job fails; so does a pattern that matches no file.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepledger.functions.text import csv_field_count
from sweepledger.sources.tables import store_table

# The columns of an initial-population file, in header order, with their types.
POPULATION_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("benefit_unit_id", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("education", T.LongType()),
    T.StructField("activity", T.StringType()),
    T.StructField("weekly_hours", T.DoubleType()),
    T.StructField("gross_monthly_earnings", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])
POPULATION_PATTERN = "population_initial_UK_*.csv"


def _file_path_text(uri):
    """The file path from Spark's URI form, with percent-escapes decoded."""
    return F.url_decode(F.regexp_replace(F.regexp_replace(uri, r"^file:(//)?", ""), r"\+", "%2B"))


def _plain_path(uri: str) -> str:
    """A file's address without escapes and with one form of the local scheme, for comparing."""
    return re.sub("^file:/*", "/", unquote(uri))


def numbered_lines(spark: SparkSession, location: str | list[str], pattern: str) -> DataFrame:
    """Every line of every matching file with ``source_file``, ``line_no`` and ``line``.

    Line numbers come from the file splits: lines of one split are read in
    order, so a line's number is its position within the split plus the
    lines of all earlier splits of the same file.  Only per-split counts
    meet in one place, never the lines themselves.
    """
    paths = [location] if isinstance(location, str) else list(location)
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(paths)
    )
    if not raw.inputFiles():
        raise FileNotFoundError(f"no file matching {pattern} under {paths}")
    tagged = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    per_split = tagged.groupBy("uri", "block").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    w = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("uri", "block", "first_seq", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before"))
    numbered = tagged.join(offsets, ["uri", "block"]).select(
        "uri", _file_path_text(F.col("uri")).alias("source_file"),
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )
    return numbered


def check_headers(spark: SparkSession, location: str | list[str], pattern: str, header: str) -> None:
    """Fail unless the first line of every matching file equals ``header``.

    A file's first line is the first row of its first split, so this reads
    one aggregate row per file and shuffles no lines.
    """
    paths = [location] if isinstance(location, str) else list(location)
    raw = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(paths)
    first = (
        raw.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        )
        .where(F.col("block") == 0)
        .groupBy("uri")
        .agg(F.min_by("line", "seq").alias("line"))
    )
    # A file without a single byte has no first line.
    seen = {_plain_path(r.uri) for r in first.select("uri").collect()}
    empty = sorted(f for f in raw.inputFiles() if _plain_path(f) not in seen)
    if empty:
        raise ValueError(f"no header in {', '.join(empty[:5])}")
    bad = first.where(F.col("line") != F.lit(header)).select(_file_path_text(F.col("uri")).alias("f"), "line").limit(5).collect()
    if bad:
        detail = "; ".join(f"{r.f}: {r.line!r}" for r in bad)
        raise ValueError(f"header differs from the schema ({header!r}) in {detail}")


def file_tag(source_file, pattern: str):
    """The text that ``*`` matched in the file's base name."""
    regex = "^" + re.escape(pattern).replace(r"\*", "(.*)") + "$"
    return F.regexp_extract(F.regexp_extract(source_file, r"[^/]*$", 0), regex, 1)


def read_input_files(
    spark: SparkSession,
    location: str | list[str],
    schema: T.StructType = POPULATION_SCHEMA,
    pattern: str = POPULATION_PATTERN,
) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of every file under ``location`` matching ``pattern``.

    ``rows`` has the schema's columns plus ``source_file`` and ``file_tag``;
    repeated lines stay repeated and blank lines are skipped.
    ``quarantine`` has ``source_file, line_no, line, reason``.  Raises when
    no file matches or when a matched file's header differs from the
    schema's names.
    """
    header = ",".join(schema.names)
    check_headers(spark, location, pattern, header)
    lines = numbered_lines(spark, location, pattern)
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    text_schema = ", ".join(f"`{n}` string" for n in schema.names)
    fields = F.from_csv(F.col("line"), text_schema, {"mode": "PERMISSIVE", "escape": '"'})
    # As a generator step, so that a line is parsed once and not again for each use of a field.
    parsed = body.select("*", F.inline(F.array(F.struct(fields.alias("_f"), csv_field_count(F.col("line")).alias("_width")))))
    typed = {f.name: F.col(f"_f.`{f.name}`").try_cast(f.dataType) for f in schema.fields}
    unparsable = F.coalesce(
        *[F.when(F.col(f"_f.`{f.name}`").isNotNull() & typed[f.name].isNull(), F.lit(f.name)) for f in schema.fields]
    )
    judged = parsed.withColumn(
        "reason",
        F.when(F.col("_width") != len(schema.fields), F.concat(F.lit("field_count:"), F.col("_width").cast("string")))
        .when(unparsable.isNotNull(), F.concat(F.lit("unparsable:"), unparsable)),
    )
    rows = judged.where(F.col("reason").isNull()).select(
        *[typed[f.name].alias(f.name) for f in schema.fields],
        "source_file",
        file_tag(F.col("source_file"), pattern).alias("file_tag"),
    )
    quarantine = judged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return rows, quarantine


def ingest(
    spark: SparkSession,
    location: str | list[str],
    out_dir: str,
    schema: T.StructType = POPULATION_SCHEMA,
    pattern: str = POPULATION_PATTERN,
) -> tuple[DataFrame, DataFrame]:
    """Store the typed rows and the quarantined lines under ``out_dir``; returns both tables."""
    rows, quarantine = read_input_files(spark, location, schema, pattern)
    out = out_dir.rstrip("/")
    return store_table(rows, f"{out}/population"), store_table(quarantine, f"{out}/quarantine")
