"""Read the bookkeeping tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each bookkeeping table, in table order.
TABLE_COLUMNS = {
    "scenario_requests": [
        "scenario", "first_year", "last_year", "population", "starting_seed",
        "runs_per_batch", "batches", "model_path", "submitted_at",
    ],
    "output_listing": [
        "job_id", "scenario", "phase", "listed_at", "root", "name",
        "entry_type", "size_bytes", "modified_at",
    ],
    "launcher_log": ["job_id", "log_file", "line_no", "line", "host", "shipped_at"],
    "salvaged_log": ["job_id", "log_file", "line_no", "line", "host", "shipped_at"],
    "population_lines": ["file_path", "line_no", "line"],
    "published_manifests": ["scenario", "line_no", "path", "published_at"],
}


# Column types of each bookkeeping table, for readers that must not infer them (streams).
TABLE_SCHEMAS = {
    "scenario_requests": (
        "scenario string, first_year string, last_year string, population string, starting_seed string, "
        "runs_per_batch string, batches string, model_path string, submitted_at timestamp"
    ),
    "output_listing": (
        "job_id bigint, scenario string, phase string, listed_at timestamp, root string, name string, "
        "entry_type string, size_bytes bigint, modified_at timestamp"
    ),
    "launcher_log": "job_id bigint, log_file string, line_no bigint, line string, host string, shipped_at timestamp",
    "population_lines": "file_path string, line_no bigint, line string",
    "published_manifests": "scenario string, line_no bigint, path string, published_at timestamp",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One bookkeeping table, with its columns in a fixed order.

    Selecting the columns explicitly keeps the schema stable and lets the
    Parquet scan prune whatever a query does not use.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, replacing an earlier one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
