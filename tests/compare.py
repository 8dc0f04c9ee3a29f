"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["scenario_requests", "output_listing", "launcher_log", "population_lines", "published_manifests"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    frame = df[columns].astype(object).where(pd.notna(df[columns]), None)
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same(spark_df: pd.DataFrame, oracle_df: pd.DataFrame) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(oracle_df.columns), (cols, list(oracle_df.columns))
    left, right = rows(spark_df, cols), rows(oracle_df, cols)
    only_spark = left - right
    only_oracle = right - left
    assert not only_spark and not only_oracle, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_oracle.values())} only in SQL, e.g. {list(only_oracle)[:3]}"
    )
