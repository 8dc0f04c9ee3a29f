"""Streaming jobs end where the batch queries end, whatever the arrival order.

The listing and log tables are cut into several files that arrive out of
order, with whole files delivered twice; the stream is stopped after part
of them and restarted on the same checkpoint for the rest.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sweepledger.plans import scenarios
from sweepledger.streaming import incremental


def _split_table(spark, tables_dir, table, folder, parts, key):
    """Write ``table`` as ``parts`` files, cut by a hash of ``key``, listed in reverse."""
    df = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(parts))
    pieces = []
    for i in range(parts):
        path = f"{folder}/piece-{parts - i:02d}"
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(path)
        pieces.append(path)
    return pieces


def _stage(spark, pieces, source, table, upto):
    """Copy the first ``upto`` pieces into the stream's source folder as ``table-*.parquet`` files."""
    for n, path in enumerate(pieces[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("overwrite").parquet(f"{source}/staging-{n}")
        import glob
        import shutil

        for i, f in enumerate(sorted(glob.glob(f"{source}/staging-{n}/*.parquet"))):
            shutil.copy(f, f"{source}/{table}-{n:02d}-{i}.parquet")


def test_a_micro_batch_reads_only_the_parts_it_touches(spark, tmp_path):
    path = str(tmp_path / "state")
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "job_id long, line string")
    incremental.remember(spark, rows(*range(200)), path, "job_id", 0)
    known = incremental.remember(spark, rows(7), path, "job_id", 1)
    assert [r.job_id for r in known.collect()] == [7, 7]
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ (=|IN)", plan), plan


def test_a_micro_batch_leaves_out_earlier_ones_without_its_keys(spark, tmp_path):
    path = tmp_path / "state"
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "job_id long, line string")
    incremental.remember(spark, rows(7), str(path), "job_id", 0)
    incremental.remember(spark, rows(*range(100, 300)), str(path), "job_id", 1)
    for file in path.glob("part=*/batch_id=1/*.parquet"):
        file.write_bytes(b"made unreadable for this test")
    assert [r.job_id for r in incremental.remember(spark, rows(7), str(path), "job_id", 2).collect()] == [7, 7]
