"""The plans of aggregations over listings keep a task's memory small."""

from __future__ import annotations

import re

import pytest

from sweepledger.operators import listings as lst
from sweepledger.plans.outputs import run_windows, unreported_outputs
from sweepledger.sources.tables import TABLE_SCHEMAS, store_table


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = spark.createDataFrame([], TABLE_SCHEMAS["output_listing"])
    return folder, store_table(rows, f"{folder}/output_listing.parquet")


def first_steps(df) -> list[str]:
    """For each scan of a plan, the aggregation or shuffle that its rows reach first."""
    plan, last, found = df._jdf.queryExecution().executedPlan().toString(), None, []
    for line in plan.splitlines():
        step = re.search(r"(\w*Aggregate|Exchange|FileScan)\b", line)
        if step and step[1] == "FileScan":
            found.append(last)
        elif step:
            last = step[1]
    return found


def test_listings_are_counted_down_by_hashing(listing):
    assert first_steps(lst.listings(listing[1])) == ["HashAggregate"]


def test_windows_of_runs_are_counted_down_by_hashing(listing):
    assert first_steps(run_windows(listing[1])) == ["HashAggregate"]


def test_entries_are_shuffled_before_they_are_aggregated(listing):
    assert first_steps(lst.phase_presence(listing[1])) == ["Exchange"]


def test_unreported_outputs_sort_nothing_before_the_shuffle(spark, listing):
    assert "SortAggregate" not in first_steps(unreported_outputs(spark, listing[0]))
