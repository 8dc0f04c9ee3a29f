"""Listings of real folders feed the diffs as they are."""

from __future__ import annotations

import os

import pytest

from sweepledger.operators import listings
from sweepledger.plans import scenarios
from sweepledger.session import new_work_path
from sweepledger.sources import population


def test_an_older_request_that_arrives_late_changes_nothing_in_the_registry(spark):
    def delivery(population, day):
        return spark.sql(f"select 'base' scenario, '2020' first_year, '2030' last_year, '{population}' population, '1' starting_seed, '1' runs_per_batch, '2' batches, 'm' model_path, timestamp'2025-01-0{day}' submitted_at")

    first = scenarios.merge_into_registry(scenarios.empty_registry(spark), delivery("10", 5), new_work_path(spark, "r"))
    late = scenarios.merge_into_registry(first, delivery("20", 2), new_work_path(spark, "r"))
    again = scenarios.merge_into_registry(late, delivery("20", 2), new_work_path(spark, "r"))
    newer = scenarios.merge_into_registry(again, delivery("30", 7), new_work_path(spark, "r"))
    row = lambda a, b: [(r.population, r.versions, r.change) for r in scenarios.registry_changes(a, b).collect()]
    assert row(scenarios.empty_registry(spark), first) == [("10", 1, "added")]
    assert row(first, late) == [("10", 2, "kept")]
    assert sorted(late.collect()) == sorted(again.collect())
    assert row(again, newer) == [("30", 3, "updated")]


def test_population_files_with_doubled_quotes_and_without_a_byte(spark, tmp_path):
    header = ",".join(population.POPULATION_SCHEMA.names)
    (tmp_path / "population_initial_UK_a.csv").write_text(f'{header}\n1,2,3,40,F,"say ""hi"", x",1,work,1.5,2.5,1.0\n')
    rows, quarantine = population.read_input_files(spark, str(tmp_path))
    assert [r.region for r in rows.collect()] == ['say "hi", x'] and quarantine.isEmpty()
    (tmp_path / "population_initial_UK_b.csv").write_text("")
    with pytest.raises(ValueError, match="no header in .*UK_b.csv"):
        population.read_input_files(spark, str(tmp_path))
