"""Launch, restart and reconciliation jobs against small cases and plain Python."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sweepledger.functions.statistics import exact_median
from sweepledger.operators.scenarios import plan_sweep
from sweepledger.operators.sequences import with_position, with_previous
from sweepledger.plans import launches, outputs
from sweepledger.session import new_work_path


def requests(spark, rows):
    """Requests of ``(label, population, batches, model path, time)``; other settings are alike."""
    full = [(label, "2020", "2029", people, "7", "2", batches, model, at) for label, people, batches, model, at in rows]
    names = "scenario first_year last_year population starting_seed runs_per_batch batches model_path at".split()
    return spark.createDataFrame(full, ", ".join(f"{n} string" for n in names)).withColumn("submitted_at", F.to_timestamp("at")).drop("at")


def run_rows(spark, rows):
    names = "job_id long, scenario string, started string, finished string, status string, last_batch long"
    times = {"started_at": F.to_timestamp("started"), "finished_at": F.to_timestamp("finished")}
    return spark.createDataFrame(rows, names).withColumns(times)


def test_previous_value_and_position_equal_a_sort_of_each_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randrange(40_000), i, rng.choice([None, i])) for i in range(400)]
    frame = spark.createDataFrame(rows, "k string, second long, id long, v long").withColumn("at", F.timestamp_seconds("second"))
    order = F.struct("at", "id")
    got = with_position(with_previous(frame, "k", "at", order, F.col("v"), "previous"), "k", "at", order, "place")
    want, last, place = {}, {}, defaultdict(int)
    for k, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        place[k] += 1
        want[i] = (last.get(k), place[k])
        last[k] = last.get(k) if v is None else v
    assert {r.id: (r.previous, r.place) for r in got.collect()} == want


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 50_001])
def test_exact_median(spark, n):
    rng = random.Random(n)
    values = [float(rng.choice([rng.randrange(50), rng.random() * 50])) for _ in range(n)]
    got = exact_median(spark.createDataFrame([(v,) for v in values] + [(None,)], "v double"), "v")
    assert got == (statistics.median(values) if n else None)


def test_settings_of_each_run(spark):
    asked = requests(spark, [
        ("a", "10", "2", "m", "2025-01-01 10:00:00.5"), ("a", "10.0", "2", "m", "2025-01-03 00:00:00"), ("a", "20", "2", "m", "2025-01-05 00:00:00"),
        ("b", "1", "2", "m", "2025-01-01 00:00:00"), ("b", "2", "2", "m", "2025-01-01 00:00:00"), (None, "1", "2", "m", "2025-01-01 00:00:00"),
        ("c", "many", "2", "m", "2025-01-01 00:00:00"),
    ])
    started = run_rows(spark, [
        (1, "a", "2025-01-01 10:00:00", None, "failed", 1),   # within the second of its request
        (2, "a", "2025-01-01 09:59:59", None, "failed", 1),   # before any request
        (3, "a", "2025-01-06 00:00:00", None, "failed", 1), (4, "b", "2025-01-02 00:00:00", None, "failed", 1),
        (5, "c", "2025-01-02 00:00:00", None, "failed", 1), (6, "unknown", "2025-01-02 00:00:00", None, "failed", 1), (7, "a", None, None, "failed", 1),
    ])
    got = {r.job_id: (r.match, r.population, r.superseded) for r in launches.run_settings(started, asked).collect()}
    assert got == {
        1: ("found", 10, True), 2: ("none", None, None), 3: ("found", 20, False), 4: ("ambiguous", None, None),
        5: ("found", None, False), 6: ("none", None, None),
    }


def test_forecast_at_the_median_pace(spark):
    asked = requests(spark, [("a", "10", "2", "m", "2025-01-01"), ("big", "3600", "5", "m", "2025-01-01"), ("none", "0", "3", "m", "2025-01-01")])
    # Two batches of 2 runs, 10 people and 10 years are 400 person-years: paces of 1, 2 and 30 seconds.
    past = run_rows(spark, [(k, "a", "2025-02-01 00:00:00", end, "finished", 2) for k, end in enumerate(["2025-02-01 00:06:40", "2025-02-01 00:13:20", "2025-02-01 03:20:00"])])
    planned = plan_sweep(asked)[0]
    rows = launches.forecast_run_times(planned, launches.run_settings(past, asked), past, new_work_path(spark, "paces")).collect()
    got = {r.scenario: (round(r.expected_hours, 6), r.over_limit, r.batches_in_limit) for r in rows}
    assert got == {"a": (round(800 / 3600, 6), False, 2), "big": (200.0, True, 1), "none": (0.0, False, 3)}
    never = launches.forecast_run_times(planned, launches.run_settings(past, asked), past.where("false"), new_work_path(spark, "paces"))
    assert {(r.expected_hours, r.over_limit, r.batches_in_limit) for r in never.collect()} == {(None, None, None)}


def test_calls_of_one_turn_use_different_model_directories(spark):
    asked = requests(spark, [("a", "1", "1", "m/", "2025-01-02"), ("b", "1", "1", "m", "2025-01-01"), ("B", "1", "1", "m", "2025-01-02"), ("x", "1", "1", "n", "2025-01-09"), ("no", "1", "0", "n", "2025-01-01")])
    got = {(r.scenario, r.turn, r.model_path) for r in launches.launch_queue(plan_sweep(asked)[0]).collect()}
    assert got == {("b", 1, "m"), ("B", 2, "m"), ("a", 3, "m/"), ("x", 1, "n")}


def listing(spark, rows):
    return spark.createDataFrame(rows, "job_id long, scenario string, phase string, at string, root string, name string").withColumn("listed_at", F.to_timestamp("at"))


def test_manifests_against_the_latest_listings(spark):
    held = listing(spark, [
        (1, "a", "after", "2025-01-01", "r", "old"), (2, "a", "before", "2025-01-02", "r", "old"),
        (2, "a", "after", "2025-01-02", "r", "kept"), (2, "a", "after", "2025-01-02", "r", "new"), (2, "a", "after", "2025-01-02", "r", "x_logs"),
    ])
    store = spark.createDataFrame([("a", "r/old"), ("a", "r/kept"), ("b", "r/kept"), ("b", "q/kept"), ("c", None), ("c", "bare")], "scenario string, path string")
    got = {r.path: (r.state, r.scenarios) for r in outputs.reconcile_manifests(store, held).collect()}
    assert got == {"r/old": ("missing", 1), "r/kept": ("present", 2), "r/new": ("unclaimed", 0), "q/kept": ("unchecked", 1), "bare": ("unchecked", 1)}


def test_conflict_groups_equal_those_of_all_overlapping_pairs(spark, data_root):
    tables = f"{data_root}/sf0.1"
    pairs = outputs.concurrent_pairs(outputs.listing(spark, tables)).where("scenario_a != scenario_b").collect()
    group = {}
    for p in pairs:
        merged = group.get(p.scenario_a, {p.scenario_a}) | group.get(p.scenario_b, {p.scenario_b})
        group |= dict.fromkeys(merged, merged)
    roots = defaultdict(set)
    for p in pairs:
        roots[min(group[p.scenario_a])].add(p.root)
    want = {label: (min(members), len(members), len(roots[min(members)])) for label, members in group.items()}
    got = {r.scenario: (r.group, r.group_size, r.roots) for r in outputs.root_conflict_groups(spark, tables).collect()}
    assert pairs and got == want
