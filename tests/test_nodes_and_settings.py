"""Slower nodes, risky settings and the catalogue of outputs against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepledger.operators.combinations import above_average, common_combinations
from sweepledger.operators.periods import cut_points, steady_periods
from sweepledger.plans import catalogue, launches, outputs
from sweepledger.session import new_work_path


def best_cut(days: list[list[float]], least: int) -> list[int]:
    """Try every way to cut the days into periods."""
    values = [x for day in days for x in day]
    mean = sum(values) / len(values)
    variance = sum((x - mean) ** 2 for x in values) / len(values)

    def cost(starts):
        total = 2 * math.log(len(values)) * variance * (len(starts) - 1)
        for a, b in zip(starts, [*starts[1:], len(days)], strict=True):
            own = [x for day in days[a:b] for x in day]
            if len(own) < least and len(starts) > 1:
                return math.inf
            total += sum((x - sum(own) / len(own)) ** 2 for x in own)
        return total

    ways = [(0, *c) for n in range(len(days)) for c in combinations(range(1, len(days)), n)]
    return list(min(ways, key=lambda w: (round(cost(w), 9), len(w))))


def test_periods_equal_the_best_of_all_cuts():
    r = random.Random(5)
    found = Counter()
    for _ in range(150):
        level, days = 0.0, []
        for _ in range(r.randint(1, 9)):
            level += r.choice([0, 0, 0, 2, -3])
            days.append([level + r.gauss(0, 0.5) for _ in range(r.randint(1, 6))])
        counts, means = np.array([len(d) for d in days], float), np.array([np.mean(d) for d in days])
        got = cut_points(counts, means, np.array([np.var(d) * len(d) for d in days]), 4)
        assert got == best_cut(days, 4)
        found[len(got)] += 1
    assert len(found) > 2
    assert cut_points(np.array([20.0, 20.0]), np.array([0.1, 0.1]), np.zeros(2)) == [0]


def test_periods_of_each_key(spark):
    rows = [("a", f"2025-01-{d:02}", 1.0 if d < 11 else 3.0) for d in range(1, 21) for _ in range(2)] + [("b", "2025-01-01", 5.0)]
    frame = spark.createDataFrame(rows, "k string, d string, v double").withColumn("d", F.to_date("d"))
    got = {(r.k, str(r.first_day)): (str(r.last_day), r["values"], r.mean, r.previous_mean) for r in steady_periods(frame, "k", "d", "v").collect()}
    assert got == {
        ("a", "2025-01-01"): ("2025-01-10", 20, 1.0, None), ("a", "2025-01-11"): ("2025-01-20", 20, 3.0, 1.0),
        ("b", "2025-01-01"): ("2025-01-01", 1, 5.0, None),
    }


def shared_values(rows: list[tuple], least: int) -> dict[tuple, tuple[int, int]]:
    """Count every selection of values; the last value of a row is its flag."""
    cases, flagged = Counter(), Counter()
    for *values, flag in rows:
        for n in range(1, len(values) + 1):
            for chosen in combinations(range(len(values)), n):
                key = tuple(v if k in chosen else None for k, v in enumerate(values))
                cases[key] += 1
                flagged[key] += flag
    return {key: (n, flagged[key]) for key, n in cases.items() if n >= least}


def test_common_combinations(spark):
    r = random.Random(1)
    rows = [(r.choice([1, 1, 2, 3]), r.randrange(200), r.choice("xxy"), r.random() < 0.3) for _ in range(300)]
    frame = spark.createDataFrame(rows, "a long, b long, c string, bad boolean")
    common = common_combinations(frame, ["a", "b", "c"], "bad", 8, new_work_path(spark, "combinations"))
    want = shared_values(rows, 8)
    assert {(x.a, x.b, x.c): (x.cases, x.flagged) for x in common.collect()} == want
    assert above_average(common, 300, 0, 2).count() == 0
    assert above_average(common, 300, 50, 1).count() == sum(bad * 300 >= n * 50 for n, bad in want.values())


def test_catalogue_names_the_batch_of_each_output(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = {r.job_id: r for r in launches.trace_run_settings(spark, tables).where("match = 'found'").collect()}
    got = catalogue.catalogue_published_results(spark, tables).collect()
    lines = {r.scenario: r.line_count for r in outputs.publish_scenario_manifests(spark, tables).collect() if r.line_count}
    assert Counter(r.scenario for r in got) == lines
    for r in got:
        run, name = known.get(r.job_id), re.search(r"/\d{14}_(0|-?[1-9]\d*)\Z", r.path)
        seeds = [run.starting_seed + b * run.runs_per_batch for b in range(run.batches)] if run and None not in (run.starting_seed, run.runs_per_batch, run.batches) else []
        places = [b + 1 for b, seed in enumerate(seeds) if name and seed == int(name[1])]
        assert (r.batch_seed, r.batch) == (int(name[1]) if places else None, places[0] if len(places) == 1 else None)


def test_batches_of_extreme_seeds(spark):
    top = 2**63 - 1
    cases = [  # seed, starting seed, runs per batch, batches -> used, batch
        (7, 1, 3, 3, True, 3), (10, 1, 3, 3, False, None), (8, 1, 3, 9, False, None), (-2, 1, -3, 2, True, 2), (4, 1, -3, 2, False, None),
        (5, 5, 0, 4, True, None), (5, 5, 0, 1, True, 1), (6, 5, 0, 4, False, None), (5, 5, 1, 0, False, None),
        (top, -top - 1, top, top, False, None), (top - 1, -top - 1, top, top, True, 3), (top - 1, -top, top, 5, False, None), (top, -top, top, 5, True, 3),
        (None, 1, 1, 1, False, None), (1, None, 1, 1, False, None), (1, 1, None, None, False, None),
    ]
    frame = spark.createDataFrame([(k, *c) for k, c in enumerate(cases)], "k long, seed long, starting_seed long, runs_per_batch long, batches long, used boolean, batch long")
    used, batch = catalogue.batch_of_seed(F.col("seed"))
    wrong = frame.select("k", "used", used.alias("u"), "batch", batch.alias("b")).where("not (used <=> u and batch <=> b)").collect()
    assert wrong == []
