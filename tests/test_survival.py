"""Chances to finish against a plain Kaplan-Meier estimate."""

from __future__ import annotations

import math
import random

import pytest

from sweepledger.operators.survival import survival_curves, with_survival
from sweepledger.plans import scenarios

LIMIT = 48 * 3600


def lasting(cases: list[tuple[float, bool]], fits) -> float:
    """The share that lasts beyond all times for which ``fits`` holds."""
    alive = 1.0
    for time in sorted({t for t, ended in cases if ended and fits(t)}):
        alive *= 1 - sum(t == time and ended for t, ended in cases) / sum(t >= time for t, _ in cases)
    return alive


def test_curves_equal_a_plain_estimate(spark):
    r = random.Random(2)
    cases = [(r.choice("aaab"), r.choice([float(r.randrange(30)), r.lognormvariate(0, 5)]), r.random() < 0.7) for _ in range(500)]
    cases += [("c", 2.0, False), ("c", 3.0, False), ("d", 1.0, True)]
    frame = spark.createDataFrame(cases, "k string, time double, ended boolean")
    asked = [(k, t) for k in "abcde" for t in (None, -1.0, 0.0, 1.0, 2.5, 7.0, 1e9)]
    rows = with_survival(spark.createDataFrame(asked, "k string, time double"), survival_curves(frame, "k", "time", "ended"), "k", "time").collect()
    assert len(rows) == len(asked)
    for k, time, alive in rows:
        own = [(t, ended) for key, t, ended in cases if key == k]
        if time is None or not any(t <= time for t, _ in own):
            assert alive is None
        else:
            assert alive == pytest.approx(lasting(own, lambda t, time=time: t <= time), abs=1e-12)
