"""Adjusted weights against repeated scaling of one grouping after another. All persons are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sweepledger.operators.reweighting import reweight

PEOPLE = "source_file string, person_id long, region string, age long, sex string, weight double"


def groups(person) -> list[tuple[str, str]]:
    return [("region", person[2]), ("age_group", str(person[3] // 10 * 10)), ("sex", person[4])]


def sums(people, weights) -> dict[tuple[str, str], float]:
    found = defaultdict(float)
    for person, weight in zip(people, weights, strict=True):
        for group in groups(person):
            found[group] += weight
    return found


def test_new_weights_meet_the_totals_by_one_factor_a_group(spark):
    r = random.Random(4)
    people = [("f", k, r.choice(["n", "s", "w"]), r.randrange(40), r.choice("fm"), r.uniform(0.1, 9)) for k in range(300)]
    # Totals that can be met: those of the same persons with other weights.
    asked = sums(people, [r.uniform(1, 3) for _ in people])
    weights = [p[5] for p in people]
    for _ in range(300):
        for grouping in range(3):
            now = sums(people, weights)
            weights = [w * asked[groups(p)[grouping]] / now[groups(p)[grouping]] for p, w in zip(people, weights, strict=True)]
    out = [("f", 900, None, 5, "f", 2.0), ("f", 901, "n", None, "f", 2.0), ("f", 902, "n", -1, "f", 2.0), ("f", 903, "n", 5, "f", 0.0), ("f", 904, "n", 5, "m", None)]
    totals = spark.createDataFrame([("f", *group, total) for group, total in asked.items()], "source_file string, grouping string, member string, total double")
    got = {x.person_id: x.new_weight for x in reweight(spark.createDataFrame(people + out, PEOPLE), totals).collect()}
    assert got == {p[1]: pytest.approx(w, rel=1e-8) for p, w in zip(people, weights, strict=True)} | {p[1]: p[5] for p in out}


def test_totals_that_cannot_be_met_or_are_missing_give_no_weight(spark):
    # All persons of "apart" in the north are women, so the totals of north and women contradict each other.
    people = [(file, k, region, 30, sex, 1.0) for file in ("apart", "missing", "fine") for k, (region, sex) in enumerate([("n", "f"), ("s", "m")])]
    asked = [("apart", "region", "n", 1.5), ("apart", "region", "s", 0.5), ("apart", "sex", "f", 1.0), ("apart", "sex", "m", 1.0), ("apart", "age_group", "30", 2.0)]
    asked += [("fine", "region", "n", 3.0), ("fine", "region", "s", 1.0), ("fine", "sex", "f", 3.0), ("fine", "sex", "m", 1.0), ("fine", "age_group", "30", 4.0)]
    totals = spark.createDataFrame(asked, "source_file string, grouping string, member string, total double")
    got = {(x.source_file, x.region): x.new_weight for x in reweight(spark.createDataFrame(people, PEOPLE), totals).collect()}
    assert got.pop(("fine", "n")) == pytest.approx(3) and got.pop(("fine", "s")) == pytest.approx(1)
    assert set(got.values()) == {None} and len(got) == 4
