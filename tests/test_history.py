"""The history of output roots against a plain pass over their listings, whatever the deliveries."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sweepledger.operators.history import _with_stretches, compact, contents_at, merge_listings, read_history

COLUMNS = ["job_id", "phase", "listed_at", "root", "name"]


def timelines(rows) -> dict:
    """Each root's listings that count, as ``(time, names)`` in order."""
    names, best = defaultdict(set), {}
    for r in rows:
        own = (r.job_id, r.phase == "after")
        names[r.root, r.listed_at, own].add(r.name)
        best[r.root, r.listed_at] = max(own, best.get((r.root, r.listed_at), own))
    out = defaultdict(list)
    for (root, at), own in sorted(best.items()):
        out[root].append((at, names[root, at, own]))
    return out


def spells(rows) -> set[tuple]:
    out = set()
    for root, listings in timelines(rows).items():
        since: dict[str, datetime] = {}
        for at, names in listings:
            out |= {(root, name, since.pop(name), at) for name in since.keys() - names}
            since |= {name: at for name in names - since.keys()}
        out |= {(root, name, at, None) for name, at in since.items()}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_the_tables(spark, data_root, tmp_path, scale):
    listing = spark.read.parquet(f"{data_root}/{scale}/output_listing.parquet").select(*COLUMNS)
    merge_listings(listing, str(tmp_path), 0)
    rows = read_history(spark, str(tmp_path)).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == spells(listing.collect())


def test_deliveries_in_any_order_end_in_one_history(spark, tmp_path):
    """Listings come late, twice and in pieces of many at once; some share their time."""
    r, start, rows = random.Random(7), datetime(2025, 5, 1), []
    for job in range(60):
        root, at, held = r.choice("aab"), start + timedelta(hours=r.randrange(40)), r.sample("pqrst", r.randrange(1, 5))
        rows += [(job, r.choice(["before", "after"]) if name is held[0] else None, at, root, name) for name in held]
    phase = {row[0]: row[1] for row in rows if row[1]}
    rows = [(job, phase[job], *rest) for job, _, *rest in rows]
    table = spark.createDataFrame(rows, "job_id long, phase string, listed_at timestamp, root string, name string").cache()
    want = spells(table.collect())
    path = str(tmp_path / "history")
    for version, part in enumerate([1, 0, 1, 2, 2]):
        merge_listings(table.where(F.col("job_id") % 3 == part), path, version)
    history = read_history(spark, path)
    assert set(map(tuple, history.collect())) == want and history.count() == len(want)
    listings = timelines(table.collect())
    for hour in (-1, 0, 13, 20, 50):
        at = start + timedelta(hours=hour)
        held = {(root, name) for root, own in listings.items() for name in max(((t, n) for t, n in own if t <= at), default=(at, ()), key=lambda x: x[0])[1]}
        assert set(map(tuple, contents_at(history, F.lit(at)).collect())) == held
    compact(spark, path, str(tmp_path / "compacted"))
    merge_listings(table.where("job_id < 9"), str(tmp_path / "compacted"), 1)
    assert set(map(tuple, read_history(spark, str(tmp_path / "compacted")).collect())) == want


def test_new_listings_part_the_stored_ones_into_stretches(spark):
    start = datetime(2025, 5, 1)
    fresh = [False, False, True, True, False, True, False, False]
    rows = [("a", start + timedelta(minutes=25 * k), new, k + 1) for k, new in enumerate(fresh)]
    found = _with_stretches(spark.createDataFrame(rows, "root string, listed_at timestamp, fresh boolean, place long"))
    got = [(r.opens, r.stretch) for r in found.orderBy("place").collect()]
    assert got == [(1, 1), (0, 1), (0, 1), (0, 1), (1, 2), (0, 2), (1, 3), (0, 3)]
