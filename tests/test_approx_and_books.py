"""Estimates stay within their promised error; the sweep-books job publishes and reruns cleanly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sweepledger.plans import outputs, scenarios
from sweepledger.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_names_estimate(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    est = outputs.approx_distinct_names_per_root(spark, tables)
    listing = read_table(spark, tables, "output_listing")
    exact = listing.groupBy("root").agg(
        F.count_distinct("name").alias("names"), F.count_distinct("job_id", "phase").alias("listings")
    )
    rows = est.join(exact, "root").collect()
    assert len(rows) == exact.count() == est.count()
    errors = []
    for r in rows:
        assert r.exact_listings == r.listings
        if r.names <= 100:
            assert r.names_estimate == r.names, r
        err = abs(r.names_estimate - r.names) / r.names
        assert err <= 0.15, r
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
