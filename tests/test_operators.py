"""Rule-by-rule cases of the operators, on small rows built here."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from sweepledger.operators import scenarios as sc
from sweepledger.operators.graph import connected_components
from sweepledger.operators.intervals import overlapping_pairs
from sweepledger.operators.listings import collect_new_outputs, drop_log_entries
from sweepledger.sources.population import POPULATION_SCHEMA, read_input_files

SETTINGS_DDL = ", ".join(f"{c} string" for c in sc.SETTINGS) + ", submitted_at timestamp"


def _requests(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], SETTINGS_DDL)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("0", 0), ("42", 42), (" 42 ", 42), ("2.9", 2), ("-2.9", -2), ("+.5", 0), ("5.", 5),
        ("2.5e4", 25000), ("1_000", 1000), ("9007199254740993", 9007199254740992),
        (" ", None), ("many", None), ("nan", None), ("inf", None), ("1__0", None), ("1d", None),
        ("1f", None), ("0x10", None), ("0x1p3", None), ("1e30", None), ("9223372036854775808", None),
        ("", None), (None, None), ("_1", None), ("1_", None), ("-9223372036854775807", None), ("-9223372036854774784", -9223372036854774784),
    ],
)
def test_numeric_text(spark, text, expected):
    read = sc.coerce_int(spark.createDataFrame([(text,)], "t string"), ["t"]).first()
    assert read.t == expected
    assert read.invalid_field == ("t" if text and expected is None else None)


def test_sweep_plan_compiles(spark, data_root):
    """Without the fallback to uncompiled code, a plan that is too big for one method fails."""
    requests = spark.read.parquet(f"{data_root}/odd/scenario_requests.parquet")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        usable, rejected = sc.plan_sweep(requests)
        assert sc.plan_rows(usable).count() and rejected.count()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_first_failure_in_field_order(spark):
    rows = [
        ("a", "2023", "", "x", "1", "1", "1", "m"),      # last_year missing before population invalid
        ("b", "2023", "x", "", "1", "1", "1", "m"),      # last_year invalid before population missing
        ("c", "2023", "2030", "5", "1", "1", "1", ""),   # model_path missing
        ("", "bad", "2030", "5", "1", "1", "1", "m"),    # scenario empty comes first
        ("e", "0", " 1 ", "-5", "1", "0", "-1", " "),    # all present and valid; no range checks
    ]
    out = {r["scenario"]: r for r in sc.validate_requests(_requests(spark, rows)).collect()}
    assert (out["a"].missing_field, out["a"].invalid_field) == ("last_year", None)
    assert (out["b"].missing_field, out["b"].invalid_field) == (None, "last_year")
    assert (out["c"].missing_field, out["c"].invalid_field) == ("model_path", None)
    assert (out[""].missing_field, out[""].invalid_field) == ("scenario", None)
    assert (out["e"].missing_field, out["e"].invalid_field, out["e"].last_year, out["e"].batches) == (None, None, 1, -1)


@pytest.mark.parametrize(
    "start, stride, batches, seeds",
    [
        (42, 1, 10, list(range(42, 52))),   # the local parameter set
        (100, 1, 5, list(range(100, 105))), # the cluster parameter set
        (7, 4, 3, [7, 11, 15]),
        (7, 0, 2, [7, 7]),
        (7, -3, 3, [7, 4, 1]),
        (7, 1, 0, []),
        (7, 1, -1, []),
    ],
)
def test_batch_seeds(spark, start, stride, batches, seeds):
    df = spark.createDataFrame(
        [("s", 2023, 2035, 2500, start, stride, batches, "m")],
        "scenario string, first_year long, last_year long, population long, starting_seed long, "
        "runs_per_batch long, batches long, model_path string",
    )
    got = sc.expand_batches(df).orderBy("batch").collect()
    assert [r.batch for r in got] == list(range(1, len(seeds) + 1))
    assert [r.batch_seed for r in got] == seeds


def test_batches_span_several_chunks(spark):
    n = sc.BATCH_CHUNK * 2 + 5
    df = spark.createDataFrame([("s", 1, 2, 3, 10, 2, n, "m")], "scenario string, first_year long, last_year long, "
                               "population long, starting_seed long, runs_per_batch long, batches long, model_path string")
    got = sc.expand_batches(df).agg(F.count("*"), F.min("batch"), F.max("batch"), F.max("batch_seed")).first()
    assert tuple(got) == (n, 1, n, 10 + (n - 1) * 2)


def test_seed_overflow_fails(spark):
    df = spark.createDataFrame([("s", 1, 2, 3, 2**63 - 2, 5, 2, "m")], "scenario string, first_year long, last_year long, "
                               "population long, starting_seed long, runs_per_batch long, batches long, model_path string")
    with pytest.raises(Exception, match="64 bits"):
        sc.expand_batches(df).collect()


def test_plan_rejects_ambiguous_invalid_and_overflow(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        ("amb", "2023", "2030", "5", "1", "1", "2", "m", t2),
        ("amb", "2023", "2030", "6", "1", "1", "2", "m", t2),
        ("late", "2023", "2030", "5", "1", "1", "2", "m", t2),
        ("late", "2023", "2030", "5", "1", "1", "many", "m", t1),  # older and invalid: ignored
        ("bad", "2023", "2030", "5", "1", "1", "1d", "m", t1),
        ("big", "2023", "2030", "5", "9223372036854775000", "1000", "3", "m", t1),
        ("none", "2023", "2030", "5", "1", "1", "0", "m", t1),
        (None, "2023", "2030", "5", "1", "1", "2", "m", t1),
    ]
    usable, rejected = sc.plan_sweep(spark.createDataFrame(rows, SETTINGS_DDL))
    reasons = {r.scenario: r.reason for r in rejected.collect()}
    assert reasons == {"amb": "ambiguous", "bad": "invalid_field:batches", "big": "seed_overflow",
                       None: "missing_field:scenario"}
    assert sorted(r.scenario for r in usable.collect()) == ["late", "none"]
    assert sc.plan_rows(usable).count() == 2


def test_drop_log_entries_suffix_rule(spark):
    names = ["logs", "run_logs", "catalogs", "debug_logs", "LOGS", "logs_old", "logs.txt", "logs ", "r1"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    kept = sorted(r.name for r in drop_log_entries(df).collect())
    assert kept == sorted(["LOGS", "logs_old", "logs.txt", "logs ", "r1"])


def test_new_outputs_one_output_directory(spark):
    """Entries of one output root, before and after a run."""
    before = ["old", "gone"]
    after = ["old", "logs", "catalogs", ".hidden", "LOGS", "_tmp", "logs.txt", "r10", "r2", "Z"]
    rows = [(1, "s", "before", "m/output", n) for n in before] + [(1, "s", "after", "m/output", n) for n in after]
    rows += [(2, "t", "after", "other/output", "r2")]  # without a before listing the root was empty: all is new
    listing = spark.createDataFrame(rows * 2, "job_id long, scenario string, phase string, root string, name string")
    got = collect_new_outputs(listing).orderBy("name").collect()
    assert [r.name for r in got if r.job_id == 1] == sorted([".hidden", "LOGS", "_tmp", "logs.txt", "r10", "r2", "Z"])
    assert [r.name for r in got if r.job_id == 2] == ["r2"]


HEADER = "person_id,household_id,benefit_unit_id,age,sex,region,education,activity,weekly_hours,gross_monthly_earnings,weight"


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))


def test_ingest_reads_matching_files_and_quarantines(spark, tmp_path):
    good = "1,10,100,30,F,\"R07, rural\",2,employed,37.5,2100.5,1.25"
    _write(tmp_path / "a" / "population_initial_UK_2023_wave3.csv",
           [HEADER, good, good, "2,20,200,NA,M,R01,1,student,,0,1.0", "3,30,300,40,F", ""])
    _write(tmp_path / "a" / "population_initial_FR_2023.csv", [HEADER, good])
    _write(tmp_path / "b" / "population_initial_uk_2022.csv", [HEADER, good])
    _write(tmp_path / "b" / "population_initial_UK_2023.csv.bak", [HEADER, good])
    rows, quarantine = read_input_files(spark, str(tmp_path))
    got = rows.collect()
    assert len(got) == 2 and {r.file_tag for r in got} == {"2023_wave3"}
    assert got[0].region == "R07, rural" and got[0].weekly_hours == 37.5
    assert got[0].source_file.endswith("/a/population_initial_UK_2023_wave3.csv")
    bad = sorted((r.line_no, r.reason) for r in quarantine.collect())
    assert bad == [(4, "unparsable:age"), (5, "field_count:5")]


def test_ingest_fails_on_swapped_header_and_on_no_match(spark, tmp_path):
    swapped = HEADER.replace("person_id,household_id", "household_id,person_id")
    _write(tmp_path / "population_initial_UK_x.csv", [swapped, "1,2,3,4,F,R,1,a,1,1,1"])
    with pytest.raises(ValueError, match="differs from the schema"):
        read_input_files(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_input_files(spark, str(tmp_path), pattern="population_initial_DE_*.csv")


def test_connected_components_match_brute_force(spark):
    rng = random.Random(7)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)] + [("n01", "n01"), ("n02", "n03")]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    linked = {n for e in edges if e[0] != e[1] for n in e}
    want = {n: min(m for m in linked if find(m) == find(n)) for n in linked}
    got = connected_components(spark, spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want


def test_overlapping_pairs_match_brute_force(spark):
    import datetime as dt

    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    runs = []
    for job in range(60):
        start = base + dt.timedelta(hours=rng.randint(0, 24 * 20))
        end = start + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 24 * 6]))
        runs.append((f"root{job % 3}", job, start, end))
    runs.append(("root0", 999, base + dt.timedelta(days=3), base + dt.timedelta(days=2)))  # inverted window
    df = spark.createDataFrame(runs, "root string, job_id long, start timestamp, end timestamp")
    got = {(r.a_job_id, r.b_job_id) for r in overlapping_pairs(df, "root", "job_id", "start", "end", 86400).collect()}
    want = {
        (a[1], b[1]) for a, b in itertools.combinations(sorted(runs, key=lambda r: r[1]), 2)
        if a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])
    }
    assert got == want


def test_a_population_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "population_initial_UK_2020.csv").write_text(",".join(POPULATION_SCHEMA.names) + "\n")
    for table in read_input_files(spark, str(tmp_path)):
        assert table._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") <= 1
