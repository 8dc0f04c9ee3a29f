"""Bookkeeping queries over listings of output roots and published manifests.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.functions.time import utc_date
from sweepledger.operators import listings as lst
from sweepledger.operators import manifests as mf
from sweepledger.operators.graph import connected_components
from sweepledger.operators.intervals import overlap_links, overlapping_pairs
from sweepledger.session import new_work_path
from sweepledger.sources.tables import read_table, store_table

# Precision of the distinct-name sketch: 2^14 registers, about 0.8% standard error.
NAME_SKETCH_LG_K = 14
# Width of the time buckets used to find overlapping runs.
RUN_BUCKET_SECONDS = 86400


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "output_listing")


def collect_new_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finished run, the entries that appeared in its root during the run, less log folders."""
    return lst.collect_new_outputs(listing(spark, tables_dir))


def snapshot_entries(listing_df: DataFrame) -> DataFrame:
    """The before listings, one row per ``(job_id, name)``."""
    before = listing_df.where(F.col("phase") == lst.BEFORE)
    return before.dropDuplicates(["job_id", "name"]).select(
        "job_id", "scenario", "root", "name", "entry_type", "size_bytes", "modified_at", "listed_at"
    )


def store_snapshot(listing_df: DataFrame, path: str) -> DataFrame:
    """Persist the before listings as Parquet, before any output changes, and return the stored copy.

    The diff must read this stored copy: a lazy DataFrame would list the
    root again at diff time and see the new outputs as old.  Rewriting the
    same path replaces the snapshot whole.
    """
    return store_table(snapshot_entries(listing_df), path)


def snapshot_output_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each run's earlier listing of its output root and return the stored snapshot."""
    return store_snapshot(listing(spark, tables_dir), new_work_path(spark, "before-snapshot"))


def drop_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(root, name)`` entries that are not log folders by the suffix rule."""
    return lst.drop_log_entries(listing(spark, tables_dir).select("root", "name")).distinct()


def vanished_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with both listings, the names of its before listing gone from its after listing."""
    df = listing(spark, tables_dir)
    flags = lst.phase_presence(df.select("job_id", "phase", "name", "root", "scenario", "modified_at", "size_bytes"))
    gone = flags.where(F.col("in_before") & ~F.col("in_after"))
    return gone.join(lst.jobs_with(df, lst.AFTER), "job_id", "left_semi").select("job_id", "root", "name")


def rewritten_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the entries present in both listings whose modification time changed."""
    flags = lst.phase_presence(listing(spark, tables_dir))
    changed = flags.where(
        F.col("in_before") & F.col("in_after")
        & F.col("modified_before").isNotNull() & F.col("modified_after").isNotNull()
        & (F.col("modified_before") != F.col("modified_after"))
    )
    return changed.select("job_id", "root", "name", "modified_before", "modified_after", "size_before", "size_after")


def diff_root_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For consecutive listings of a root, the names the later one adds."""
    df = listing(spark, tables_dir)
    seq = lst.previous_listing(df).where(F.col("prev_job_id").isNotNull())
    names = df.select("job_id", "phase", "name").distinct()
    current = names.join(seq, ["job_id", "phase"])
    previous = names.select(
        F.col("job_id").alias("prev_job_id"), F.col("phase").alias("prev_phase"), "name"
    )
    added = current.join(previous, ["prev_job_id", "prev_phase", "name"], "left_anti")
    return added.select("root", "job_id", "phase", "listed_at", "previous_listed_at", "name")


def root_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root and UTC day: listings taken, entries in the day's last listing, new names."""
    df = listing(spark, tables_dir)
    per_listing = lst.listings(df).withColumn("day", utc_date(F.col("listed_at")))
    sizes = df.groupBy("job_id", "phase").agg(F.count_distinct("name").alias("entries"))
    daily = per_listing.groupBy("root", "day").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max_by(F.struct("job_id", "phase"), "order").alias("last"),
    )
    last_size = daily.select("root", "day", "listings", F.col("last.job_id").alias("job_id"), F.col("last.phase").alias("phase")) \
        .join(sizes, ["job_id", "phase"], "left")
    first_day = (
        df.select("root", "name", utc_date(F.col("listed_at")).alias("day"))
        .groupBy("root", "name")
        .agg(F.min("day").alias("day"))
        .groupBy("root", "day")
        .agg(F.count(F.lit(1)).alias("new_names"))
    )
    return last_size.join(first_day, ["root", "day"], "left").select(
        "root", "day", F.col("listings").cast("long"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries_at_end"),
        F.coalesce(F.col("new_names"), F.lit(0)).cast("long").alias("new_names"),
    )


def approx_distinct_names_per_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root, the exact listing count and a sketch estimate of distinct names.

    The HyperLogLog sketch (Apache DataSketches, ``lg_k`` = 14) merges
    partial sketches map-side, so a root with a huge share of all rows costs
    no more than its share of the scan.  Below a few hundred names the
    sketch keeps the hashed names themselves and is exact up to 26-bit hash
    collisions.
    """
    df = listing(spark, tables_dir)
    counted = df.groupBy("root").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", NAME_SKETCH_LG_K)).alias("names_estimate")
    )
    exact = df.select("root", "job_id", "phase").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("exact_listings"))
    return exact.join(counted, "root").select(
        "root", F.col("exact_listings").cast("long"), F.col("names_estimate").cast("long")
    )


def top_roots_by_entries(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` roots by distinct names ever held, ties by root text."""
    df = listing(spark, tables_dir)
    names = df.select("root", "name").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("distinct_names"))
    runs = df.select("root", "job_id", "phase").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("listings"))
    ranked = names.join(runs, "root").orderBy(F.col("distinct_names").desc(), F.col("root").asc()).limit(top)
    # The top rows are few, so numbering them in one partition is cheap.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("distinct_names").desc(), F.col("root").asc())
    return ranked.select(
        F.row_number().over(w).cast("long").alias("rank"), "root",
        F.col("distinct_names").cast("long"), F.col("listings").cast("long"),
    )


def duplicate_listing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: rows, distinct names, most copies of one name, and conflicting copies."""
    df = listing(spark, tables_dir)
    rest = F.struct("scenario", "listed_at", "root", "entry_type", "size_bytes", "modified_at")
    per_name = df.groupBy("job_id", "phase", "name").agg(
        F.count(F.lit(1)).alias("copies"),
        (~F.min(rest).eqNullSafe(F.max(rest))).alias("conflict"),
    )
    return per_name.groupBy("job_id", "phase").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_names"),
        F.max("copies").cast("long").alias("deliveries"),
        F.max("conflict").alias("conflicting"),
    )


def run_windows(listing_df: DataFrame) -> DataFrame:
    """Per run with both listings: root, label and the window between them."""
    per = lst.listings(listing_df)
    return per.groupBy("job_id", "root").agg(
        F.first("scenario").alias("scenario"),
        F.max(F.when(F.col("phase") == lst.BEFORE, F.col("listed_at"))).alias("start"),
        F.max(F.when(F.col("phase") == lst.AFTER, F.col("listed_at"))).alias("end"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull())


def concurrent_pairs(listing_df: DataFrame) -> DataFrame:
    pairs = overlapping_pairs(run_windows(listing_df), "root", "job_id", "start", "end", RUN_BUCKET_SECONDS)
    return pairs.select(
        "root", F.col("a_job_id").alias("job_a"), F.col("b_job_id").alias("job_b"),
        F.col("a_scenario").alias("scenario_a"), F.col("b_scenario").alias("scenario_b"),
        "overlap_start", "overlap_end",
    )


def concurrent_runs_on_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs whose windows on the same root overlap, ends included."""
    return concurrent_pairs(listing(spark, tables_dir)).select("root", "job_a", "job_b", "overlap_start", "overlap_end")


def root_conflict_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels linked, through any chain, by overlapping runs of different labels."""
    found = overlap_links(run_windows(listing(spark, tables_dir)), "root", "scenario", "start", "end", RUN_BUCKET_SECONDS)
    links = store_table(found, new_work_path(spark, "conflict-links"))
    comp = connected_components(spark, links.select("src", "dst"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    roots = (
        links.join(comp, links["src"] == comp["node"])
        .select("component", "root").distinct()
        .groupBy("component").agg(F.count(F.lit(1)).alias("roots"))
    )
    return comp.join(sizes, "component").join(roots, "component", "left").select(
        F.col("node").alias("scenario"), F.col("component").alias("group"),
        F.col("group_size").cast("long"), F.coalesce(F.col("roots"), F.lit(0)).cast("long").alias("roots"),
    )


def cross_claimed_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that two or more runs reported as their own new output."""
    new = lst.collect_new_outputs(listing(spark, tables_dir))
    return (
        new.groupBy("root", "name")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.array_sort(F.collect_list("job_id")).alias("jobs"),
            F.size(F.collect_set("scenario")).alias("scenarios"),
        )
        .where(F.col("claims") >= 2)
        .select("root", "name", F.col("claims").cast("long"), "jobs", F.col("scenarios").cast("long"))
    )


def unreported_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that appeared in a root but were never reported as any run's new output."""
    df = listing(spark, tables_dir)
    seen = lst.gathered(df.select("root", "name", "listed_at", "job_id", "phase"), "root", "name")
    first_seen = seen.groupBy("root", "name").agg(F.min(lst.listing_order()).alias("first"))
    root_first = lst.listings(df).groupBy("root").agg(F.min("order").alias("root_first"))
    new = lst.collect_new_outputs(df).select("root", "name")
    later = first_seen.join(root_first, "root").where(F.col("first") != F.col("root_first"))
    kept = lst.drop_log_entries(later).join(new, ["root", "name"], "left_anti")
    return kept.select(
        "root", "name", F.col("first.listed_at").alias("first_seen_at"), F.col("first.job_id").alias("first_seen_job")
    )


def publish_manifests_frame(listing_df: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    latest, lines = mf.latest_run_lines(listing_df, snapshot)
    return mf.manifest_strings(latest, lines)


def publish_to(listing_df: DataFrame, out_dir: str, scenarios: DataFrame | None = None, snapshot: DataFrame | None = None) -> DataFrame:
    """Write the manifests of ``scenarios`` (default: all labels with a finished run) and return them as written."""
    latest, lines = mf.latest_run_lines(listing_df, snapshot)
    if scenarios is not None:
        latest = latest.join(scenarios.select("scenario").distinct(), "scenario", "left_semi")
        lines = lines.join(latest.select("scenario"), "scenario", "left_semi")
    mf.write_manifests(lines, latest, out_dir)
    return mf.with_manifests(listing_df.sparkSession, latest, out_dir)


def publish_scenario_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the manifest of each label's latest finished run and return all manifests as written."""
    return publish_to(listing(spark, tables_dir), new_work_path(spark, "manifests"))


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored manifests compared with the ones the current listings produce."""
    stored = read_table(spark, tables_dir, "published_manifests")
    latest, lines = mf.latest_run_lines(listing(spark, tables_dir))
    old = stored.where(F.col("path").isNotNull()).select("scenario", "path", F.lit(1).alias("o"), F.lit(0).alias("n"))
    new = lines.select("scenario", "path", F.lit(0).alias("o"), F.lit(1).alias("n"))
    per_path = old.unionByName(new).groupBy("scenario", "path").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    counts = per_path.groupBy("scenario").agg(
        F.sum("o").alias("old_lines"),
        F.sum("n").alias("new_lines"),
        F.sum(F.when(F.col("o") == 0, F.col("n")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("n") == 0, F.col("o")).otherwise(0)).alias("removed"),
    )
    has_old = stored.select("scenario").distinct().withColumn("has_old", F.lit(True))
    has_new = latest.select("scenario").withColumn("has_new", F.lit(True))
    every = has_old.join(has_new, "scenario", "full").join(counts, "scenario", "left")
    with_new = F.coalesce(F.col("has_new"), F.lit(False))
    added = F.when(with_new, F.coalesce(F.col("added"), F.lit(0))).otherwise(0)
    removed = F.when(with_new, F.coalesce(F.col("removed"), F.lit(0))).otherwise(0)
    state = (
        F.when(F.col("has_old").isNull(), F.lit("new"))
        .when(~with_new, F.lit("kept"))
        .when((added == 0) & (removed == 0), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return every.select(
        "scenario",
        F.coalesce(F.col("old_lines"), F.lit(0)).cast("long").alias("old_lines"),
        F.when(with_new, F.coalesce(F.col("new_lines"), F.lit(0))).cast("long").alias("new_lines"),
        added.cast("long").alias("added"),
        removed.cast("long").alias("removed"),
        state.alias("state"),
    )


def upsert_manifest_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh manifests into the stored ones, whole scenarios at a time, and return the new store."""
    stored = read_table(spark, tables_dir, "published_manifests")
    latest, lines = mf.latest_run_lines(listing(spark, tables_dir))
    merged = mf.merge_manifest_store(stored, mf.store_rows(latest, lines))
    return store_table(merged, new_work_path(spark, "manifest-store"))


def reconcile_manifests(store: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Every path that a stored manifest names or that a root holds now, with its state.

    ``present``: named and on disk; ``missing``: named and gone from a root
    that has a listing; ``unchecked``: named, its root was never listed;
    ``unclaimed``: on disk and in no manifest, log entries left out.
    """
    named = store.where("path is not null").select("path", "scenario", F.lit(False).alias("on_disk"))
    held = lst.latest_entries(listing_df.select("root", "name", "job_id", "phase", "listed_at", "scenario"))
    disk = held.select(F.concat_ws("/", "root", "name").alias("path"), F.lit(None).cast("string").alias("scenario"), F.lit(True).alias("on_disk"))
    paths = named.unionByName(disk).groupBy("path").agg(F.count_distinct("scenario").alias("scenarios"), F.max("on_disk").alias("on_disk"))
    listed = listing_df.select("root").distinct().withColumn("listed", F.lit(True))
    state = (
        F.when(F.col("on_disk") & (F.col("scenarios") > 0), "present").when(F.col("on_disk"), "unclaimed")
        .when(F.col("listed"), "missing").otherwise("unchecked")
    )
    root = F.when(F.col("path").contains("/"), F.regexp_replace("path", r"/[^/]*\z", ""))
    judged = paths.withColumn("root", root).join(listed, "root", "left").select("path", state.alias("state"), "scenarios")
    return judged.where((F.col("state") != "unclaimed") | ~F.col("path").endswith("logs"))


def check_manifests_against_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the manifest store up to date and compare it with what the output roots hold now."""
    return reconcile_manifests(upsert_manifest_store(spark, tables_dir), listing(spark, tables_dir))
