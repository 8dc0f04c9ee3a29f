"""Audit how five filters interact, as files of documents arrive.

Every document fails some of the filters:

* A: it has fewer than 100 words
* B: fewer than 80 in 100 of its words are distinct
* C: more than 10 in 100 of its characters are capitals
* D: it holds one of ``#$%&*|``
* E: its text is that of a document with a smaller id

A and D depend on the document alone.  Whether it fails E can change with any
later file, so a stream keeps for every text the smallest id so far and what
that document fails.  When a smaller id arrives, the earlier document is taken
out of its part's counters and put back as one that fails E.  The counters are
thus right after every micro-batch, whatever the order of the files.

The counters have one row for each part and set of failed filters.  What any
order of the filters removes at each step follows from them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepledger.llm.tables import stored

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
GOOD, TOXIC = 1 << 5, 1 << 6
# Stands in for a missing id: such a document comes after all others.
LAST = 2**63 - 1
# Texts that share one state, on average: few enough to be cheap to change, and many enough to be worked on together.
TEXTS_PER_STATE = 1000
# Each micro-batch changes most states, so their number is kept small.
MICRO_BATCHES = 4
ROWS = "text_1 long, text_2 long, id long, part string, fails int, n long"
TEXT = ["text_1", "text_2"]


def document_outcomes(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document a fingerprint of its text, its part, and a bit for each filter of A to D that it fails and each label it has."""
    words = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = words.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    failed = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * capitals > 10 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed)), F.lit(0))
    judged = words.select("id", "part", F.xxhash64("text").alias("text_1"), F.xxhash64(F.lit(1), "text", F.length("text")).alias("text_2"), bits.alias("fails"))
    marked = judged.join(labels, "id", "left")
    return marked.select(*TEXT, "id", "part", (F.col("fails") + F.coalesce("marks", F.lit(0))).cast("int").alias("fails"), F.lit(1).cast("long").alias("n"))


def label_marks(labels: DataFrame) -> DataFrame:
    """``(id, marks)``: the bits of the labels of each document; of repeated ids any label counts."""
    marks = F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))
    return labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(marks.alias("marks"))


def _counted(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, as_index=False, sort=False)["n"].sum()


def _settle(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows with the smallest id of each text, and the others, which fail E for good."""
    first = rows["id"] == rows.groupby(TEXT, sort=False)["id"].transform("min")
    others = rows[~first]
    return rows[first], others.assign(fails=others["fails"] | REPEATED)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the repeats within each batch, so that a text that very many documents share sends few rows. Settled rows have no id."""
    for rows in batches:
        first, others = _settle(rows)
        yield _counted(first, [*TEXT, "id", "part", "fails"])
        if len(others):
            yield _counted(others, [*TEXT, "part", "fails"]).assign(id=None)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters by a micro-batch's rows of the texts that share a state."""
    rows = pd.concat(batches, ignore_index=True).drop(columns="state", errors="ignore")
    settled, rows = rows[rows["id"].isna()], rows[rows["id"].notna()].astype({"id": "int64"})
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else rows[:0]
    first, others = _settle(pd.concat([held, rows], ignore_index=True))
    first = _counted(first, [*TEXT, "id", "part", "fails"])
    # What was counted before is taken back, and what holds now is counted.
    changes = pd.concat([settled, others, first, held.assign(n=-held["n"])])
    changes = _counted(changes, ["part", "fails"])
    table, sink = pa.Table.from_pandas(first, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes[changes["n"] != 0]


def count_outcomes(source: DataFrame, labels: DataFrame, states: int, out_dir: str) -> DataFrame:
    """Run a stream of documents to its end and return the counters: ``(part, fails, n)``.

    ``states`` is the number of keyed states that the texts are dealt to; it
    must stay the same for one ``out_dir``.  A stopped stream goes on where it
    stopped, and a repeated micro-batch replaces its own changes.
    """
    spark = source.sparkSession
    outcomes = document_outcomes(source, stored(label_marks(labels), "label-marks"))
    changes = (
        outcomes.mapInPandas(_combine, ROWS).withColumn("state", F.pmod("text_1", F.lit(states))).groupBy("state")
        .applyInPandasWithState(_update, "part string, fails int, n long", "texts binary", "update", "NoTimeout")
    )

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "fails").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={number}")

    stream = changes.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{out_dir}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    every = spark.read.schema("part string, fails int, n long").parquet(f"{out_dir}/changes")
    return every.groupBy("part", "fails").agg(F.sum("n").alias("n")).where("n > 0")


def filter_interactions(counters: DataFrame) -> DataFrame:
    """What each step of every order of the filters does to each part.

    ``kept`` documents pass this filter and all before it, ``removed`` ones fail
    it first, ``redundant`` ones fail it but were removed before.
    ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost`` are
    the removed ones with that label.  ``shapley`` is what the filter removes in
    all orders together.
    """
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step + 1).alias("step"), F.lit(1 << FILTERS.index(order[step])).alias("own"), F.lit(sum(1 << FILTERS.index(f) for f in order[:step])).alias("before"))
        for order in permutations(FILTERS) for step in range(len(FILTERS))
    ]
    fails, earlier = F.col("fails").bitwiseAND(F.col("own")) > 0, F.col("fails").bitwiseAND(F.col("before")) > 0
    only = F.col("fails").bitwiseAND((1 << len(FILTERS)) - 1) == F.col("own")
    removed = fails & ~earlier
    totals = {
        "kept": ~fails & ~earlier, "removed": removed, "redundant": fails & earlier, "unique_fails": only,
        "good_lost": removed & (F.col("fails").bitwiseAND(GOOD) > 0), "toxic_lost": removed & (F.col("fails").bitwiseAND(TOXIC) > 0),
    }
    counted = counters.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step", "own").agg(
        *[F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in totals.items()]
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, out_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """``filter_interactions`` of all documents in the Parquet files of a folder or pattern ``path``, taken in up to ``micro_batches`` parts.

    Documents have ``doc_id``, ``text`` and ``lang`` (the part); other columns
    are ignored.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Null
    and empty texts are equal, and so are null and empty parts.  A null id
    counts as larger than any other.  Rows that repeat an id and a text are
    not repeats of each other.  Without documents there are no rows.
    """
    documents = spark.read.parquet(path)
    states = documents.count() // TEXTS_PER_STATE + 1
    files = -(-len(documents.inputFiles()) // micro_batches)
    source = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(path)
    return filter_interactions(count_outcomes(source, labels, states, out_dir))
