"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` applies ``STAGES`` in order.  Each stage takes what
its predecessor kept, is written as Parquet to the session's shared work
folder, and is read again as the input of the next one.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.llm import boilerplate_lines, contamination, languages, near_duplicates, packing
from sweepledger.llm.queries import TOKENIZER
from sweepledger.llm.tables import read_documents, stored

# Documents whose language is less sure than this are rejected.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is unsure; ``lang`` stays as it came."""
    found = languages.identify_languages(docs, languages.train_language_model(docs))
    sure = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("lang_score") >= LEAST_CERTAINTY)
    return found.where(sure).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines; documents without a word go."""
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where(F.col("text").rlike(r"[^\s]")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, once."""
    classes = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    classes = stored(classes, "kept-documents")
    kept = docs.join(classes.select("doc_id"), "doc_id", "left_semi")
    # Ids are unique as a rule; only then can the texts stay where they are.
    if not classes.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null").dropDuplicates()).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_contamination(docs, read_documents(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", keep_known_languages),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
