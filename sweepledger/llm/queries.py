"""The corpus operators applied to a folder of tables, with the parameters meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.llm import boilerplate_lines, contamination, filter_audit, languages, near_duplicates, packing, pieces, quality_rules, quality_scores, repeated_passages, secrets, toxicity, whitening
from sweepledger.llm.tables import fold, labelled_texts, read_documents
from sweepledger.session import new_work_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All secrets in every document: pattern matches and what the trained field adds."""
    documents = read_documents(spark, tables_dir)
    return secrets.find_secrets(documents, secrets.train_secret_field(documents))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that too many documents of its source share."""
    return boilerplate_lines.drop_boilerplate_lines(read_documents(spark, tables_dir))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, and the digest of what is left."""
    return repeated_passages.remove_repeated_passages(read_documents(spark, tables_dir)).drop("kept_text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of a fifth of the ids are held out."""
    documents, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    known = labelled_texts(documents, labels.where(fold("doc_id", 5) != 0), "toxic", toxicity.TRAINING_TEXTS)
    scores = toxicity.score_toxicity(documents, toxicity.train_toxicity_classifier(known))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of the line-first quality rules for every document."""
    return quality_rules.clean_by_lines(read_documents(spark, tables_dir)).drop("clean_text")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document; clean documents have no row."""
    return contamination.find_contamination(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the ids is held out of training."""
    documents = read_documents(spark, tables_dir)
    model = languages.train_language_model(documents.where(fold("doc_id", 3) != 1))
    found = languages.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_scores_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; labels of a quarter of the ids are held out."""
    documents, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    known = labelled_texts(documents, labels.where(fold("doc_id", 4) != 2), "quality", quality_scores.TRAINING_TEXTS)
    vectors = quality_scores.context_vectors(documents)
    scores = quality_scores.score_quality(documents, vectors, quality_scores.train_quality_network(known, vectors))
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return packing.pack_documents(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids every document has, and digests of the ids and of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode_ids(pieces.encode_texts(read_documents(spark, tables_dir), model_file), model_file)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of the filters."""
    path = f"{tables_dir.rstrip('/')}/documents*.parquet"  # a stream takes a single file only by a pattern
    return filter_audit.audit_filters(spark, path, read_documents(spark, tables_dir, "labels"), new_work_path(spark, "filter-audit"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its first whitened components, with what tells their exactness."""
    return whitening.whiten_embeddings(read_documents(spark, tables_dir, "embeddings"))
