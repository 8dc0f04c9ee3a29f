"""Stored intermediate tables, bounded samples and stable folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepledger.session import checkpoint_root, new_work_path

# Eight-byte keys that a broadcast may hold: about 40 MB.
BROADCAST_KEYS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the folder, as Spark finds it (a file or a folder of part files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of the id written as text, modulo ``folds``. Null ids fall into fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def thinned(df: DataFrame, rows: int, total: int, seed: int = 0) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of their content; all if there are no more."""
    mark = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(2**31))
    return df.where(mark < int(min(1.0, rows / max(total, 1)) * 2**31))


def bounded_sample(df: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` distinct rows, chosen by a hash of their content, so that the choice does not depend on partitioning.

    Rows are thinned out and repeated ones joined before the limit, so what
    reaches the Spark driver grows neither with the tasks nor with a group of copies.
    """
    few = thinned(df, rows + rows // 10, df.count(), seed).distinct()
    return few.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` documents that ``labels`` marks with 0 or 1.

    Ids are drawn before any text is read, so texts are never shuffled for their labels.
    """
    few = bounded_sample(labels.where(F.col(label).isin(0, 1)).select("doc_id", label), rows)
    return documents.join(F.broadcast(few), "doc_id").select("text", label)


def among(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` stands in ``keys``.

    Up to ``BROADCAST_KEYS`` keys are sent to the rows, so that long texts stay
    where they are; beyond that both sides are shuffled.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, column, "left_semi")


__all__ = ["among", "bounded_sample", "checkpoint_root", "fold", "labelled_texts", "read_documents", "stored", "thinned"]
