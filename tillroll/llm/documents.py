"""Definitions of documents, words and duplicates shared by the operators.

A document table has an integer ``doc_id`` and a ``text`` column. IDs should be unique, but this is not required:
a document is identified by its ID and text together, and documents with a null ID sort last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a struct that identifies a document and sorts by ID. Unlike the ID alone, it is a null-safe join key."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string, modulo ``num_folds``, equals ``fold``. A null ID is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the narrow ``decisions`` table, with one row per ``key``, back to the wide document rows.

    Each row of ``docs`` is nested in the ``row`` struct to avoid column name collisions.
    The texts are shuffled once.
    """
    # Unless the key types match, including nullability, Spark joins on a cast and loses track of the partitioning.
    keyed_docs = docs.select(
        key.cast(decisions.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    return keyed_docs.join(decisions.hint("shuffle_hash"), "key", how)


def deduplicate_by_key(joined: DataFrame) -> DataFrame:
    """Keep one ``join_decisions`` row per key: the one whose columns other than ``text`` sort first as a string."""
    tie_breaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker))
    return joined.withColumn("number", row_number).filter("number = 1").drop("number")
