"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last returns the ``documents`` schema; extra input columns are dropped
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.line_dedup import apply_line_dedup
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality_classifier import filter_by_quality_score
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is treated as empty.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_quality_score(docs, queries.fit_on_quality_labels(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of lines that occur earlier in the corpus and recompute ``n_chars``.

    No rows are dropped: fully duplicated text becomes empty, null stays null, and duplicate rows get the same result.
    """
    deduped_df = apply_line_dedup(docs.select(*DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Null texts and texts with no words form one cluster, duplicate rows are reduced to one, and null IDs sort last.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled documents appear as duplicate rows.

    Null is treated as a separate source, null text has zero words, and duplicate input rows are counted individually.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), queries.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences. Null text yields only the EOS token.

    Returns one row per chunk, with its token ``ids``, its ``sequence_id`` and its ``offset`` within that sequence.
    """
    return queries.packed_tokens(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to shared Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents", as_stored=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
