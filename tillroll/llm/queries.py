"""Queries that run the operators on the tables in a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_network import ByteNetwork
from tillroll.llm.documents import in_fold
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.lm_scoring import fit_language_model, score_documents
from tillroll.llm.mixing import Mixture, cyclic_weights, sample_copy_counts
from tillroll.llm.packing import pack_pieces
from tillroll.llm.permutation_index import Search, build_index, find_nearest_neighbours
from tillroll.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    quality_score,
)
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.secret_scan import PATTERNS, find_secrets
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.tokenizing import tokenize_and_chunk
from tillroll.operators.balance import repartition_for_parallelism
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIXTURE = Mixture(cyclic_weights((5, 2, 1)), scale=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 16-digit hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on the corpus, excluding the ``held_out`` 10%."""
    docs_df = _read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = fit_language_model(docs_df.filter(~held_out))
    train_tokens = F.lit(model.total_tokens).cast("long").alias("train_tokens")
    score_cols = ("base_score", "score", "bits_per_byte")
    return score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_cols,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. The ``held_out`` third is excluded from training."""
    docs_df = _read_documents(spark, data_dir)
    score = quality_score(fit_on_quality_labels(docs_df, data_dir))
    scored_df = docs_df.select(
        "doc_id", in_fold(3, 1).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the removed line numbers."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, with its character count."""
    pages_df = repartition_for_parallelism(
        read_table(spark, data_dir, "pages", as_stored=True), "page_id"
    )
    return extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mixture, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts_df = sample_copy_counts(_read_documents(spark, data_dir), MIXTURE)
    return copy_counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a SHA-256 of the spans that match a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings", as_stored=True)
    return find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % 100 == 0),
        Search(count=10),
    )


def fit_on_quality_labels(docs_df: DataFrame, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the ``labels`` table in ``data_dir``, holding out one third for testing."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels", as_stored=True)
    return fit_quality_classifier(
        docs_df,
        labels_df.filter(~in_fold(3, 1)).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def packing_layout(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's ids with a CRC-32. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_pieces(
        _tokenize_into_pieces(docs_df, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def packed_tokens(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, keeping each piece's ``ids`` with the layout as input for ``assemble_sequences``."""
    return pack_pieces(_tokenize_into_pieces(docs_df, tokenizer_dir), SEQUENCE_TOKENS)


def _tokenize_into_pieces(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_and_chunk(
        docs_df, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents", as_stored=True), "doc_id"
    )
