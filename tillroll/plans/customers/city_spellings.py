"""Fuzzy matching of city name variants that split one city across multiple summary rows."""

import unicodedata
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import label_clusters
from tillroll.operators.custom import apply_scalar_udf
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

MIN_LENGTH_FOR_TYPOS = 6
_DIGEST_BYTES = 12


def fold_name(name: str) -> str:
    """Normalize a name by lowercasing it and removing accents and non-alphanumeric characters."""
    return "".join(
        c
        for c in unicodedata.normalize("NFD", name).lower()
        if c.isalpha() or c.isdecimal()
    )


def wildcard_patterns(name: str) -> list[bytes]:
    """Return a blocking key for each way to substitute or insert a single wildcard in a name.

    Two distinct names share a key if and only if their Levenshtein distance is 1. Keys are built from
    cumulative prefix and suffix hashes, so the running time is linear in the length of the name.
    """

    def update_digest(digest: bytes, character: str) -> bytes:
        return blake2b(digest + character.encode(), digest_size=_DIGEST_BYTES).digest()

    prefix_digests = list(accumulate(name, update_digest, initial=bytes(_DIGEST_BYTES)))
    suffix_digests = list(
        accumulate(reversed(name), update_digest, initial=bytes(_DIGEST_BYTES))
    )[::-1]
    return [
        prefix + suffix
        for offset in (0, 1)
        for prefix, suffix in zip(prefix_digests, suffix_digests[offset:])
    ]


def single_edit_edges(names: DataFrame) -> DataFrame:
    """Return ``name_id`` edges (``a``, ``b``) connecting distinct ``folded`` names at edit distance 1.

    Names sharing a pattern are linked to one representative, which connects them without generating all pairs.
    A pattern matches at most one name per letter of the alphabet, plus one.
    """
    with_patterns = apply_scalar_udf(
        names, "folded", wildcard_patterns, "array<binary>", into="patterns"
    )
    exploded = with_patterns.select(
        "name_id", F.explode_outer("patterns").alias("pattern")
    )
    blocks = (
        exploded.groupBy("pattern")
        .agg(F.collect_list("name_id").alias("names"))
        .filter(F.array_size("names") > 1)
    )
    return blocks.select(F.array_min("names").alias("a"), "names").select(
        "a", F.explode("names").alias("b")
    )


def spelling_clusters(customers: DataFrame) -> DataFrame:
    """Return each city spelling with its cluster's size and most frequent spelling (``canonical_city``).

    Spellings are linked if their normalized names are equal, or are one edit apart and both have at least
    ``MIN_LENGTH_FOR_TYPOS`` characters.
    """
    city_counts = (
        customers.dropna(subset="city")
        .groupBy("city")
        .agg(F.count("*").alias("customer_rows"))
    )
    normalized = apply_scalar_udf(
        city_counts, "city", fold_name, "string", into="folded"
    )
    spellings = materialize(normalized.withColumn("name_id", F.md5("folded")))
    names = (
        spellings.filter(F.length("folded") >= MIN_LENGTH_FOR_TYPOS)
        .select("name_id", "folded")
        .distinct()
    )
    canonical_city = F.min_by("city", F.struct(-F.col("customer_rows"), "city")).alias(
        "canonical_city"
    )
    labels = [canonical_city, F.count("*").alias("spellings")]
    clustered = label_clusters(spellings, "name_id", single_edit_edges(names), labels)
    return clustered.select("city", "customer_rows", "canonical_city", "spellings")


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical name for each city with multiple spellings in the customer table."""
    return spelling_clusters(read_table(spark, data_dir, "customer_records"))
