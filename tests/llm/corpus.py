"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "sché", "an", "or")
_CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "count",
        "number",
        "group",
        "rank",
        "size",
        "length",
        "start",
        "offset",
        "score",
        "label",
    ),
    *(
        "fingerprint",
        "head",
        "copies",
        "kept",
        "n_words",
        "kind",
        "host",
        "removed_lines",
        "_salt",
        "_slice",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows], SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and IDs.

    IDs start at 9000.
    """
    rng = random.Random(99)
    duplicate_text = prose(rng, 70)
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\x0b\x0c", "en", None),
        (9003, "One", None, None),
        (
            9004,
            "ÉCOLE İi ΟΔΟΣ a\u00a0b\u2003c \x1c\x85 😀 e\u0301 \u0301 d\x00 <|endoftext|>",
            "fr",
            "web",
        ),
        (9005, "\n".join(prose(rng, 40) for _ in range(1500)), "en", "web"),
        (9006, "x" * 30_000, "en", "web"),
        (9007, duplicate_text, "en", "web"),
        (9007, duplicate_text, "en", "web"),
        (9007, prose(rng, 70), "en", "web"),
        (None, prose(rng, 70), "en", "web"),
        (None, duplicate_text, "en", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate or output columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )
