import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.checks import get_physical_plan
from tillroll.llm import quantile_sketch
from tillroll.llm.quality_rules import apply_quality_rules, compute_text_metrics


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(13)
    parts = ["a", "A", "é😀", "#", "<>", " ", " ", " ", "\n", "\r\n", "\t", " "]
    rows = [
        *((i, "".join(rng.choices(parts, k=rng.randint(0, 400)))) for i in range(200)),
        *make_edge_case_rows(),
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([*map(str, range(num_distinct)), *["same"] * num_repeated])

    rows = list(
        enumerate(
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(30, 30),
                make_text(30, 31),
                make_text(1, 200_000),
            ]
        )
    )
    metrics_df = compute_text_metrics(documents(spark, rows))
    assert [row.base_failed for row in sorted(metrics_df.collect())] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert "Python" not in get_physical_plan(metrics_df)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, as_if_large):
    rng = random.Random(14)

    def make_noisy_text():
        return prose(rng, 100).replace(" ", "# ", 40)

    rows = [(i, prose(rng, 100), "en", "news") for i in range(200)]
    rows += [(200 + i, make_noisy_text(), None, None) for i in range(40)]
    rows += [
        (300, make_noisy_text(), "en", "news"),
        (301, make_noisy_text(), "en", "tiny"),
        (302, make_noisy_text(), "xx", "tiny"),
    ]
    rows += [
        (303, make_noisy_text(), None, "tiny"),
        (304, " ".join(map(chr, range(0x400, 0x464))), "en", "news"),
    ]
    results = apply_quality_rules(documents(spark, rows)).collect()
    dropped = {row.doc_id: row.failed_rules for row in results if not row.kept}
    assert dropped == {
        **dict.fromkeys((300, 301, 302), ["symbols_per_word"]),
        304: ["word_length"],
    }


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = random.Random(15)
    values = [0.0] * 100 + [rng.lognormvariate(0, 4) for _ in range(900)]
    df = spark.createDataFrame(
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "part int, x double",
    )
    merged = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"], F.col("x")), [])
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99, "top": 1.0}
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged, [], probabilities
    ).first()
    exact = [
        sorted(values)[math.ceil(probability * 1000) - 1]
        for probability in probabilities.values()
    ]
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
