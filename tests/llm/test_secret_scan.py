"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillroll.llm.queries import secret_spans
from tillroll.llm.randomness import ALPHABETS, with_randomness_p_value
from tillroll.llm.secret_scan import (
    find_secrets,
    quantize_p_value,
    benjamini_hochberg_cutoffs,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRETS = [
    "internationalisationsprogramme",
    "AbstractSingletonProxyFactoryBeanTest2",
    "docs/guides/2024/getting-started-with-spark",
    "123e4567-e89b-12d3-a456-426614174000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "MAX_RETRY_COUNT_FOR_HTTP2_REQUESTS",
    "-" * 60,
]


def reference_spans(text):
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_known_pattern_spans_match_reference(spark, tmp_path):
    rng = random.Random(16)
    parts = ["token", "Api_Key", "PASSWD", "ſecret", "=", ": ", "'", " ", "\n", "😀é"]
    parts += ["AKIA", "ABCDEF0", "0123abcd", "9"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 300)))) for i in range(300)]
    rows += [
        rows[1],
        (None, rows[2][1]),
        (400, "0123456789abcdef " * 20_000),
        *make_edge_case_rows(),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = ",".join(reference_spans(text or ""))
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        expected[
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        ] += 1
    actual = secret_spans(spark, str(tmp_path)).collect()
    pattern_spans = [
        ",".join(span for span in row.spans.split(",") if not span.startswith("random"))
        for row in actual
    ]
    assert (
        Counter((*row[:5], spans) for row, spans in zip(actual, pattern_spans))
        == expected
    )


def test_detects_standalone_random_keys_and_ignores_non_secrets(spark, as_if_large):
    rng = random.Random(17)
    alphabets = [alphabet for name, alphabet in ALPHABETS.items() if name != "hex"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 64)))
        for _ in range(400)
    ]
    rows = [
        (i, f"é😀 {token}. {prose(rng, 5)}")
        for i, token in enumerate(keys + NON_SECRETS * 20)
    ]
    spans_by_doc = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_secrets(documents(spark, rows)).collect()
    }
    assert (
        np.mean(
            [
                ("random", 3, 3 + len(key)) in spans_by_doc[doc_id]
                for doc_id, key in enumerate(keys)
            ]
        )
        >= 0.97
    )
    assert [text for doc_id, text in rows[len(keys) :] if spans_by_doc[doc_id]] == []


def test_detects_alphabetic_and_embedded_keys(spark):
    rng = random.Random(28)

    def make_key(alphabet, part_length, separator=""):
        return separator.join(
            "".join(rng.choices(alphabet, k=part_length)) for _ in range(2)
        )

    cases = [
        ("see ", make_key(ascii_letters, rng.randint(10, 15)), "") for _ in range(100)
    ]
    cases += [
        ("https://a.example/v1/", make_key(ALPHABETS["base64url"], 16, "-"), "/raw")
        for _ in range(100)
    ]
    cases += [
        ("backup-", make_key(ALPHABETS["base64"], 16, "/"), "_old") for _ in range(100)
    ]
    last_key = "q7ZpK2mXv9LrT4bNw8HcJ5dY"
    rows = [
        (i, f"{''.join(case)} {NON_SECRETS[0]} {last_key}")
        for i, case in enumerate(cases)
    ]
    spans_by_doc = {
        row.doc_id: row.spans for row in find_secrets(documents(spark, rows)).collect()
    }
    hits = Counter()
    for (doc_id, text), (prefix, key, suffix) in zip(rows, cases):
        *spans, last_span = spans_by_doc[doc_id]
        assert tuple(last_span) == ("random", len(text) - len(last_key), len(text))
        assert len(spans) <= 1 and all(
            span.end <= len(prefix + key + suffix) for span in spans
        )
        hits[prefix] += any(key in text[span.start : span.end] for span in spans)
    assert min(hits.values()) >= 97, hits


def test_random_value_inside_known_pattern_is_reported_once(spark):
    (row,) = find_secrets(
        documents(spark, [(1, "secret: q7ZpK2mXv9LrT4bNw8HcJ5dY")])
    ).collect()
    assert list(map(tuple, row.spans)) == [("assign", 0, 32)]


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(18)
    tokens = [
        ("".join(rng.choices(alphabet, k=60)),)
        for alphabet in ALPHABETS.values()
        for _ in range(300)
    ]
    results = with_randomness_p_value(
        spark.createDataFrame([*tokens, (None,), ("a",), ("é!",)], "token string")
    ).collect()
    p_values = np.array([row.p_value for row in results if row.encoding])
    assert len(p_values) == len(tokens)
    assert (p_values < 0.01).mean() < 0.03 and 0.4 < (p_values < 0.5).mean() < 0.6


def test_cutoffs_match_benjamini_hochberg_reference(spark):
    rng = random.Random(19)
    rows = [
        (band, rng.random() ** power)
        for band, power in (("a", 1), ("b", 3), ("c", 9))
        for _ in range(500)
    ]
    tokens = spark.createDataFrame(rows, "band string, p double").withColumn(
        "step", quantize_p_value(F.col("p"))
    )
    expected = {}
    for rank, (band, step) in enumerate(
        sorted(tokens.select("band", "step").collect())
    ):
        if 10 ** (step / 50) <= 0.05 * (rank % 500 + 1) / 500:
            expected[band] = step
    assert (
        dict(benjamini_hochberg_cutoffs(tokens, 0.05).collect()) == expected
        and expected["b"] < expected["c"]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
