import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.checks import get_physical_plan, session_options
from tillroll.llm.mixing import (
    Mixture,
    cyclic_weights,
    sample_copy_counts,
    mix_sources,
    named_weights,
)

MIXTURE = Mixture(cyclic_weights((5, 2, 1)), scale=1.5, max_epochs=2)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(
        ["web", "Zed", "", "é", "😀", "￮", None], [20, 1, 3, 9, 5, 12, 4], k=900
    )
    random_rows = [
        (i, "w " * int(rng.lognormvariate(5, 1.2)), "en", source)
        for i, source in enumerate(sources)
    ]
    return [*random_rows, (1000, " ", "en", "blank"), *make_edge_case_rows()]


def test_each_source_is_within_one_document_of_target_size(spark, rows):
    copy_counts = sample_copy_counts(
        with_conflicting_columns(documents(spark, rows)), MIXTURE
    ).collect()
    assert Counter((row.doc_id, row.size) for row in copy_counts) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sizes = Counter()
    for row in copy_counts:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in copy_counts if row.source == source]
        expected_copies = target / sizes[source] if sizes[source] else 0
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_output_matches_sampled_copy_counts_regardless_of_partitioning(
    spark, as_if_large, rows
):
    docs = with_conflicting_columns(documents(spark, rows))
    expected = Counter(
        row.doc_id
        for row in sample_copy_counts(docs, MIXTURE).collect()
        for _ in range(row.copies)
    )
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix_sources(docs.repartition(5), MIXTURE)
        assert (
            mixed_df.columns == docs.columns
            and "Exchange" not in get_physical_plan(mixed_df).partition("Join")[0]
        )
        assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_named_weights_exclude_unlisted_sources(spark):
    docs = documents(spark, [(i, "one two", "en", "abc"[i % 3]) for i in range(300)])
    mixed_df = mix_sources(docs, Mixture(named_weights({"a": 3, "b": 1}), scale=0.4))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 90, "b": 30}


def test_empty_input_returns_no_rows(spark):
    assert sample_copy_counts(documents(spark, []), MIXTURE).collect() == []
