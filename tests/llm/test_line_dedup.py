import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm.line_dedup import (
    hash_lines,
    remove_repeated_lines,
    winnow,
    apply_line_dedup,
)


def reference_line_dedup(rows, min_lines, min_chars):
    """Deduplicate lines by brute force, checking every span of lines against all earlier spans."""
    seen, remaining = set(), {}
    for doc_id, text in sorted(rows):
        lines = [line for line in text.split("\n") if split_words(line)]
        removed = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                span = tuple(lines[start:stop])
                if span in seen and (
                    len(span) >= min_lines
                    or sum(len(line) + 1 for line in span) >= min_chars
                ):
                    removed.update(range(start, stop))
                seen.add(span)
        remaining[doc_id] = [line for i, line in enumerate(lines) if i not in removed]
    return remaining


def collect_deduplicated_texts(spark, rows, **thresholds):
    return {
        row.doc_id: row.text
        for row in remove_repeated_lines(documents(spark, rows), **thresholds).collect()
    }


@pytest.mark.parametrize("min_lines, min_chars", [(3, 100), (5, 130), (1, 100)])
def test_matches_brute_force_reference(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [*(prose(rng, n_words) for n_words in (1, 1, 2, 3, 8, 9, 30)), "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    actual = collect_deduplicated_texts(
        spark, rows, min_lines=min_lines, min_chars=min_chars
    )
    non_blank = {
        doc_id: [line for line in text.split("\n") if split_words(line)]
        for doc_id, text in actual.items()
    }
    assert non_blank == reference_line_dedup(rows, min_lines, min_chars)


def test_removes_duplicate_spans_at_default_thresholds(spark):
    below_threshold, at_threshold = "a" * 98, "b" * 99
    rows = [
        (1, "x\n1\ny\n2\nz"),
        (2, "x\ny\nz"),
        (3, "top\n\nx\n\ny\nz\n\nend"),
        (4, "x\ny\nother"),
        (5, f"{below_threshold}\n3\n{at_threshold}"),
        (6, f"{below_threshold}\n4\n{at_threshold}"),
        (7, "\n".join(["again"] * 5000)),
    ]
    assert collect_deduplicated_texts(spark, rows) == {
        **dict(rows),
        3: "top\n\n\nend",
        6: f"{below_threshold}\n4",
        7: "again",
    }


def test_winnowing_keeps_expected_fraction_of_short_lines(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(3000))))])
    assert winnow(
        hash_lines(docs), min_lines=9, min_chars=1000
    ).count() == pytest.approx(3000 * 2 / 10, rel=0.1)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    duplicate_text = next(text for doc_id, text, *_ in rows if doc_id == 9007)
    expected = Counter(
        (doc_id, "" if (doc_id, text) == (None, duplicate_text) else text)
        for doc_id, text, *_ in rows
    )
    report = remove_repeated_lines(docs).collect()
    assert Counter((row.doc_id, row.text) for row in report) == expected
    assert [
        (row.n_lines, row.n_removed, row.removed_lines)
        for row in report
        if row.n_removed
    ] == [(1, 1, [0])]
    deduped_df = apply_line_dedup(docs)
    assert deduped_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_deduplicated_texts(spark, []) == {}
