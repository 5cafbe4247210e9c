import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, pack, run
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillroll.llm.packing import assemble_sequences
from tillroll.llm.queries import EOS_TOKEN_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from tillroll.llm.tokenizing import ID_TYPE
from tillroll.workspace import materialize

RNG = random.Random(22)
PASSAGE = prose(RNG, 60)
ONE_LINE = prose(RNG, 3000)
CLEAN_DOCS = [(i, prose(RNG, 150), "en", "abc"[i % 3]) for i in range(120)]
# Synthetic text, deliberately corrupted to exercise the quality filter.
LOW_QUALITY_DOCS = [
    (200 + i, prose(RNG, 150).replace(" ", "## "), "en", "a") for i in range(40)
]
DUPLICATE_DOCS = [
    (300, f"{prose(RNG, 50)}\n{PASSAGE}", "en", "a"),
    (301, f"{PASSAGE}\n{prose(RNG, 50)}", "en", "a"),
    (302, ONE_LINE, "en", "a"),
    (303, f"{ONE_LINE} bake", "en", "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + LOW_QUALITY_DOCS]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for _, stage in STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = results

    texts = {row[0]: row[1] for row in CLEAN_DOCS + DUPLICATE_DOCS}
    assert {row.doc_id: row.text for row in filtered} == texts
    assert {row.doc_id: row.text for row in line_deduped} == {
        **texts,
        301: texts[301].split("\n")[1],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row.doc_id != 303
    )
    assert set(mixed) <= set(doc_deduped) and all(
        mixed.count(row) == 2 for row in doc_deduped if row.source == "a"
    )
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert Counter(run(spark, folder).collect()) == Counter(packed)


def test_pack_stage_returns_expected_token_ids(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    actual = {}
    for row in assemble_sequences(
        pack(spark, documents(spark, CLEAN_DOCS), folder), SEQUENCE_TOKENS
    ).collect():
        chunks = np.split(
            np.frombuffer(row.ids, ID_TYPE)[: row.n_tokens], row.offsets[1:]
        )
        actual.update(
            (doc_id, ids.tolist()) for doc_id, ids in zip(row.doc_ids, chunks)
        )
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for doc_id, text, *_ in CLEAN_DOCS
    }


def test_mixing_and_packing_are_deterministic_under_task_retries(spark, folder):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[-2:]:
        retried_df = stage(spark, docs.mapInArrow(fail_once, docs.schema), folder)
        assert Counter(retried_df.collect()) == Counter(
            stage(spark, docs, folder).collect()
        )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    result = stage(
        spark, with_conflicting_columns(documents(spark, make_edge_case_rows())), folder
    )
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    assert 9005 in {row.doc_id for row in result.collect()}
    assert stage(spark, documents(spark, []), folder).collect() == []
