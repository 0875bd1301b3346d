"""Tests for the corpus pipeline. The insult, the email address and all texts are synthetic."""

import random

import pytest

import corpus_pipeline
from ordermill.storage.scratch import materialize
from tests.building import collect_sorted, table
from tests.llm.corpus import make_documents, edge_case_rows, random_text

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
TOXIC = range(0, 100, 5)
COPIES = (101, 102)
QUOTING = 103
PRIVATE = 104


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    original_text = random_text(rng, 3000)
    benchmark_text = random_text(rng, 20)
    texts = [
        f"{random_text(rng, 30)} {'zorbwit' * (doc_id in TOXIC)} {random_text(rng, 9)}"
        for doc_id in range(100)
    ]
    texts += [
        original_text,
        original_text,
        f"{original_text} more",
        f"{random_text(rng, 30)} {benchmark_text}",
    ]
    texts.append(f"{random_text(rng, 30)} ann@mail.example.com")
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][i % 3],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate([*enumerate(texts), *edge_case_rows()])
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(90)]
    tables = {
        "documents": make_documents(spark, rows, EXTRA_COLUMNS_DDL),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(dropped_df)
        ]
    assert dropped_ids_by_stage == {
        "toxicity": list(TOXIC),
        "simhash_near_dedup": [None, *COPIES, 9001, 9002, 9005],
        "benchmark_decontamination": [QUOTING],
        "pii": [],
    }
    ((text, n_chars),) = collect_sorted(
        docs_df.filter(f"doc_id = {PRIVATE}"), "text", "n_chars"
    )
    assert text.endswith(" [EMAIL]") and n_chars == len(text)


def test_pipeline_mixes_only_documents_that_pass_filters(spark, folder):
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert not {row.doc_id for row in mixed_rows} & {*TOXIC, *COPIES, QUOTING}
    assert not any("@" in row.text for row in mixed_rows)
    assert max(row["copy"] for row in mixed_rows) >= 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    docs_df = make_documents(spark, [], EXTRA_COLUMNS_DDL)
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert result_df.isEmpty(), name
