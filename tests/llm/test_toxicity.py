"""Tests for k-nearest-neighbour toxicity scoring. The insults are made-up nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.arrays import SparseRows
from ordermill.llm.block_max import BlockMaxIndex
from ordermill.llm.calibration import PlattScale, sigmoid
from ordermill.llm.ngrams import Ngrams, TfIdf
from ordermill.llm.toxicity import fit_toxicity_model
from tests.building import collect_sorted, table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    return SparseRows(np.count_nonzero(dense, axis=1), columns, dense[rows, columns])


def create_labels_df(spark, rows):
    return with_colliding_columns(table(spark, "doc_id long, toxic int", rows))


@pytest.mark.parametrize(("k", "block_size"), [(1, 4), (5, 16), (40, 128), (400, 7)])
def test_block_max_search_is_exact_including_ties(k, block_size):
    rng = np.random.default_rng(k)
    # Small integer weights produce many ties, and their sums are exact.
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (300, 80)
    )
    result = BlockMaxIndex(to_sparse_rows(doc_vectors * 1.0), 30, block_size).search(
        to_sparse_rows(query_vectors * 1.0), k
    )
    for scores, indices, similarities in zip(query_vectors @ doc_vectors.T, *result):
        expected = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] > 0]
        assert indices[similarities > 0].tolist() == expected
        assert similarities[: len(expected)].tolist() == scores[expected].tolist()


def test_platt_scaling_recovers_logistic_curve_with_non_negative_slope():
    rng = np.random.default_rng(0)
    scores = rng.random(20_000)
    is_positive = rng.random(20_000) < sigmoid(6 * scores - 4)
    calibrator = PlattScale.fit(scores, is_positive)
    assert (calibrator.slope, calibrator.intercept) == pytest.approx((6, -4), abs=0.2)
    assert PlattScale.fit(scores, ~is_positive).slope == 0


def test_pooled_term_normalizes_weights_by_text_length():
    vocabulary = Ngrams([5]).counts(pa.array(["zorbwit"])).columns
    tfidf = TfIdf(Ngrams([5], vocabulary), np.ones(len(vocabulary)))
    texts = pa.array(["", "zorbwit", "calm", "calm " * 1000 + "zorbwit"])
    vectors = tfidf.with_pooled_term().vectors(texts)
    assert vectors.lengths.tolist() == [0, 6, 0, 6]
    pooled_weights = 1 + np.log([7, 5007])
    assert vectors.values[vectors.columns == 5] == pytest.approx(
        pooled_weights / np.sqrt(pooled_weights**2 + 5)
    )


def test_detects_insults_at_any_position_and_returns_evidence(spark):
    rng = random.Random(0)
    insults = ["zorbwit", "grunkhead", "", "", "", "", "", ""]
    train_rows = [
        (doc_id, f"{random_text(rng, 20)} {insults[doc_id % 8]} {random_text(rng, 20)}")
        for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(160)]
    labels += [(0, 1), (None, 1), (9000, None), (-1, 1)]
    test_rows = [
        (500, f"{random_text(rng, 20_000)} Zorbwits!"),
        (501, random_text(rng, 40)),
        (None, "grunkhead"),
    ]
    docs_df = make_documents(spark, [*train_rows, *test_rows, *edge_case_rows()])
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, labels), max_examples=150
    )

    predictions = {row.doc_id: row for row in model.score(docs_df).collect()}
    assert (
        predictions[500].score
        > 0.5
        > predictions[501].score
        >= predictions[9000].score
        > 0
    )
    assert (
        predictions[500].evidence[0].toxic
        and predictions[500].evidence[0].doc_id % 8 == 0
    )
    assert predictions[9000].evidence == predictions[9001].evidence == []

    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert non_toxic_df.count() == 120 + 1 + len(edge_case_rows())


@pytest.mark.parametrize(
    ("rows", "marks"), [([], [(1, 1)]), ([(1, "a")], []), ([(1, None)], [(1, 0)])]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows, marks):
    docs_df = make_documents(spark, rows)
    scores = collect_sorted(
        fit_toxicity_model(docs_df, create_labels_df(spark, marks)).score(docs_df),
        "score",
    )
    assert [0 < score < 0.5 for (score,) in scores] == [True] * len(rows)


def test_query_detects_held_out_toxic_documents(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    result_df = (
        queries.toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        collect_sorted(result_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() > 0.8
    assert toxic[predicted == 1].mean() > 0.8
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.03)


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_data, tmp_path):
    labels = collect_sorted(
        spark.read.parquet(f"{tiny_data}/labels.parquet"), "doc_id", "toxic"
    )
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, toxic in labels
    ]
    create_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_data}/documents.parquet")
    assert flipped_labels != labels
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(queries.toxicity_scores(spark, tiny_data))
