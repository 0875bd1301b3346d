"""Tests for language identification and its components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.arrays import SPARSE_VECTOR, parent_indices
from ordermill.llm.calibration import fit_temperature, softmax
from ordermill.llm.ftrl import Ftrl
from ordermill.llm.language import fit_language_model
from ordermill.llm.ngrams import Ngrams
from tests.building import collect_sorted, table
from tests.llm.corpus import make_documents, edge_case_rows, random_text

# Three synthetic languages, two of which share most of their letters.
SYLLABLES = {
    "aa": "ka to mi ru se na",
    "bb": "ak ot im ur es an",
    "cc": "жи ва ло ду ще ми",
}


def test_ngram_counts_match_normalized_text():
    counts = Ngrams((1, 3)).counts(pa.array(["Été, été!", "", "12 ab"]))
    for row_index, normalized in enumerate([" été été ", " ", " ab "]):
        expected = Counter(
            normalized[i : i + n]
            for n in (1, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(
            counts.values[parent_indices(counts.lengths) == row_index]
        ) == sorted(expected.values())


def test_chunking_long_text_preserves_ngram_counts():
    counts = Ngrams((1, 3)).counts(pa.array(["", "abc" * 1_500_000]))
    assert sorted(counts.values[1:]) == [1, 1, 2, *[1_499_999] * 2, *[1_500_000] * 4]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_l1_penalty_zeroes_rare_feature_weights(spark):
    rows = [
        (
            {"columns": [i % 2, 2 + i], "values": [1.0, 1.0]},
            np.eye(2)[i % 2].tolist(),
            i // 2,
        )
        for i in range(200)
    ]
    train_df = table(
        spark, f"vector {SPARSE_VECTOR}, target array<double>, draw long", rows
    )
    weights = Ftrl(l1=2, shard_size=50).fit(train_df, classes=2, width=202)
    assert weights[0, 0] > 0 > weights[0, 1]
    assert not weights[:, 2:].any()


def test_model_predicts_languages_and_handles_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (1, random_text(rng, 20, SYLLABLES[lang]), lang)
        for lang in list(SYLLABLES) * 60
    ]
    rows += [
        (None, None, "dd"),
        (2, "1234", "ee"),
        (3, "unlabelled", None),
        *[rows[0]] * 100,
    ]
    model = fit_language_model(
        make_documents(spark, rows, ", lang string"), examples_per_language=40
    )
    assert model.languages == list(SYLLABLES)

    # The last text starts in one language, but is mostly in another.
    texts = [random_text(rng, 15, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        f"{random_text(rng, 500, SYLLABLES['aa'])} {random_text(rng, 50_000, SYLLABLES['cc'])}"
    )
    result = collect_sorted(
        model.predict(
            make_documents(spark, [*enumerate(texts), (4, "12 !"), *edge_case_rows()])
        )
    )
    predictions = {doc_id: (lang, score) for doc_id, lang, score in result}
    assert len(result) == 5 + len(edge_case_rows())
    assert [predictions[doc_id][0] for doc_id in range(4)] == ["aa", "bb", "cc", "cc"]
    assert all(0.8 < predictions[doc_id][1] <= 1 for doc_id in range(3))
    assert {predictions[doc_id] for doc_id in (4, 9000, 9001, 9002)} == {("und", 0.0)}


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([(1, "a", "xx")], ("xx", 1.0))]
)
def test_model_handles_empty_or_single_row_training_set(spark, rows, answer):
    model = fit_language_model(make_documents(spark, rows, ", lang string"))
    assert collect_sorted(model.predict(make_documents(spark, [(1, "word")]))) == [
        (1, *answer)
    ]
    assert model.predict(make_documents(spark, [])).isEmpty()


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    result_df = (
        queries.document_languages(spark, small_data)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    accuracy, confidence = result_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.97
    assert confidence == pytest.approx(accuracy, abs=0.04)
