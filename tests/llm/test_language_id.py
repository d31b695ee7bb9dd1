from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pytest

from tests.helpers import values
from tests.llm.corpus import documents, generate_text
from tillwire.llm import language_id, queries
from tillwire.llm.sampling import sample_balanced_by_label

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages, each with a different alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijklmn", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(30, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(list(ALPHABETS) * 40)
    ]
    return documents(
        spark,
        [
            *rows,
            rows[0],
            (900, None, "zz"),
            (901, "unlabelled", None),
            (None, "x", "yy"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train_language_model(labelled, steps=100)


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", language_id.detect_language(model).alias("found")
    )
    return [tuple(row.found) for row in predictions_df.sort("doc_id").collect()]


def test_predicts_language_of_held_out_documents(spark, corpus):
    rows = (
        queries.document_languages(spark, corpus)
        .join(queries.read(spark, corpus, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1000
        and 200 < len(held_out_correct) < 300
        and np.mean(held_out_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    params = [rng.standard_normal(shape) for shape in ((4, 257, 5), 5, (5, 3), 3)]
    network = language_id.LanguageModel(("a", "b", "c"), *params)
    windows = rng.integers(257, size=(language_id.WINDOW, 6))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(
            network.classify(network.responses(windows).max(axis=0))[1][
                range(6), labels
            ]
        ).mean()

    for param, gradient in zip(
        params, language_id.compute_gradients(network, windows, labels), strict=True
    ):
        base_loss = compute_loss()
        delta = 1e-7 * rng.standard_normal(param.shape)
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_long_text_is_scored_without_truncation(spark, model, at_scale):
    text = f"{generate_text(10_000, 1, ALPHABETS['aa'])} {generate_text(30_000, 2, ALPHABETS['bb'])}"
    [(lang, score), short_prediction] = predict_languages(spark, model, [text, "где"])
    assert lang == "bb" and 0.65 < score < 0.8 and short_prediction[0] == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3 = 15 😀"])
        == [("und", 0.0)] * 4
    )


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(
    labelled, model
):
    retrained = language_id.train_language_model(labelled.repartition(5), steps=100)
    assert model.languages == tuple(ALPHABETS)
    assert all(
        np.array_equal(left, right)
        for left, right in zip(astuple(model), astuple(retrained), strict=True)
    )


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 10, 'rare', 'common') AS label"
    )
    assert dict(
        sample_balanced_by_label(docs, docs, 100).groupBy("label").count().collect()
    ) == {"rare": 10, "common": 90}


def test_duplicate_rows_do_not_count_toward_sample_size(spark):
    docs = spark.range(300).selectExpr(
        "least(id, 199) AS doc_id", "string(doc_id) AS text", "'aa' AS label"
    )
    assert sample_balanced_by_label(docs, docs, 200).count() == 200


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(20, 1, ALPHABETS["aa"]),
                generate_text(20, 1, ALPHABETS["cc"]),
                "123",
                None,
            ]
        ),
    )
    filtered_df = language_id.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        (0,),
        (1,),
    ]
    assert values(
        language_id.filter_by_language(docs, model, languages=["cc"]), "doc_id"
    ) == [(1,)]


def test_model_trained_on_empty_input_detects_no_language(spark):
    empty_model = language_id.train_language_model(documents(spark, [], SCHEMA))
    assert (
        predict_languages(spark, empty_model, ["some text"]) == [("und", 0.0)]
        and predict_languages(spark, empty_model, []) == []
    )
    assert values(
        language_id.filter_by_language(
            documents(spark, [(1, "text"), (2, "1")]), empty_model
        ),
        "doc_id",
    ) == [(1,)]
