from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm import queries, toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults, keyed by severity grade.
INSULTS = {0: "", 1: "zyxwort", 2: "zyxwort quzzy", 5: "zyxwort quzzy vrrtz"}


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate(list(INSULTS) * 50))
    docs_df = documents(
        spark,
        [
            *((n, f"{generate_text(60, n)} {INSULTS[grade]}") for n, grade in grades),
            (500, None),
        ],
    )
    labels_df = documents(
        spark,
        [*grades, grades[1], (500, 0), (501, 1), (3, None), (None, 1)],
        LABELS_SCHEMA,
    )
    return toxicity.train_severity_model(docs_df, labels_df)


def collect_predictions(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity.predict_severity(model).alias("found")
    )
    return [row.found for row in predictions_df.sort("doc_id").collect()]


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((8000, 3))
    weights = np.array([4.0, 0.0, 2.0])
    thresholds = np.array([1.0, 3.0, 5.0])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    fitted = toxicity.fit_ordinal(
        toxicity.SparseFeatures(*dense.nonzero(), dense.ravel()), levels, 3
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.25)


def test_features_are_lowercase_words_and_stems_without_punctuation():
    features, terms = toxicity.extract_text_features(pa.array(["“ÄBCD!” ab/ab", ""]))
    assert sorted(terms.to_pylist()) == ["ab", "äbc*", "äbcd", "äbcd*"] and set(
        features.rows
    ) == {0}


def test_predicted_severity_matches_ordinal_labels(spark, model):
    predictions = collect_predictions(
        spark,
        model,
        [f"{generate_text(60, 999)} {insult.upper()}!" for insult in INSULTS.values()],
    )
    assert [row.grade for row in predictions] == list(INSULTS)
    assert [row.severity for row in predictions] == pytest.approx(
        list(INSULTS), abs=0.3
    )
    assert (np.diff(model.thresholds) > 0).all()


def test_detects_toxicity_at_end_of_long_text(spark, model, at_scale):
    long_text = generate_text(50_000, 1)
    assert [
        row.grade > 0
        for row in collect_predictions(
            spark, model, [long_text, long_text + f" {INSULTS[5]}" * 5]
        )
    ] == [False, True]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id"), (99, INSULTS[5])],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert values(filtered_df, *docs_df.columns) == values(
        docs_df.filter("NOT doc_id <=> 99"), *docs_df.columns
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_trained_on_fewer_than_two_classes(spark, labels):
    docs_df = documents(spark, [(doc_id, "text") for doc_id, _ in labels])
    fallback_model = toxicity.train_severity_model(
        docs_df, documents(spark, labels, LABELS_SCHEMA)
    )
    assert [
        tuple(row) for row in collect_predictions(spark, fallback_model, ["text"])
    ] == [(0.0, 0, 0.0)]


def test_binary_label_model_infers_grades_and_generalizes_to_holdout(spark, corpus):
    large_corpus_dir = str(Path(corpus).with_name("sf0.1"))
    docs_df = queries.read(spark, large_corpus_dir, "documents")
    labels_df = queries.read(spark, large_corpus_dir, "labels")
    trained_model = toxicity.train_severity_model(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    )
    holdout_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    is_flagged = (toxicity.predict_severity(trained_model)["grade"] > 0).cast("int")
    flag_rates = dict(
        holdout_df.select("toxic", is_flagged.alias("flag"))
        .groupBy("toxic")
        .avg("flag")
        .collect()
    )
    assert (
        trained_model.grades.tolist() == [0, 1, 2, 3]
        and flag_rates[1] > 0.9
        and flag_rates[0] < 0.01
    )
