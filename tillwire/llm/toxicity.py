"""Ordinal toxicity grading using cumulative-link regression on sparse word features.

A single weight vector gives each text a score ``s``, and ``P(grade > k) = sigmoid(s - threshold[k])`` for ordered
thresholds (McCullagh, "Regression Models for Ordinal Data", 1980). Features are lowercase words and their stems, so
the model generalizes to word forms missing from the training sample. Spark counts and selects the features, training
runs in NumPy on a bounded sample, and scoring happens during the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.llm.adam import Adam
from tillwire.llm.sampling import sample_balanced_by_label
from tillwire.llm.texts import (
    iter_chunks,
    chunked_udf,
    prepare_text_tasks,
    sanitize_text,
)
from tillwire.sources.scratch import ScratchDir

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Feature selection: a term's minimum document frequency in toxic texts, and its minimum toxic-to-clean rate ratio.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 3.0

_TRAINING_STEPS = 500
# L1 regularization strength, relative to the summed log-likelihood. Keeps uninformative terms at zero weight.
_REG_PARAM = 0.7
# Reference length for normalization: a term that occurs once in a text of this many words has feature value 1.
_UNIT_WORDS = 256


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems (suffixed with ``*``) from whitespace-delimited tokens, each with its token index."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pN\pM]+")
    words = parts.flatten()
    token_ids = parts.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "", "*"))
    return np.concatenate(
        [token_ids[lengths >= length] for length in (1, *STEM_LENGTHS)]
    ), pa.concat_arrays(terms)


def extract_text_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseFeatures, pa.Array]:
    """Return sparse features for full texts and their vocabulary, which defaults to all observed terms.

    Feature values increase with term frequency and decay slowly with text length, so that in a long text incidental
    matches do not accumulate and real abuse is not diluted.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = split.flatten().dictionary_encode()
    token_ids, terms = _extract_terms(tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_ids = token_ids[columns >= 0]
    columns = columns[columns >= 0]
    offsets = np.append(
        0, np.cumsum(np.bincount(token_ids, minlength=len(tokens.dictionary)))
    )
    by_token = pa.LargeListArray.from_arrays(
        offsets, columns[np.argsort(token_ids)]
    ).take(tokens.indices)
    rows = split.value_parent_indices().to_numpy()[
        by_token.value_parent_indices().to_numpy()
    ]
    coords, counts = np.unique(
        rows << 32 | by_token.flatten().to_numpy(), return_counts=True
    )
    n_words = np.maximum(
        split.value_lengths().to_numpy()[coords >> 32], _UNIT_WORDS / 16
    )
    return (
        SparseFeatures(
            coords >> 32,
            coords & 0xFFFFFFFF,
            np.sqrt(counts * np.sqrt(_UNIT_WORDS / n_words)),
        ),
        vocabulary,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model. ``grades`` ascend from clean, and ``thresholds[k]`` separates ``grades[k]`` from the next."""

    terms: tuple[str, ...]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        features, _ = extract_text_features(texts, pa.array(self.terms, pa.string()))
        exceedance_probs = _sigmoid(
            _compute_scores(features, self.weights, len(texts))[:, None]
            - self.thresholds
        )
        severity = self.grades[0] + exceedance_probs @ np.diff(self.grades)
        median = self.grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32)
        columns = [severity, median, exceedance_probs.max(axis=1, initial=0)]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "toxic_probability"]
        )


def _compute_scores(
    features: SparseFeatures, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        features.rows, features.values * weights[features.columns], n_texts
    )


def fit_ordinal(
    features: SparseFeatures, levels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by penalized maximum likelihood. ``levels`` must be contiguous from 0.

    Weights are constrained to be non-negative so that polite words cannot offset an insult.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    weights = np.zeros(n_terms)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    optimizer = Adam([weights, thresholds])
    for step in range(_TRAINING_STEPS):
        scores = _compute_scores(features, weights, len(levels))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = _sigmoid(edges[levels] - scores)
        upper = _sigmoid(edges[levels + 1] - scores)
        # The loss is -log(upper - lower). This form of the gradients avoids dividing by that difference.
        gap_term = 1 / np.expm1(np.diff(edges))[levels]
        edge_grad = np.bincount(levels, lower + gap_term, len(edges))
        edge_grad += np.bincount(levels + 1, upper - 1 - gap_term, len(edges))
        weight_grad = np.bincount(
            features.columns,
            features.values * (1 - upper - lower)[features.rows],
            n_terms,
        )
        optimizer.step(
            [weight_grad + _REG_PARAM, edge_grad[1:-1]],
            rate=0.3 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
        min_offsets = 0.01 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - min_offsets) + min_offsets
    return weights, thresholds


def _select_top_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most predictive of a label above 0, ranked by the log-likelihood ratio of their presence."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, terms = extract_text_features(chunk["text"])
            is_toxic = chunk["label"].to_numpy()[features.rows] > 0
            counts = (
                np.bincount(features.columns[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])

    total_toxic, total_clean = sample.selectExpr(
        "count_if(label > 0) + 1", "count_if(label <= 0) + 1"
    ).first()
    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), (F.sum("clean") + 0.5).alias("clean")
    )
    toxic_rate = F.col("toxic") / total_toxic
    clean_rate = F.col("clean") / total_clean
    pooled_rate = (F.col("toxic") + F.col("clean")) / (total_toxic + total_clean)
    llr = F.col("toxic") * F.log(toxic_rate / pooled_rate) + F.col("clean") * F.log(
        clean_rate / pooled_rate
    )
    candidates = counts.filter(
        (F.col("toxic") >= MIN_TOXIC_TEXTS) & (toxic_rate >= MIN_LIFT * clean_rate)
    )
    return (
        candidates.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _collect_features(
    sample: DataFrame, terms: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the sample's features and labels to the driver, in an order independent of partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            (rows, columns, values), _ = extract_text_features(chunk["text"], terms)
            offsets = pa.array(
                np.searchsorted(rows, np.arange(len(chunk) + 1)), pa.int32()
            )
            lists = (
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (columns, values)
            )
            yield pa.record_batch(
                [chunk["order"], chunk["label"], *lists],
                ["order", "label", "columns", "values"],
            )

    schema = "order bigint, label int, columns array<bigint>, values array<double>"
    featurized = sample.withColumn("order", F.xxhash64("text", "label")).mapInArrow(
        featurize, schema
    )
    table = featurized.toArrow().sort_by("order")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return (
        SparseFeatures(*(array.to_numpy() for array in coo_arrays)),
        table["label"].to_numpy(),
    )


def _assign_grades(
    features: SparseFeatures, is_toxic: np.ndarray, n_terms: int, n_toxic_grades: int
) -> np.ndarray:
    """Bin toxic texts into equal-frequency grades by their score from a binary toxic-versus-clean model."""
    scores = _compute_scores(
        features, fit_ordinal(features, is_toxic.astype(int), n_terms)[0], len(is_toxic)
    )
    quantiles = np.quantile(
        scores[is_toxic], np.arange(1, n_toxic_grades) / n_toxic_grades
    )
    return np.where(is_toxic, 1 + np.searchsorted(quantiles, scores), 0)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    n_toxic_grades: int = 3,
    max_texts: int = 20_000,
    max_terms: int = 4096,
) -> SeverityModel:
    """Train a severity model on the integer column ``label_col`` of ``labels``, where 0 is clean.

    Label rows with nulls or no matching document are ignored, and duplicate examples count once. Unless the sample has
    both clean and toxic examples, the model predicts every text as clean.

    Args:
        n_toxic_grades: for binary labels, the number of grades to bin toxic texts into by toxicity score. Labels that
            are already graded are used as is.
        max_texts: maximum size of the training sample, balanced across labels.
        max_terms: maximum number of features. Only feature values are collected for training, never the texts.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label >= 0")
    prepare_text_tasks()
    with ScratchDir(docs.sparkSession) as scratch:
        sample = scratch.keep(sample_balanced_by_label(docs, valid_labels, max_texts))
        terms = _select_top_terms(sample, max_terms)
        features, grades = _collect_features(sample, terms)
    if grades.all() or not grades.any():
        return SeverityModel((), np.zeros(0), np.zeros(0), np.zeros(1))
    if grades.max() == 1:
        grades = _assign_grades(features, grades > 0, len(terms), n_toxic_grades)
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(features, levels, len(terms))
    nonzero = weights > 0
    return SeverityModel(
        tuple(terms.filter(nonzero).to_pylist()),
        weights[nonzero],
        thresholds,
        unique_grades.astype(float),
    )


def predict_severity(model: SeverityModel, text: Column | str = "text") -> Column:
    """Return a struct of ``severity`` (expected grade), ``grade`` (median grade) and ``toxic_probability``.

    ``toxic_probability`` is the probability of any grade above the lowest. Texts that are null, empty or entirely out
    of vocabulary get the model's minimum severity.
    """
    return chunked_udf(
        lambda: model.predict, "severity double, grade int, toxic_probability double"
    )(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``toxic_probability`` is below ``threshold``, preserving all columns."""
    return docs.filter(predict_severity(model)["toxic_probability"] < threshold)
