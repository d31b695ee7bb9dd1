"""Language identification using a small convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. Convolution filters of several widths, max pooling and a softmax layer
produce language probabilities for each window, which are then averaged over the text. The network is trained in NumPy
on a bounded sample, and inference runs during the scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.llm.adam import Adam
from tillwire.llm.sampling import sample_balanced_by_label
from tillwire.llm.texts import chunked_udf, unpack, sanitize_text

UNDETERMINED = "und"
FILTER_WIDTHS = (2, 3, 4)
# Number of filter positions per window. Consecutive windows overlap just enough to fit the widest filter.
STRIDE = 64
WINDOW = STRIDE + max(FILTER_WIDTHS) - 1

# Fills positions past the end of a text.
_PADDING_ID = 256
# Sized so that a batch's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 48
_WINDOWS_PER_STEP = 128
_WINDOWS_PER_SAMPLED_TEXT = 4


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN language classifier.

    ``kernels[offset, byte, filter]`` holds all filters, with narrower ones zero-padded to the maximum width.
    """

    languages: tuple[str, ...]
    kernels: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, window and filter.

        With one-hot bytes, the convolution reduces to a sum of kernel row lookups.
        """
        activations = self.kernels[0].take(windows[:STRIDE], axis=0)
        for offset in range(1, len(self.kernels)):
            activations += self.kernels[offset].take(
                windows[offset : offset + STRIDE], axis=0
            )
        return activations

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden layer and language probabilities from each window's max-pooled activations."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _votes(self, texts: pa.Array) -> np.ndarray:
        """Sum window probabilities per text and language, weighted by window length in bytes."""
        data, offsets = unpack(texts)
        counts = -(-np.diff(offsets) // STRIDE)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = offsets[text_idx] + STRIDE * (
            np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
        )
        ends = offsets[text_idx + 1]
        pooled = np.empty((len(text_idx), len(self.filter_bias)), np.float32)
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self.responses(
                _extract_windows(data, starts[batch], ends[batch])
            ).max(axis=0)
        weighted_probs = self.classify(pooled)[1].T * np.minimum(ends - starts, STRIDE)
        return np.stack(
            [
                np.bincount(text_idx, lang_probs, len(texts))
                for lang_probs in weighted_probs
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        lang_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            votes = self._votes(texts.filter(has_letters))
            lang_idx[has_letters], scores[has_letters] = votes.argmax(
                axis=1
            ), votes.max(axis=1) / votes.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of ``WINDOW`` byte ids per start offset, padded from the corresponding end offset."""
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )


def train_language_model(
    docs: DataFrame,
    max_texts: int = 12_000,
    filters_per_width: int = 16,
    steps: int = 1000,
) -> LanguageModel:
    """Train a language classifier on randomly positioned text windows, using ``lang`` as the label.

    Rows with a null id, a null language or no letters are ignored. Training is deterministic for the same input rows.

    Args:
        max_texts: maximum training sample size, split evenly across languages. Four windows (about 300 bytes) per
            text are collected to the driver.
        filters_per_width, steps: increase both, along with ``max_texts``, for more than a dozen languages.
    """
    sample = sample_balanced_by_label(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_texts
    )
    exploded = sample.filter(F.col("text").rlike(r"\p{L}")).select(
        "label",
        F.col("text").cast("binary"),
        F.explode(F.sequence(F.lit(1), F.lit(_WINDOWS_PER_SAMPLED_TEXT))).alias("draw"),
    )
    start = F.pmod(
        F.hash("text", "draw"), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))
    )
    windows = exploded.select(
        "label", F.substring("text", start + 1, WINDOW).alias("window")
    ).toArrow()
    windows = windows.sort_by([("label", "ascending"), ("window", "ascending")])
    labels = windows["label"].combine_chunks().dictionary_encode()
    model, kernel_mask = _init_model(labels.dictionary.to_pylist(), filters_per_width)
    if len(model.languages) > 1:
        _fit(
            model,
            kernel_mask,
            windows["window"].combine_chunks(),
            labels.indices.to_numpy(),
            steps,
        )
    return model


def _init_model(
    languages: Sequence[str], filters_per_width: int
) -> tuple[LanguageModel, np.ndarray]:
    """Return a randomly initialized model and a mask of the trainable kernel entries within each filter's width."""
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    kernel_mask = np.arange(widths.max())[:, None, None] < widths
    kernels = (
        rng.standard_normal((widths.max(), _PADDING_ID + 1, len(widths)), np.float32)
        * kernel_mask
        / 10
    )
    output = rng.standard_normal((len(widths), len(languages)), np.float32) / 5
    biases = np.zeros(len(widths), np.float32), np.zeros(len(languages), np.float32)
    return (
        LanguageModel(tuple(languages), kernels, biases[0], output, biases[1]),
        kernel_mask,
    )


def _fit(
    model: LanguageModel,
    kernel_mask: np.ndarray,
    windows: pa.Array,
    labels: np.ndarray,
    steps: int,
) -> None:
    rng = np.random.default_rng(1)
    data, offsets = unpack(windows)
    optimizer = Adam(
        [model.kernels, model.filter_bias, model.output, model.output_bias]
    )
    for step in range(steps):
        batch = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
        # Truncate about half of the windows so that the network also learns to classify very short texts.
        ends = np.minimum(
            offsets[batch + 1], offsets[batch] + rng.integers(8, 2 * WINDOW, len(batch))
        )
        kernel_grads, *other_grads = compute_gradients(
            model, _extract_windows(data, offsets[batch], ends), labels[batch]
        )
        optimizer.step(
            [kernel_grads * kernel_mask, *other_grads], rate=0.03 * (1 - step / steps)
        )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss for the model's four parameter arrays, in field order."""
    activations = model.responses(windows)
    hidden, logit_grads = model.classify(activations.max(axis=0))
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = (logit_grads @ model.output.T) * (hidden > 0)
    # Max pooling propagates the gradient only to the bytes that produced each filter's maximum activation.
    max_positions = activations.argmax(axis=0)
    filter_idx = np.arange(len(model.filter_bias))
    kernel_grads = np.zeros_like(model.kernels)
    for offset, grad in enumerate(kernel_grads):
        np.add.at(
            grad,
            (np.take_along_axis(windows.T, max_positions + offset, axis=1), filter_idx),
            pooled_grads,
        )
    return [
        kernel_grads,
        pooled_grads.sum(axis=0),
        hidden.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]


def detect_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column with the predicted ``lang`` and its ``score``, the mean probability over the text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first by name.
    """
    return chunked_udf(lambda: model.predict, "lang string, score double")(
        sanitize_text(text)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full rows whose text is in one of ``languages``, which defaults to all of the model's languages.

    Texts that are null, have no letters or score below ``min_score`` are dropped. If the model has no languages, only
    texts that are null or have no letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language(model)
    return docs.filter(
        prediction["lang"].isin(*(languages or model.languages))
        & (prediction["score"] >= min_score)
    )
