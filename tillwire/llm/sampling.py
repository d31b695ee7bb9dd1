"""Sample a bounded set of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm.texts import select_texts_with_id
from tillwire.operators.joins import skew_safe_join
from tillwire.operators.skew import hash_block
from tillwire.sources.scratch import checkpoint

_SAMPLING_RANGE = 2**52


def sample_balanced_by_label(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Return a class-balanced sample of at most ``max_texts`` distinct (``text``, ``label``) rows.

    A rare label contributes all its documents, and its unused quota goes to the other labels. The selection depends
    only on the contents of ``labels`` (``doc_id``, ``label``), not on its partitioning. Rows with a null in either
    column are skipped, and duplicate rows count once toward the limit.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    with_counts = skew_safe_join(
        valid_labels,
        checkpoint(valid_labels.groupBy("label").count()),
        ["label"],
        hash_block("doc_id"),
    )
    # Approximate each document's rank in a random ordering of its label, avoiding a per-label sort.
    rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
        * F.col("count")
    )
    candidates = with_counts.select("doc_id", "label", rank.alias("place")).filter(
        F.col("place") <= 2 * max_texts
    )
    sampled = (
        candidates.distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_texts)
        .drop("place")
    )
    return (
        select_texts_with_id(docs)
        .join(F.broadcast(sampled), "doc_id")
        .select("text", "label")
        .distinct()
    )
