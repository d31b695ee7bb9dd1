"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages but the last only filter rows and preserve any extra columns. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwire.llm import exact_dedup, language_id, simhash, toxicity
from tillwire.llm.queries import packed_pieces, read
from tillwire.sources.scratch import ScratchDir, checkpoint, temporary_checkpoints


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. No-op if none are labelled toxic."""
    model = toxicity.train_severity_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the language labels in ``docs``."""
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace. Prefer the longest, then the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, most_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences, one row per piece. Documents with a null id are skipped."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared directory.

    Only the final checkpoint is retained, because each intermediate one is nearly as large as the corpus.
    """
    docs = read(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDir(spark) as scratch:
        for stage in filter_stages:
            with temporary_checkpoints(spark):
                docs = scratch.keep(stage(spark, docs, sf_dir))
        return checkpoint(final_stage(spark, docs, sf_dir))
