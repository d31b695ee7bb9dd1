"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within a smaller one. Each
distinct fingerprint therefore probes a small Hamming ball around each segment, and candidates are verified on all 64
bits (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The search is exact, and texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.text import ascii_lower
from tillwire.llm.bloom import apply_dedup_decisions
from tillwire.llm.texts import WHITESPACE, distribute_texts
from tillwire.operators.components import connected_components
from tillwire.operators.joins import salted_join
from tillwire.sources.scratch import checkpoint

FINGERPRINT_BITS = 64
# A bucket (segment value) with more fingerprints than this is skewed and is split on the remaining bits.
MOST_PER_BUCKET = 128

_HALF_BITS = FINGERPRINT_BITS // 2


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash ``fingerprint`` and row count (``n_rows``) for each ``doc_id``.

    A bit is set if it is set in the XXH64 (seed 42) of more than half of the shingles. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is one shingle; null or blank text yields 0.
    """
    tokens = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(f"[^{WHITESPACE}]+"), 0
    )
    words = distribute_texts(docs).select("doc_id", tokens.alias("words"))
    starts = F.when(
        F.size("words") > 0,
        F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0))),
    )

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                *(F.get("words", start + offset) for offset in range(shingle_words)),
            )
        )

    shingles = words.select(
        "doc_id",
        F.posexplode_outer(F.transform(starts, hash_shingle)).alias("place", "hash"),
    )
    # Each sum packs two counters: bit n in the lower half and bit n + 32 in the upper half.
    sums = (
        F.expr(f"sum(shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}) AS ones_{bit}")
        for bit in range(_HALF_BITS)
    )
    totals = F.count("hash").alias("shingles"), F.expr(
        "count_if(coalesce(place, 0) = 0) AS n_rows"
    )
    bit_counts = [
        f"(shiftright(ones_{bit % _HALF_BITS}, {bit - bit % _HALF_BITS}) & {2**_HALF_BITS - 1})"
        for bit in range(FINGERPRINT_BITS)
    ]
    majority = " | ".join(
        f"if(2 * {count} > shingles, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    return (
        shingles.groupBy("doc_id")
        .agg(*totals, *sums)
        .selectExpr("doc_id", f"{majority} AS fingerprint", "n_rows")
    )


def _mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _build_hamming_masks(bits: list[int], radius: int) -> Column:
    """Build an array of all XOR masks that flip up to ``radius`` of the given bits."""
    masks = (
        _mask(flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _find_pairs_by_segment(
    nodes: DataFrame, bits: list[int], radius: int, most_bits: int
) -> DataFrame:
    """Find all pairs within Hamming distance ``most_bits`` that differ in at most ``radius`` of the segment's ``bits``.

    Other pairs within ``most_bits`` may also be returned.
    """
    fingerprint = F.col("fingerprint")
    flip = F.col("flip")
    index = nodes.withColumn("bucket", fingerprint.bitwiseAND(_mask(bits)))
    # Probe each pair of distinct buckets in one direction only, from higher to lower.
    neighbour = F.col("bucket").bitwiseXOR(flip)
    probes = index.withColumn(
        "flip", F.explode(_build_hamming_masks(bits, radius))
    ).filter(neighbour <= F.col("bucket"))
    probes = probes.withColumn("bucket", neighbour)

    skewed_buckets = checkpoint(
        index.groupBy("bucket").count().filter(F.col("count") > MOST_PER_BUCKET)
    )
    if not skewed_buckets.isEmpty():
        # Meet in the middle: expand both sides over the remaining bits and join on all 64, which keeps buckets small.
        other_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in bits]
        index_radius = most_bits // 2
        probe_radius = F.greatest(
            most_bits - index_radius - F.bit_count(flip), F.lit(0)
        )
        probe_masks = F.filter(
            _build_hamming_masks(other_bits, most_bits - index_radius),
            lambda mask: F.bit_count(mask) <= probe_radius,
        )
        index = _split_skewed_buckets(
            index,
            skewed_buckets,
            _mask(other_bits),
            _build_hamming_masks(other_bits, index_radius),
        )
        probes = _split_skewed_buckets(
            probes, skewed_buckets, _mask(other_bits), probe_masks
        )

    candidates = probes.join(
        index.selectExpr("bucket", "node AS other", "fingerprint AS other_fingerprint"),
        "bucket",
    )
    is_similar = (
        F.bit_count(fingerprint.bitwiseXOR(F.col("other_fingerprint"))) <= most_bits
    )
    return candidates.filter(
        is_similar & ((flip != 0) | (F.col("node") < F.col("other")))
    ).select("node", "other")


def _split_skewed_buckets(
    df: DataFrame, skewed_buckets: DataFrame, other_bits_mask: int, steps: Column
) -> DataFrame:
    """Replicate rows in skewed buckets per XOR mask in ``steps``, adding the XORed remaining bits to the bucket key."""
    flagged = salted_join(df, skewed_buckets, ["bucket"], "node", "left")
    exploded = flagged.withColumn(
        "step", F.explode_outer(F.when(F.isnotnull("count"), steps))
    )
    sub_bucket = F.coalesce(
        F.col("fingerprint").bitwiseXOR(F.col("step")).bitwiseAND(other_bits_mask),
        F.lit(0),
    )
    return exploded.withColumn("bucket", F.col("bucket").bitwiseOR(sub_bucket)).drop(
        "count", "step"
    )


def find_similar_fingerprints(
    nodes: DataFrame, most_bits: int = 2, n_segments: int | None = None
) -> DataFrame:
    """Return an edge (``node``, ``other``) for each pair of nodes within Hamming distance ``most_bits``.

    An edge may appear more than once, in either direction.

    Args:
        nodes: ``node`` and ``fingerprint`` rows. Must have distinct fingerprints and be cheap to rescan.
        n_segments: defaults to the fewest segments that keep each Hamming ball's radius at most 1.
    """
    n_segments = n_segments or most_bits // 2 + 1
    radius, remainder = divmod(most_bits, n_segments)
    nodes = nodes.select("node", "fingerprint")
    edges = []
    # Pigeonhole principle: if the first remainder + 1 segments all exceed the radius, another must be below it.
    for segment in range(n_segments if radius else remainder + 1):
        bits = list(
            range(
                segment * FINGERPRINT_BITS // n_segments,
                (segment + 1) * FINGERPRINT_BITS // n_segments,
            )
        )
        edges.append(
            _find_pairs_by_segment(
                nodes, bits, radius - (segment > remainder), most_bits
            )
        )
    return reduce(DataFrame.union, edges)


def _assign_components(
    docs: DataFrame, shingle_words: int, most_bits: int
) -> DataFrame:
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_docs")
        )
    )
    components = connected_components(
        find_similar_fingerprints(nodes, most_bits), "node", "other"
    )
    duplicates = nodes.join(components, "node", "left").filter(
        "n_docs > 1 OR component < node"
    )
    labels = duplicates.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    labelled = salted_join(fingerprints, labels, ["fingerprint"], "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are connected if their fingerprints are within Hamming distance ``most_bits``. Null and blank texts have
    fingerprint 0 and are matched like any other. Rows sharing an id form one document; rows with a null id are dropped.
    """
    return _assign_components(docs, shingle_words, most_bits).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 2
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one with the longest text is kept. Rows with a null id are always kept.
    """
    decisions = _assign_components(docs, shingle_words, most_bits).withColumn(
        "kept", F.expr("doc_id = component_id")
    )
    return apply_dedup_decisions(
        docs,
        checkpoint(decisions.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")),
    )
