"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to an entire table.

Queries return digests in place of texts or token ids so that results can be compared across runs. The SQL constants
are DuckDB reference queries that define the expected output of some of them independently of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    quotations,
    simhash,
    top_k,
    toxicity,
    warc,
)
from tillwire.llm.texts import lower_hex
from tillwire.llm.word_cache import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tillwire.operators.sizing import repartition_small_input
from tillwire.sources.scratch import new_shared_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM described
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

EXACT_DEDUP_SQL = r"""
WITH described AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM described
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _repartition_texts(docs: DataFrame) -> DataFrame:
    return repartition_small_input(docs.select("doc_id", "text"), ["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs.filter(~is_held_out))
    predictions = _repartition_texts(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        language_id.detect_language(model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def remaining_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a digest of the remaining text."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as chat markup, in reply order and with quoted text removed."""
    return quotations.build_transcripts(
        quotations.format_conversations(read(spark, data_dir, "conversations"))
    )


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity, from 0 to 3, and a ``toxic`` flag."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train_severity_model(docs, read(spark, data_dir, "labels"))
    predictions = (
        _repartition_texts(docs)
        .select("doc_id", toxicity.predict_severity(model).alias("found"))
        .select("doc_id", "found.*")
    )
    return predictions.withColumn("toxic", F.col("grade") > 0)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    model = byte_bpe.serialize_model(
        byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )
    round_trips = _repartition_texts(read(spark, data_dir, "documents")).select(
        "doc_id", byte_bpe.round_trip(model).alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = new_shared_path(spark, "archive")
    warc.archive_pages(read(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path).withColumn(
        "fields", warc.extract_warc_fields("record")
    )
    return records.select(
        warc.parse_page_id(warc.field("fields", "WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        lower_hex("digest").alias("payload_digest"),
        warc.field("fields", "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.field("fields", "WARC-Refers-To")).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = top_k.quantize(read(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    decisions = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return decisions.withColumn("text_sha256", lower_hex("digest")).drop("digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, most_bits=2
    )
    return grouped.withColumn("fingerprint", F.lpad(lower_hex("fingerprint"), 16, "0"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement, token ``ids`` and checksum."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), capacity=2048, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence placement of each document piece, with a checksum instead of its token ids."""
    return packed_pieces(read(spark, data_dir, "documents")).drop("ids")
