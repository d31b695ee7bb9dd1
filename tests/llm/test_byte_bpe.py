from __future__ import annotations

import random
from hashlib import sha256
from itertools import batched, chain, product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm import byte_bpe, queries, word_cache


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(
        word_cache.resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def run_round_trip(spark, ranks, texts):
    model = byte_bpe.serialize_model(ranks)
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", byte_bpe.encode(model).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", byte_bpe.decode(model, "ids")).collect()
    return [(bytes(row.ids), bytes(row.decoded)) for row in sorted(rows)]


def test_pieces_are_scored_by_negative_rank(ranks):
    processor = SentencePieceProcessor(model_proto=byte_bpe.serialize_model(ranks))
    assert [processor.get_score(rank) for rank in (0, 300, 50_255)] == [
        0,
        -300,
        -50_255,
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, ranks, expected_ids, at_scale, monkeypatch
):
    monkeypatch.setattr(word_cache, "MOST_WORDS", 50)
    rng = random.Random(0)
    parts = [*" \n\t\r\xa0\x1c\x85　'.,-07aAé語😀", "  ", "'s", "'ll", "the"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(40_000, 1),
        "a" * 5000,
        " " * 3000,
    ]
    texts.append("".join(map(chr, range(0x800))))
    assert run_round_trip(spark, ranks, texts) == [
        (expected_ids(text), (text or "").encode()) for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(
    spark, ranks, expected_ids
):
    chars = map(chr, chain(range(0xD800), range(0xE000, 0x40000)))
    # The contraction is a separate token only after a letter, a number or whitespace.
    texts = ["".join(f"{char}'s " for char in batch) for batch in batched(chars, 512)]
    assert run_round_trip(spark, ranks, texts) == [
        (expected_ids(text), text.encode()) for text in texts
    ]


def test_whitespace_runs_merge_regardless_of_adjacent_characters_or_rows(spark):
    whitespace = [char.encode() for char in " \n\t\xa0"]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        whitespace[-1],
        *map(b"".join, product(whitespace, repeat=2)),
        b" a",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    texts = ["".join(chars) for chars in product(" \n\t\xa0aя.", repeat=4)]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids, _ in run_round_trip(spark, ranks, texts)
    ]
    assert actual == list(map(encoding.encode_ordinary, texts))


def test_handles_empty_input_and_null_token_ids(spark, ranks):
    assert run_round_trip(spark, ranks, []) == []
    decoded_null = byte_bpe.decode(
        byte_bpe.serialize_model(ranks), F.lit(None).cast("binary")
    )
    assert spark.range(1).select(decoded_null).first()[0] == b""


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 single bytes"):
        byte_bpe.serialize_model({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, corpus, expected_ids
):
    actual = values(
        queries.token_round_trip(spark, corpus),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [
        (
            doc_id,
            len(ids := expected_ids(text)) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in values(
            queries.read(spark, corpus, "documents"), "doc_id", "text"
        )
    ]
