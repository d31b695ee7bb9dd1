from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm import queries
from tillwire.llm.packing import BestFitPacker, pack_documents
from tillwire.llm.word_cache import resolve_tokenizer_path


def expected_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := ids[start : start + capacity]),
                    chunk.tobytes(),
                )
            )
    return sorted(pieces)


def count_contiguous_sequences(pieces, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in sequences.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, max_open_bins):
    packer, free_spaces, bin_sizes = (
        BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20 or len(free_spaces) == max_open_bins:
            free_spaces.remove(best_fit if best_fit < 20 else min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        bin_id, offset = packer.place(length)
        assert (
            offset == 20 - best_fit == bin_sizes[bin_id]
            and packer.open_bins == len(free_spaces) <= max_open_bins
        )
        bin_sizes[bin_id] += length


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_preserves_all_tokens_of_edge_case_documents(spark, at_scale, name, by_word):
    rng = random.Random(0)
    parts = [
        *" \n\t\xa0\x1c'.,!<|7aEIJÉ\u0301\u030c\u0338",
        "'S",
        "The",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(1000)
    ]
    random_texts.append(
        " ".join(
            f"{char} x{char}{char}y {char}{chr(ord(char) + 1)}."
            for char in map(chr, range(0x400))
        )
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "a " * 31,
                "a " * 32,
                generate_text(20_000, 1),
            ]
        ),
        (5, "one"),
    ]
    docs = documents(spark, [*rows, (None, "no id")])
    packed_df = pack_documents(
        docs,
        resolve_tokenizer_path(name),
        32,
        most_open=3,
        lookahead=4,
        by_word=by_word,
    )
    pieces = packed_df.collect()
    assert sorted(
        (*piece[:4], bytes(piece.ids)) for piece in pieces
    ) == expected_pieces(rows, name, 32)
    assert count_contiguous_sequences(pieces, 32) and packed_df.collect() == pieces


def test_corpus_packs_into_near_optimal_sequence_count(spark, corpus):
    pieces = queries.packed_sequences(spark, corpus).collect()
    rows = values(queries.read(spark, corpus, "documents"), "doc_id", "text")
    expected = [
        (*piece[:4], crc32(piece[4]))
        for piece in expected_pieces(rows, queries.WORD_TOKENIZER_FILE, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        count_contiguous_sequences(pieces, 2048)
        < 1.005 * sum(piece.length for piece in pieces) / 2048
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.packed_pieces(documents(spark, [])).collect() == []
