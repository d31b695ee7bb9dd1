"""Pack tokenized documents into fixed-length training sequences using bounded-space online best-fit.

Each partition is tokenized and packed locally as an independent stream, so tokens are never shuffled. A task holds
only the free space of its open sequences and a lookahead buffer of pieces. Each piece goes into the open sequence with
the tightest fit, and the fullest sequence is closed when too many are open (Csirik and Johnson, "Bounded Space On-Line
Bin Packing: Best is Better than First", 2001).
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, filterfalse
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwire.llm.texts import (
    WHITESPACE,
    iter_chunks,
    select_texts_with_id,
    pack,
    prepare_text_tasks,
    unpack,
)
from tillwire.llm.word_cache import TOKEN_ID_DTYPE, WordCache

_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
# Tokenizing this many words per call, joined by a rare separator, halves the tokenizer's overhead.
_WORDS_PER_CALL = 200
_SEPARATOR = "\x00"
# No letter below this code point combines with an adjacent character.
_LATIN_CODE_POINT_END = 0x250

_BLANK, _CAPITAL, _SMALL, _STOP = range(1, 5)
_CHAR_CLASSES = {
    _BLANK: WHITESPACE,
    _CAPITAL: ascii_uppercase,
    _SMALL: ascii_lowercase,
    _STOP: ".,;:!?",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            char_class
            for char_class in _CHAR_CLASSES
            if chr(byte) in _CHAR_CLASSES[char_class]
        )
        for byte in range(256)
    ],
    np.uint8,
)


class BestFitPacker:
    """Best-fit bin packer for one stream. Bit ``n`` of ``_spaces`` is set if an open bin has exactly ``n`` free."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self._capacity = capacity
        self._most_open = most_open
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self.open_bins = self.used_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return the bin id and the item's offset within it."""
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.open_bins == self._most_open:
                self._take_tightest(1)
            bin_id = self.used_bins
            free_space = self._capacity
            self.used_bins += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self.open_bins += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Remove the fullest open bin that has room for ``length`` and return its id and free space."""
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self.open_bins -= 1
        return bin_id, free_space


def _build_latin_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their normalized forms, skipping letters on which the pre-tokenizer splits a word."""
    char_map = {}
    for letter in filter(str.isalpha, map(chr, range(_LATIN_CODE_POINT_END))):
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{letter}a")
        )
        if len(parts) == 1 and (word := parts[0][0])[0] == word[-1] == "a":
            char_map[ord(letter)] = word[1:-1]
    return char_map


class _TextEncoder:
    """Tokenizer for arrays of texts. With ``by_word``, each distinct word is tokenized once and cached."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._spellings = _build_latin_char_map(self._tokenizer) if by_word else {}
        self._cache = WordCache(self._encode_words) if by_word else None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache is None:
            return pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        data, offsets = unpack(texts)
        classes = _BYTE_TO_CHAR_CLASS[data]
        prev_classes = np.roll(classes, 1)
        # Reuse a word's cache entry regardless of the preceding whitespace, an initial capital or trailing punctuation.
        normalized = np.where(classes == _BLANK, ord(" "), data)
        normalized[(classes == _CAPITAL) & (prev_classes == _BLANK)] += ord("a") - ord(
            "A"
        )
        return self._cache.encode(
            normalized,
            offsets,
            (classes == _BLANK) | (classes == _STOP) & (prev_classes == _SMALL),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed token ids.

        Latin-only words go directly to the model, since normalization and pre-tokenization cost more than BPE merges.
        """
        latin_letters = frozenset(map(chr, self._spellings))
        tokenize = self._tokenizer.model.tokenize
        stripped = [word.lstrip(" ") for word in words]
        batches = batched(
            filterfalse(latin_letters.issuperset, stripped), _WORDS_PER_CALL
        )
        fallback_ids = (
            ids for batch in batches for ids in self._encode_together(batch)
        )

        def encode_latin_word(word: str) -> bytes:
            ids = (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if word
                else []
            )
            return struct.pack(f"<{len(ids)}I", *ids)

        return [
            (
                encode_latin_word(word)
                if latin_letters.issuperset(word)
                else next(fallback_ids)
            )
            for word in stripped
        ]

    def _encode_together(self, words: tuple[str, ...]) -> list[bytes]:
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_offsets = (
            np.flatnonzero(np.isin(ids, self._separator)) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(self._separator) != 1 or len(separator_offsets) != len(words) - 1:
            # Word boundaries are ambiguous (e.g. a word contains the separator token), so encode each word separately.
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        starts = [
            0,
            *(offset + TOKEN_ID_DTYPE.itemsize for offset in separator_offsets),
        ]
        return [
            data[start:end]
            for start, end in zip(starts, [*separator_offsets, None], strict=True)
        ]


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    """Split each document's packed token ids into pieces of at most ``capacity`` tokens."""
    data, offsets = unpack(token_ids)
    lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    counts = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), counts)
    piece_idx = np.arange(len(doc_idx)) - (np.cumsum(counts) - counts)[doc_idx]
    starts = piece_idx * capacity
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": np.minimum(lengths[doc_idx] - starts, capacity),
            "ids": pack(
                data,
                np.append(
                    offsets[doc_idx] + starts * TOKEN_ID_DTYPE.itemsize, len(data)
                ),
            ),
        }
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
    most_open: int = 2048,
    lookahead: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, packed ``ids``, ``sequence_id`` and
    ``offset``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``capacity`` are split. Rows with a null id are excluded, and duplicate rows are each packed. Each partition is
    sorted by document id before packing, so task retries produce the same placements.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        most_open: maximum number of open sequences per partition.
        lookahead: number of pieces to buffer and place longest first; 1 makes the packing strictly online.
        by_word: enable the word cache, which is several times faster. Requires a tokenizer that lowercases, drops
            whitespace and splits words from punctuation.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or _TextEncoder(tokenizer_json, by_word)
            token_ids = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), eos_bytes, b""
            )
            pieces = _split_into_pieces(chunk["doc_id"], token_ids, capacity)
            yield pieces.append_column(
                "stream", pa.repeat(chunk["stream"][0], len(pieces))
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, most_open)
        for pieces in _rebatch(tokenize(batches), lookahead):
            lengths = pieces["length"].to_numpy()
            longest_first = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(pieces), 2), np.int64)
            placements[longest_first] = list(
                map(packer.place, lengths[longest_first].tolist())
            )
            sequence_ids = pieces["stream"][0].as_py() << 32 | placements[:, 0]
            packed = pieces.drop_columns("stream").append_column(
                "sequence_id", [sequence_ids]
            )
            yield from packed.append_column("offset", [placements[:, 1]]).to_batches()

    prepare_text_tasks()
    sorted_docs = (
        select_texts_with_id(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("stream", F.spark_partition_id())
    )
    return sorted_docs.mapInArrow(pack_partition, _SCHEMA)
