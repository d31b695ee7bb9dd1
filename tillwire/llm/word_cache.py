"""A word-level cache that avoids most tokenization work by encoding each distinct word only once.

Token ids are packed as four little-endian bytes each, the same layout that training jobs memory-map.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillwire.llm.texts import concat_ranges, pack

TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-task limits on word count and length cap the cache at tens of megabytes. Frequent words tend to be cached first.
MOST_WORDS = 400_000
MAX_WORD_LENGTH = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class WordCache:
    """Memoizes a function that returns the packed token ids of each word in a list."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.BinaryArray:
        """Return packed token ids for the texts in ``data``, delimited by ``offsets``, split at ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        miss_indices = [index for index, cached in enumerate(ids) if cached is None]
        uncached_words = [distinct_words[index] for index in miss_indices]
        for index, word, encoded in zip(
            miss_indices,
            uncached_words,
            self._encode_words(uncached_words),
            strict=True,
        ):
            ids[index] = encoded
            if len(self._known) < MOST_WORDS and len(word) <= MAX_WORD_LENGTH:
                self._known[word] = encoded
        return concat_ranges(
            pa.array(ids, pa.binary()).take(words.indices),
            np.searchsorted(word_offsets, offsets),
        )
