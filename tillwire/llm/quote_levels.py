"""Parse email-style messages into unquoted text and hashed passages for each ``>`` quote level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tillwire.llm.texts import chunked_udf, pack, unpack, sanitize_text

_PARSED_SCHEMA = "text string, quote_levels int, passages array<struct<level: int, hash: bigint, size: int>>"
_QUOTE_PREFIX_CHARS = "> \t"
# Suffix of an attribution line that introduces a quote, such as "On Monday, Kim wrote:".
_ATTRIBUTION_SUFFIX = "wrote:"
# All Unicode whitespace except the ASCII space.
_SPECIAL_WHITESPACE_PATTERN = r"[\t-\r\x{85}]|[^\PZ ]"


def parse_quotes(text: Column | str = "text") -> Column:
    """Parse a message into a struct of unquoted ``text``, ``quote_levels`` (maximum quote depth) and ``passages``.

    A passage is the full text, a paragraph or a line at one ``level``, where 0 is unquoted. Its ``hash`` and ``size``
    ignore case and whitespace, so a paragraph still matches after an email client rewraps it. Attribution lines are
    excluded from all levels. Null text is treated as empty, and empty text has no passages.
    """
    return chunked_udf(lambda: _parse, _PARSED_SCHEMA)(sanitize_text(text))


def _parse(texts: pa.Array) -> pa.Array:
    lines = _drop_attributions(_split_lines(texts))
    unquoted = lines.filter(pc.equal(lines["level"], 0))
    passages = _extract_passages(lines)
    bodies = pc.ascii_trim(
        pc.binary_join(
            _group_by_text(unquoted["line"], unquoted["owner"], len(texts)), "\n"
        ),
        "\n",
    )
    max_levels = np.zeros(len(texts), np.int32)
    np.maximum.at(max_levels, lines["owner"].to_numpy(), lines["level"].to_numpy())
    passage_lists = _group_by_text(
        passages.drop_columns("owner").to_struct_array(), passages["owner"], len(texts)
    )
    return pa.StructArray.from_arrays(
        [bodies, max_levels, passage_lists], ["text", "quote_levels", "passages"]
    )


def _group_by_text(values: pa.Array, text_ids: pa.Array, texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids.to_numpy(), np.arange(texts + 1)).astype(np.int32),
        values,
    )


def _split_lines(texts: pa.Array) -> pa.RecordBatch:
    """Return each ``line`` with its text index (``owner``), quote ``level`` and normalized hash input (``plain``)."""
    split = pc.split_pattern(
        pc.replace_substring(texts.cast(pa.string()), "\r\n", "\n"), "\n"
    )
    lines = split.flatten()
    levels = pc.count_substring(
        pc.extract_regex(lines, f"^(?P<marks>[{_QUOTE_PREFIX_CHARS}]*)").field("marks"),
        ">",
    )
    data, offsets = unpack(
        pc.replace_substring_regex(
            pc.utf8_lower(pc.ascii_ltrim(lines, _QUOTE_PREFIX_CHARS)),
            _SPECIAL_WHITESPACE_PATTERN,
            "",
        )
    )
    is_space = data == ord(" ")
    normalized = pack(
        data[~is_space], offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
    ).view(pa.string())
    return pa.record_batch(
        {
            "owner": split.value_parent_indices(),
            "line": lines,
            "level": levels,
            "plain": normalized,
        }
    )


def _drop_attributions(lines: pa.RecordBatch) -> pa.RecordBatch:
    text_ids = lines["owner"].to_numpy()
    levels = lines["level"].to_numpy()
    non_blank = np.flatnonzero(pc.binary_length(lines["plain"]).to_numpy() | levels)
    precedes_quote = np.zeros(len(lines), bool)
    precedes_quote[non_blank[:-1]] = (levels[non_blank[1:]] > 0) & (
        np.diff(text_ids[non_blank]) == 0
    )
    has_attribution_suffix = pc.ends_with(
        pc.ascii_rtrim(lines["line"], " \t"), _ATTRIBUTION_SUFFIX
    )
    return lines.filter(pc.invert(pc.and_(has_attribution_suffix, precedes_quote)))


def _extract_passages(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Return the ``owner``, ``level``, ``hash`` and ``size`` of each passage, sorted by ``owner``.

    Passages that span the same lines are deduplicated, so a single-line paragraph appears only once.
    """
    text_ids = lines["owner"].to_numpy()
    levels = lines["level"].to_numpy()
    sizes = pc.utf8_length(lines["plain"]).to_numpy()
    level_keys = text_ids << 32 | levels
    paragraph_ids = np.cumsum((sizes == 0) | (np.diff(level_keys, prepend=-1) != 0))
    # Sort by text and quote level so that every passage is a contiguous range of lines.
    order = np.flatnonzero(sizes)[np.argsort(level_keys[sizes > 0], kind="stable")]
    boundaries = (
        np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        for keys in (level_keys[order], paragraph_ids[order], order)
    )
    starts, ends = np.divmod(
        np.unique(
            np.concatenate([bounds[:-1] << 32 | bounds[1:] for bounds in boundaries])
        ),
        2**32,
    )
    data, offsets = unpack(lines["plain"].take(order))
    passage_bytes = map(
        memoryview(data).__getitem__,
        map(slice, offsets[starts].tolist(), offsets[ends].tolist()),
    )
    cumulative_sizes = np.append(0, np.cumsum(sizes[order]))
    return pa.record_batch(
        {
            "owner": text_ids[order[starts]],
            "level": levels[order[starts]],
            "hash": np.fromiter(
                map(xxhash.xxh3_64_intdigest, passage_bytes), np.uint64, len(starts)
            ).view(np.int64),
            "size": (cumulative_sizes[ends] - cumulative_sizes[starts]).astype(
                np.int32
            ),
        }
    )
