"""Convert email-style discussions with ``>`` quoting into clean chat transcripts.

Each quote level of a message is split into passages, which are normalized and hashed. Joining quoted passages to the
messages they originate from yields the reply graph. The conversation is then sorted in reply order, with quotes
removed. Linking and ordering use hashes rather than text, and no step collects a whole conversation in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwire.llm.quote_levels import parse_quotes
from tillwire.llm.texts import sanitize_text
from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.sources.scratch import ScratchDir, checkpoint

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_READING_ORDER = ("thread", "depth", "message")


def _parse_messages(turns: DataFrame) -> DataFrame:
    """Return ``role``, the ``parse_quotes`` fields and a ``message`` key that sorts by conversation and turn."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    key = F.struct(
        "conv_id", "turn", F.xxhash64(role, sanitize_text()).alias("variant")
    )
    parsed = turns.select(
        key.alias("message"), role.alias("role"), parse_quotes().alias("parsed")
    )
    return parsed.select("message", "role", "parsed.*")


def _find_parents(messages: DataFrame) -> DataFrame:
    """Find the ``parent`` of each ``message`` that quotes an earlier message in the same conversation."""
    passages = messages.select(
        "message",
        F.struct("message.conv_id").alias("conversation"),
        F.inline("passages"),
    )
    originals = (
        passages.filter("level = 0")
        .groupBy("conversation", "hash")
        .agg(F.min("message").alias("parent"))
    )
    quoted = salted_join(
        passages.filter("level > 0"), originals, ["conversation", "hash"], "message"
    )
    priority = F.struct(-F.col("level"), "size", "parent")
    return (
        quoted.filter("parent < message")
        .groupBy("message")
        .agg(F.max(priority)["parent"].alias("parent"))
    )


def _resolve_threads(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add each reply's root message as ``thread`` and its distance from that root as ``depth``.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. Resolved replies are not rewritten,
    and once few replies are pending, only their ancestors are shuffled.
    """
    pending = scratch.keep(
        parents.selectExpr("*", "parent AS thread", "1L AS depth", "true AS climbing")
    )
    resolved = pending.limit(0)
    while not pending.isEmpty():
        pointers = resolved.union(pending).selectExpr(
            "message AS thread", "struct(thread, depth, climbing) AS above"
        )
        ancestors = JoinProbe(pending, ["thread"]).narrow(pointers)
        advanced = salted_join(
            pending, ancestors, ["thread"], "message", "left"
        ).selectExpr(
            "message",
            "parent",
            "coalesce(above.thread, thread) AS thread",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.climbing, false) AS climbing",
        )
        advanced = scratch.keep(advanced)
        resolved = resolved.union(advanced.filter("NOT climbing"))
        pending = advanced.filter("climbing")
    return resolved.drop("climbing")


def _with_position(messages: DataFrame) -> DataFrame:
    """Add ``position`` within the conversation, numbering long conversations in parallel across range partitions."""
    segment = F.struct("conv_id", F.spark_partition_id().alias("part"))
    ranged = checkpoint(
        messages.repartitionByRange("conv_id", *_READING_ORDER).withColumn(
            "stretch", segment
        )
    )
    preceding = (
        Window.partitionBy("stretch.conv_id")
        .orderBy("stretch.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy("stretch")
        .count()
        .select("stretch", F.sum("count").over(preceding).alias("before"))
        .dropna()
    )
    row_num = F.row_number().over(
        Window.partitionBy("stretch").orderBy(*_READING_ORDER)
    )
    return ranged.join(offsets, "stretch", "left").withColumn(
        "position", F.coalesce("before", F.lit(0)) + row_num - 1
    )


def format_conversations(
    turns: DataFrame, template: str = CHATML_TEMPLATE
) -> DataFrame:
    """Return one row per message in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with these columns:

    - ``conv_id``, ``turn`` and ``role``; ``text`` stripped of quotes, attribution lines and leading and trailing blank
      lines; and ``quote_levels``, the maximum quote nesting depth.
    - ``reply_to``: the turn of the parent message, or null. The parent is the earlier message that originated the
      longest matching passage at the shallowest quote level with a match. Ties go to the latest message.
    - ``thread_turn`` and ``depth``: the root message of the reply chain, and the distance from it.
    - ``position``: the zero-based index, ordered by thread, depth and turn. A reply always comes after its parent, and
      a conversation without quotes keeps its original order.
    - ``chat``: role and text rendered with ``template``. Concatenating these by ``position`` gives the transcript.

    Null text is treated as empty and a null role as ``unknown``. Null turns sort first, and null conversation ids form
    one conversation. Duplicate rows are dropped; distinct messages sharing a turn are kept in a deterministic order.
    """
    messages = checkpoint(_parse_messages(turns))
    with ScratchDir(turns.sparkSession) as scratch:
        replies = _resolve_threads(_find_parents(messages), scratch)
        linked = (
            messages.select("message")
            .distinct()
            .join(replies, "message", "left")
            .fillna({"depth": 0})
        )
        threaded = linked.withColumns(
            {
                "conv_id": F.col("message.conv_id"),
                "thread": F.coalesce("thread", "message"),
            }
        )
        numbered = _with_position(scratch.keep(threaded))
    return (
        messages.drop("passages")
        .dropDuplicates(["message"])
        .join(numbered, "message")
        .select(
            "conv_id",
            "position",
            "message.turn",
            "role",
            F.col("parent.turn").alias("reply_to"),
            F.col("thread.turn").alias("thread_turn"),
            "depth",
            "quote_levels",
            "text",
            F.format_string(template, "role", "text").alias("chat"),
        )
    )


def build_transcripts(formatted: DataFrame, most_messages: int = 256) -> DataFrame:
    """Aggregate ``format_conversations`` output into ``conv_id``, ``part``, ``n_messages`` and ``transcript``.

    Conversations longer than ``most_messages`` are split into multiple parts, numbered from 0.
    """
    sorted_chats = F.sort_array(F.collect_list(F.struct("position", "chat"))).getField(
        "chat"
    )
    parts = formatted.groupBy(
        "conv_id", F.expr(f"position div {most_messages} AS part")
    )
    return parts.agg(
        F.count("*").alias("n_messages"),
        F.array_join(sorted_chats, "").alias("transcript"),
    )
