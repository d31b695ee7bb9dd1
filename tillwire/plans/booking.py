"""Job that merges the service's replies into the outbox.

Output tables: ``outbox``, ``booked_replies`` and ``quarantined_replies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.operators.replies import classify_acks, merge_acks
from tillwire.plans.ledgers import (
    read_recorded_acks,
    record_acks,
    filter_unconsumed_replies,
)
from tillwire.schemas import ENTRY_KEY
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import Replace, Upsert, Warehouse

_ACK_ENTRY_KEY = ["source_id", "entry_id"]


def book_replies(
    warehouse: Warehouse, replies: DataFrame, rewrite: bool = True
) -> None:
    """Merge each store and apply reply into the outbox exactly once, regardless of arrival order or batching.

    Transport failures and replies for unknown entries are quarantined with a ``reason``. They count as
    processed, so they are never merged into a later entry that is assigned the same id.

    Args:
        rewrite: overwrite the whole outbox; otherwise upsert only the changed entries.
    """
    with ScratchDir(warehouse.spark, compact=True) as scratch:
        acks = scratch.keep(
            classify_acks(filter_unconsumed_replies(replies, warehouse))
        )
        acks_by_entry = acks.withColumnRenamed("entry_id", "id")
        affected_entries = warehouse.read(
            "outbox", only=JoinProbe(acks_by_entry, ENTRY_KEY).narrow
        )
        previous_acks = read_recorded_acks(
            warehouse, only=JoinProbe(acks, _ACK_ENTRY_KEY).narrow
        )
        if rewrite:
            matched, unmatched = IdBitmap(acks_by_entry, ENTRY_KEY).split(
                warehouse.read("outbox")
            )
            writes = [
                Replace(
                    "outbox",
                    merge_acks(matched, acks, previous_acks).unionByName(unmatched),
                    by_till=True,
                )
            ]
        else:
            affected_entries = scratch.keep(
                merge_acks(affected_entries, acks, previous_acks, changed_only=True)
            )
            writes = [
                *warehouse.adopt("outbox", by_till=True),
                Upsert("outbox", affected_entries, ENTRY_KEY),
            ]
        warehouse.commit(
            *writes, *record_acks(_with_reject_reason(acks, affected_entries, scratch))
        )


def _with_reject_reason(
    acks: DataFrame, outbox: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add a ``reason`` to acks that cannot be merged. Unknown entries are rare, so the acks are seldom shuffled.

    ``outbox`` only needs to contain the entries that an ack is merged into.
    """
    entry_ids = IdBitmap(
        outbox.selectExpr("source_id", "id AS entry_id"), _ACK_ENTRY_KEY
    )
    acked_keys = acks.filter("booked").select(*_ACK_ENTRY_KEY)
    unknown_keys = scratch.keep(
        entry_ids.drop(acked_keys).distinct().withColumn("unknown", F.lit(True))
    )
    reason = F.when(~F.col("booked"), "transport_failure").when(
        F.expr("entry_id IS NULL OR unknown"), "no_entry"
    )
    return salted_join(acks, unknown_keys, _ACK_ENTRY_KEY, "seq", "left").select(
        *acks.columns, reason.alias("reason")
    )
