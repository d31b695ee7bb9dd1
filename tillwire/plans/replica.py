"""Job that maintains a central replica of the tracked tables. Saved tables: ``replica`` and ``replica_quarantine``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.feed import is_tracked, validate_changes, suppress_echo
from tillwire.operators.joins import JoinProbe
from tillwire.operators.replica import get_latest_images, filter_newer_images
from tillwire.plans.ledgers import filter_unprocessed_events
from tillwire.schemas import ROW_KEY
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import Append, Upsert, Warehouse


def merge_into_replica(
    warehouse: Warehouse, batch: DataFrame, catalog: Catalog
) -> None:
    """Merge a change feed batch into the replica. Batches may arrive out of order and more than once."""
    with ScratchDir(warehouse.spark) as scratch:
        validated = scratch.keep(
            validate_changes(batch.filter(is_tracked(catalog)), catalog).drop("image")
        )
        incoming = get_latest_images(
            suppress_echo(validated.filter("fault IS NULL"), catalog), catalog
        )
        if "replica" in warehouse.saved_tables:
            incoming = scratch.keep(incoming)
            incoming = filter_newer_images(
                incoming,
                warehouse.read("replica", only=JoinProbe(incoming, ROW_KEY).narrow),
            )
        invalid = validated.filter("fault IS NOT NULL").select(
            *batch.columns, F.col("fault").alias("reason")
        )
        warehouse.commit(
            Upsert("replica", incoming, ROW_KEY),
            Append(
                "replica_quarantine",
                filter_unprocessed_events(
                    invalid, warehouse, "replica_quarantine"
                ).distinct(),
            ),
        )
