"""Jobs that export and load requests as files, for tills without a connection to the service.

Output tables: ``store_requests`` and ``apply_requests`` as JSON Lines, each with a Parquet ``..._index``
of the file contents; the reports ``skipped_tills`` and ``rowless_entries``; and after loading, one
``loaded_...`` table per tracked table and ``quarantined_requests``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog, TableSpec
from tillwire.functions.payloads import parse_typed_columns
from tillwire.operators.queues import next_unapplied, next_unsent
from tillwire.operators.requests import (
    build_control_requests,
    build_store_requests,
    validate_store_requests,
)
from tillwire.operators.rows import hydrate_changes, read_pruned_tables, with_row_key
from tillwire.operators.sizing import fits_broadcast
from tillwire.operators.tills import named_tills, get_unnamed_tills, with_till_identity
from tillwire.plans.parking import get_sendable_entries
from tillwire.schemas import ENTRY_HEADER, ENTRY_KEY, ROW_KEY
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir, checkpoint
from tillwire.sources.warehouse import Replace, ReplaceRequests, Warehouse, Write


def prepare_poll_requests(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Build one request per named till to poll for changes."""
    till_identities = named_tills(warehouse.read("tills"), settings.catalog)
    return build_control_requests(till_identities, "poll").withColumn(
        "id", F.lit(None).cast("bigint")
    )


def store_requests(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Hydrate each named till's unsent entries, up to the request budget, and add their store requests."""
    catalog = settings.catalog
    batch = next_unsent(
        get_sendable_entries(warehouse, catalog), settings.request_budget
    )
    entries = with_till_identity(batch, named_tills(warehouse.read("tills"), catalog))
    tables = warehouse.read_all(catalog.datasets)
    if not all(map(fits_broadcast, tables.values())):
        # A session needs only a few of the rows, so prune large tables before the shuffle.
        entries = checkpoint(entries)
        tables = read_pruned_tables(
            warehouse.read, catalog, with_row_key(entries, catalog)
        )
    return build_store_requests(
        hydrate_changes(entries, tables, catalog, budgeted=True)
    )


def apply_requests(
    warehouse: Warehouse, settings: Settings, outbox: DataFrame
) -> DataFrame:
    """Return each named till's stored entries in ``outbox``, up to the request budget, with their apply requests."""
    batch = next_unapplied(outbox, settings.request_budget)
    return build_control_requests(
        with_till_identity(
            batch, named_tills(warehouse.read("tills"), settings.catalog)
        ),
        "apply",
    )


def report_skipped_tills(warehouse: Warehouse, settings: Settings) -> Write:
    """Return the write that reports the tills without a sync name, for which no request is built."""
    return Replace(
        "skipped_tills", get_unnamed_tills(warehouse.read("tills"), settings.catalog)
    )


def export_store_requests(warehouse: Warehouse, settings: Settings) -> None:
    """Write the next store requests to files. The outbox changes only when their replies are merged."""
    columns = [*ENTRY_KEY, *ENTRY_HEADER, "position", "row_found", "lookup", "request"]
    with ScratchDir(warehouse.spark) as scratch:
        requests = scratch.keep(store_requests(warehouse, settings).select(*columns))
        warehouse.commit(
            ReplaceRequests("store_requests", requests, by_till=True),
            Replace(
                "store_requests_index",
                requests.select(*ENTRY_KEY, "position", "row_found"),
            ),
            Replace(
                "rowless_entries",
                requests.filter("NOT row_found").select(
                    *ENTRY_KEY, *ENTRY_HEADER, "lookup"
                ),
            ),
            report_skipped_tills(warehouse, settings),
        )


def export_apply_requests(warehouse: Warehouse, settings: Settings) -> None:
    """Write the next apply requests to files."""
    with ScratchDir(warehouse.spark) as scratch:
        pending = apply_requests(
            warehouse, settings, get_sendable_entries(warehouse, settings.catalog)
        )
        requests = scratch.keep(
            pending.select(*ENTRY_KEY, "position", "status", "request")
        )
        warehouse.commit(
            ReplaceRequests("apply_requests", requests, by_till=True),
            Replace("apply_requests_index", requests.drop("request")),
            report_skipped_tills(warehouse, settings),
        )


def get_loaded_table_name(table: str) -> str:
    """Return the name of the output table that a tracked table's requests are loaded into."""
    return "loaded_" + re.sub(r"\W", "_", table.lower())


def load_store_requests(
    warehouse: Warehouse,
    lines: DataFrame,
    schemas: Mapping[str, StructType],
    catalog: Catalog,
) -> None:
    """Rebuild the tracked tables from request ``lines`` alone, casting to each dataset's schema.

    Each row is taken from the request with the highest id, and an empty payload deletes it, so duplicate
    and out-of-order requests are safe.
    """

    def build_table_rows(spec: TableSpec, latest_rows: DataFrame) -> DataFrame:
        rows = latest_rows.filter(F.col("table_name") == spec.name)
        if spec.as_images:
            image = F.to_json("values").alias("image")
            return rows.select(
                "source_id",
                "table_name",
                F.col("key1").alias("row_key"),
                image,
                "entry_id",
            )
        return rows.select(
            "source_id",
            *parse_typed_columns(F.col("values"), schemas[spec.dataset]),
            "entry_id",
        )

    with ScratchDir(warehouse.spark, compact=True) as scratch:
        raw_request = F.when(F.isnotnull("reason"), F.col("request")).alias("request")
        validated = scratch.keep(
            validate_store_requests(lines, catalog).select(
                *ROW_KEY, "id", "values", "reason", raw_request
            )
        )
        latest_requests = (
            validated.filter("reason IS NULL")
            .groupBy(*ROW_KEY)
            .agg(
                F.max("id").alias("entry_id"), F.max_by("values", "id").alias("values")
            )
        )
        # Each table's write shuffles only its own requests.
        latest_rows = latest_requests.filter(F.size("values") > 0)
        rejected = validated.filter("reason IS NOT NULL").select(
            "source_id", "request", "reason"
        )
        warehouse.commit(
            *(
                Replace(
                    get_loaded_table_name(spec.name),
                    build_table_rows(spec, latest_rows),
                )
                for spec in catalog.tables
            ),
            Replace("quarantined_requests", rejected),
        )
