"""Command registry and runner for the CLI and the nightly cycle. Output table: ``command_log``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import functions as F

from tillwire.functions.clock import timestamp_ntz_literal
from tillwire.operators.rows import union_all
from tillwire.plans import (
    booking,
    capture,
    export,
    inbound,
    onboarding,
    parking,
    purge,
    receipts,
    refresh,
    replica,
    staging,
    sync,
    training,
    write_back,
)
from tillwire.settings import Settings
from tillwire.sources.scratch import temporary_checkpoints
from tillwire.sources.warehouse import Append, Replace, Warehouse

log = logging.getLogger(__name__)

# The most recent replies are held out from training and used to evaluate the failure model.
_HOLDOUT_PERIOD = timedelta(days=14)


def _sync(warehouse: Warehouse, settings: Settings) -> None:
    """Run one sync session for every till, or resume the one that was interrupted."""
    sync.run_session(warehouse, sync.get_sync_service(warehouse, settings), settings)


def _catch_up(warehouse: Warehouse, settings: Settings) -> None:
    """Drain the backlog after an outage, repeating sessions until no entry makes progress."""
    if settings.service_url:
        sync.repeat_sessions(
            warehouse, sync.get_sync_service(warehouse, settings), settings
        )
    else:
        sync.sync_until_drained(warehouse, settings)


def _backfill(warehouse: Warehouse, settings: Settings) -> None:
    """Enqueue the rows of backfill_table that match backfill_where and whose parent exists."""
    spec = settings.catalog.table(settings.backfill_table)
    capture.backfill(
        warehouse, settings, spec.name, settings.backfill_where, spec.parent
    )


def _record_replies(warehouse: Warehouse, settings: Settings) -> None:
    """Merge the recorded store and apply replies into the outbox."""
    if warehouse.source.has("service_replies"):
        booking.book_replies(warehouse, warehouse.read("service_replies"))


def _receive(warehouse: Warehouse, settings: Settings) -> None:
    """Apply head office's changes from the recorded poll replies."""
    inbound.receive_changes(
        warehouse, warehouse.read("service_replies"), settings, every_message=True
    )


def _retry_inbox(warehouse: Warehouse, settings: Settings) -> None:
    """Retry the unapplied or failed changes in the inbox."""
    inbound.retry_unapplied_entries(
        warehouse, sync.read_available_replies(warehouse, settings), settings
    )


def _send_receipts(warehouse: Warehouse, settings: Settings) -> None:
    """Report the outcome of each change received by a till to head office."""
    receipts.deliver_receipts(
        warehouse, receipts.get_receipt_service(warehouse, settings), settings
    )


def _safe_purge(warehouse: Warehouse, settings: Settings) -> None:
    """Purge, but retain the rows that an undelivered entry still needs."""
    purge.purge(warehouse, settings, keep_pending=True)


def _replicate(warehouse: Warehouse, settings: Settings) -> None:
    """Merge the change feed into the central replica of the tracked tables."""
    replica.merge_into_replica(
        warehouse, warehouse.read("change_feed"), settings.catalog
    )


def _stage(warehouse: Warehouse, settings: Settings) -> None:
    """Copy the tills' tables from the source into the warehouse."""
    staging.stage_tables(warehouse, staging.get_till_table_keys(settings.catalog))


def _train_failure_model(warehouse: Warehouse, settings: Settings) -> None:
    """Train the request failure model and evaluate it on the last two weeks."""
    training.train_request_failure(warehouse, settings, settings.now - _HOLDOUT_PERIOD)


def _score_tills(warehouse: Warehouse, settings: Settings) -> None:
    """Rank the tills by how anomalous their sync activity is."""
    warehouse.commit(Replace("till_scores", training.score_tills(warehouse, settings)))


def _compact(warehouse: Warehouse, settings: Settings) -> None:
    """Compact tables fragmented by many small commits, and log the superseded directories."""
    warehouse.compact()
    for path in warehouse.superseded_paths():
        log.info("superseded, and safe to remove once no reader is left: %s", path)


def _vacuum(warehouse: Warehouse, settings: Settings) -> None:
    """Remove the table versions written and then superseded by earlier commands in this run."""
    warehouse.own_versions.remove_replaced()


COMMANDS: dict[str, Callable[[Warehouse, Settings], object]] = {
    "sync": _sync,
    "catch-up": _catch_up,
    "capture": capture.capture_feed,
    "backfill": _backfill,
    "enqueue-unlogged": capture.enqueue_unlogged,
    "export-store": export.export_store_requests,
    "export-apply": export.export_apply_requests,
    "book": _record_replies,
    "receive": _receive,
    "retry-inbox": _retry_inbox,
    "send-receipts": _send_receipts,
    "park": parking.park_stuck_entries,
    "unpark": parking.unpark_entries,
    "purge": purge.purge,
    "safe-purge": _safe_purge,
    "replicate": _replicate,
    "onboard": onboarding.onboard_tills,
    "refresh": refresh.refresh_tills,
    "write-back": write_back.write_back,
    "stage": _stage,
    "learn-failures": _train_failure_model,
    "forecast": training.forecast_next_week,
    "score-tills": _score_tills,
    "compact": _compact,
    "vacuum": _vacuum,
}
NIGHTLY_COMMANDS = ("book", "purge", "capture")


def run_commands(
    warehouse: Warehouse, settings: Settings, names: Iterable[str]
) -> None:
    """Run commands sequentially, each on the tables saved by the previous one, and log their output row counts.

    Names are case-insensitive. Unknown names are rejected before any command runs. An interrupted purge is completed
    first. Checkpoints are cleaned up after each command.
    """
    names = [name.lower() for name in names]
    if unknown := [name for name in names if name not in COMMANDS]:
        raise ValueError(
            f"unknown command {', '.join(unknown)}; choose from {', '.join(COMMANDS)}"
        )
    for name in names:
        previous_paths = {
            table: warehouse.paths(table) for table in warehouse.saved_tables
        }
        with temporary_checkpoints(warehouse.spark):
            if name not in ("purge", "safe-purge"):
                purge.finish_purge(warehouse, settings)
            COMMANDS[name](warehouse, settings)
        written_tables = [
            table
            for table in warehouse.saved_tables
            if warehouse.paths(table) != previous_paths.get(table)
        ]
        log.info("%s wrote %s", name, ", ".join(written_tables) or "nothing")
        if written_tables:
            _log_row_counts(warehouse, settings, name, written_tables)


def _log_row_counts(
    warehouse: Warehouse, settings: Settings, command: str, tables: list[str]
) -> None:
    counts = union_all(
        rows.agg(F.lit(table).alias("dataset"), F.count("*").alias("n_rows"))
        for table, rows in warehouse.read_all(tables).items()
    )
    run_metadata = {
        "command": F.lit(command),
        "version": F.lit(warehouse.version),
        "ran_at": timestamp_ntz_literal(settings.now),
    }
    warehouse.commit(
        Append("command_log", counts.withColumns(run_metadata).repartition(1))
    )
