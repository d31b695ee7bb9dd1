"""Registry of named reports, computed from a warehouse's current tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillwire.catalog import Catalog
from tillwire.operators import inbound, queues, replica, retention
from tillwire.operators.rows import Tables
from tillwire.plans.purge import plan_purge
from tillwire.plans.sync import read_available_replies
from tillwire.reports import backlog, catalogue, churn, clones, quality, service
from tillwire.settings import Settings
from tillwire.sources.scratch import temporary_checkpoints
from tillwire.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportContext:
    """Tables and settings available to a report. ``ctx[name]`` reads a table on demand."""

    warehouse: Warehouse
    settings: Settings

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    @property
    def catalog(self) -> Catalog:
        return self.settings.catalog

    @property
    def tracked(self) -> Tables:
        return self.warehouse.read_all(self.catalog.datasets)

    @property
    def replies(self) -> DataFrame:
        return read_available_replies(self.warehouse, self.settings)

    @property
    def products(self) -> DataFrame:
        return inbound.get_current_rows(
            self[self.catalog.inbound.dataset], self.catalog.inbound
        )

    @property
    def accepted(self) -> DataFrame:
        """Inbound changes from head office that pass validation."""
        return inbound.validate_poll_items(
            self.replies, self.catalog.inbound, self.products.schema
        ).filter("reason IS NULL")


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Delivery backlog.
    "backlog_by_till": lambda ctx: backlog.backlog_by_till(ctx["tills"], ctx["outbox"]),
    "backlog_timeline": lambda ctx: backlog.backlog_timeline(ctx["outbox"]),
    "queue_heads": lambda ctx: backlog.queue_heads(
        ctx["outbox"], ctx.settings.now, ctx.settings.failure_limit
    ),
    "compact_unsent": lambda ctx: queues.compact_unsent(ctx["outbox"], ctx.catalog),
    "delivery_latency": lambda ctx: backlog.delivery_latency(ctx["outbox"]),
    "hot_rows": lambda ctx: churn.hot_rows(ctx["outbox"], ctx.catalog),
    "sale_delivery_state": lambda ctx: backlog.sale_delivery_state(
        ctx["receipts"], ctx["payments"], ctx["outbox"], ctx.catalog
    ),
    "undelivered_takings": lambda ctx: backlog.undelivered_takings(
        ctx["payments"], ctx["receipts"], ctx["outbox"], ctx.catalog
    ),
    # Service health and connectivity.
    "run_summary": lambda ctx: service.run_summary(ctx.replies),
    "till_outages": lambda ctx: service.till_outages(
        ctx.replies, ctx.settings.failure_limit
    ),
    "service_incidents": lambda ctx: service.service_incidents(ctx.replies),
    "error_signatures": lambda ctx: service.error_signatures(ctx.replies),
    "till_clock_skew": lambda ctx: service.till_clock_skew(ctx.replies),
    "delivery_order_audit": lambda ctx: service.delivery_order_audit(ctx.replies),
    # Impact of head office changes on the catalogues.
    "inbound_rollout": lambda ctx: catalogue.inbound_rollout(ctx["inbox"]),
    "price_drift": lambda ctx: catalogue.price_drift(ctx.products),
    "stale_overwrites": lambda ctx: catalogue.stale_overwrites(ctx.accepted),
    "inbound_conflicts": lambda ctx: catalogue.inbound_conflicts(
        ctx["change_feed"], ctx.accepted, ctx.catalog
    ),
    "sales_before_update": lambda ctx: catalogue.sales_before_update(
        ctx["inbox"], ctx["ticketlines"], ctx["receipts"], ctx.catalog.inbound
    ),
    # Data quality of the logs.
    "cloned_tills": lambda ctx: clones.cloned_tills(
        ctx["tills"], ctx["receipts"], ctx["payments"], ctx.catalog
    ),
    "faulty_entries": lambda ctx: quality.faulty_entries(ctx["outbox"], ctx.catalog),
    "feed_verdicts": lambda ctx: quality.feed_verdicts(ctx["change_feed"], ctx.catalog),
    "feed_gaps": lambda ctx: quality.find_sequence_gaps(
        ctx["change_feed"], "seq", "changed_at"
    ),
    "schema_drift": lambda ctx: quality.schema_drift(ctx["change_feed"]),
    "reconcile_feed": lambda ctx: replica.reconcile_feed(
        ctx["change_feed"], ctx.tracked, ctx.catalog
    ),
    "purge_orphans": lambda ctx: retention.purge_orphans(
        plan_purge(ctx.warehouse, ctx.settings), ctx.tracked, ctx.catalog
    ),
    # Row history and lineage.
    "row_history": lambda ctx: replica.row_history(ctx["change_feed"], ctx.catalog),
    "column_changes": lambda ctx: quality.column_changes(
        ctx["change_feed"], ctx.catalog
    ),
    "key_lineage": lambda ctx: replica.key_lineage(ctx["change_feed"], ctx.catalog),
}


def save_reports(
    warehouse: Warehouse, settings: Settings, names: Iterable[str]
) -> None:
    """Write reports from a single warehouse snapshot to ``reports/<name>/run=<time>`` under the warehouse root.

    Reports are plain Parquet written outside any commit, so any tool can read them and they never conflict with a
    running job.
    """
    ctx = ReportContext(warehouse, settings)
    started_at = datetime.now(UTC)
    for name in dict.fromkeys(names):
        path = f"{warehouse.root}/reports/{name}/run={started_at:%Y%m%dT%H%M%S.%f}"
        with temporary_checkpoints(warehouse.spark):
            REPORTS[name](ctx).write.parquet(path)
        log.info("%s is in %s", name, path)
