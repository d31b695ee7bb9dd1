"""Run named streams over the files that arrive in the ``landing`` folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwire.settings import Settings
from tillwire.sources.warehouse import Warehouse
from tillwire.streaming import feed, replies, sync
from tillwire.streaming.runner import read_landing_stream

type Stream = Callable[[DataFrame, Warehouse, Settings], StreamingQuery]

# Maps each stream name to its source table and the function that starts it.
STREAMS: dict[str, tuple[str, Stream]] = {
    "outbound": ("change_feed", sync.stream_outbound),
    "replica": ("change_feed", feed.stream_replica),
    "closed_sales": ("change_feed", feed.stream_closed_sales),
    "change_rates": ("change_feed", feed.stream_change_rates),
    "delivery_state": ("service_replies", sync.stream_delivery_state),
    "inbound": ("service_replies", sync.stream_inbound),
    "failure_alerts": ("service_replies", replies.stream_failure_alerts),
    "apply_lag": ("service_replies", replies.stream_apply_lag),
}


def follow(
    warehouse: Warehouse, settings: Settings, stream_names: Iterable[str]
) -> None:
    """Run streams concurrently until they catch up or, if ``trigger_interval`` is set, until one fails."""
    active_queries: list[StreamingQuery] = []
    try:
        for name in dict.fromkeys(stream_names):
            table, start_query = STREAMS[name]
            stream_df = read_landing_stream(
                warehouse.spark, table, f"{settings.landing}/{table}"
            )
            active_queries.append(start_query(stream_df, warehouse, settings))
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
