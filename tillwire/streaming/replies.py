"""Streaming tables built from service replies: failure alerts and the lag between storing and applying an entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.operators.replies import RUN_KEY, classify_replies
from tillwire.plans.ledgers import filter_unprocessed_events
from tillwire.reports.service import get_successful_deliveries, apply_lag
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir, checkpoint
from tillwire.sources.warehouse import Append, Upsert, Warehouse
from tillwire.streaming.runner import start_stream

# Sequence numbers per bucket. Each bucket is one row in the state store.
_SEQUENCE_BUCKET_SIZE = 64


def find_failure_streaks(replies: DataFrame, streak_length: int) -> DataFrame:
    """Return the first reply that completes ``streak_length`` consecutive failures per run, phase and sequence bucket.

    The failures must have consecutive sequence numbers, so a streak is final as soon as its last row arrives.
    Each failure is also replicated to any later bucket in which a streak starting with it could end. This bounds
    the size of each state row, no matter how long a run keeps failing.
    """
    failures_df = classify_replies(replies).filter("NOT ok")
    bucketed_df = failures_df.withColumn(
        "span",
        F.expr(
            f"explode(sequence(seq div {_SEQUENCE_BUCKET_SIZE}, (seq + {streak_length - 1}) div {_SEQUENCE_BUCKET_SIZE}))"
        ),
    )
    failure = F.struct("seq", "entry_id", "replied_at", "transport_failure")
    bucket_failures_df = bucketed_df.groupBy(*RUN_KEY, "span").agg(
        F.sort_array(F.collect_set(failure)).alias("seen")
    )
    streak_start_flags = F.transform(
        "seen",
        lambda x, i: F.get("seen", i + streak_length - 1)["seq"] - x["seq"]
        == streak_length - 1,
    )
    streaks_df = bucket_failures_df.withColumn(
        "begins", F.array_position(streak_start_flags, True)
    ).filter("begins > 0")
    return streaks_df.withColumn(
        "streak", F.expr(f"slice(seen, int(begins), {streak_length})")
    ).selectExpr(
        *RUN_KEY,
        "element_at(streak, -1).seq AS seq",
        "element_at(streak, -1).entry_id AS entry_id",
        "element_at(streak, -1).replied_at AS alerted_at",
        "bigint(size(filter(streak, one -> one.transport_failure))) AS transport_failures",
    )


def stream_failure_alerts(
    replies: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Maintain ``failure_alerts``, with one alert per run and phase that reached the failure limit.

    A late reply can complete a streak or move an alert to an earlier streak.
    """

    def upsert_alerts(streaks_df: DataFrame) -> None:
        earliest_alert = F.min_by(
            F.struct("seq", "entry_id", "alerted_at", "transport_failures"), "seq"
        )
        alerts_df = (
            streaks_df.groupBy(*RUN_KEY)
            .agg(earliest_alert.alias("alert"))
            .select(*RUN_KEY, "alert.*")
        )
        if "failure_alerts" in warehouse.saved_tables:
            alerts_df = checkpoint(alerts_df)
            existing_df = warehouse.read(
                "failure_alerts", only=JoinProbe(alerts_df, RUN_KEY).narrow
            )
            joined_df = alerts_df.join(
                existing_df.selectExpr(*RUN_KEY, "seq AS raised_seq"), RUN_KEY, "left"
            )
            alerts_df = joined_df.filter("raised_seq IS NULL OR seq < raised_seq").drop(
                "raised_seq"
            )
        warehouse.commit(Upsert("failure_alerts", alerts_df, RUN_KEY))

    return start_stream(
        find_failure_streaks(replies, settings.failure_limit),
        warehouse,
        settings,
        "failure_alerts",
        upsert_alerts,
    )


def stream_apply_lag(
    replies: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Maintain ``apply_lag``, matching each stored entry to its confirmation or marking it as ``waiting``.

    A late store reply can make any earlier confirmation the correct match, and an entry can be confirmed
    any number of times. Replies are therefore kept in the ``accepted_replies`` table rather than in one state
    row per entry, and each micro-batch recomputes the matches for the entries it affects.
    """
    entry_key = ["source_id", "entry_id"]

    def upsert_apply_lag(batch_df: DataFrame) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            combined_df = new_replies_df = scratch.keep(
                get_successful_deliveries(
                    filter_unprocessed_events(batch_df, warehouse, "accepted_replies")
                )
            )
            if (
                history_df := warehouse.saved(
                    "accepted_replies", only=JoinProbe(new_replies_df, entry_key).narrow
                )
            ) is not None:
                affected_keys_df = new_replies_df.select(*entry_key).distinct()
                combined_df = new_replies_df.unionByName(
                    salted_join(
                        history_df, affected_keys_df, entry_key, "seq", "left_semi"
                    )
                )
            lag_upsert = Upsert("apply_lag", apply_lag(combined_df), entry_key)
            warehouse.commit(
                Append("accepted_replies", new_replies_df, by_till=True), lag_upsert
            )

    return start_stream(replies, warehouse, settings, "apply_lag", upsert_apply_lag)
