"""Compute how many sessions a till needs to drain its queues against recorded replies, without running them.

A till with a large backlog needs thousands of sessions, too many to run as individual Spark jobs. However,
an entry always consumes the same replies regardless of session boundaries: zero or more failures, possibly
followed by a terminal reply. Spark computes this *reply summary* for every entry and run-length encodes
consecutive entries with equal summaries. Only the final step, counting session boundaries along the runs, is
sequential: it streams over the runs in a single pass, and a failure-free run costs one step per session.

Replies fall into three *lanes*, each consumed strictly in order: ``store``; ``fresh``, the apply replies
of entries stored during catch-up; and ``backlog``, the apply replies of entries that were already stored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwire.functions.states import is_pending
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.replies import ACK_COLUMNS, classify_acks
from tillwire.operators.skew import (
    agg_preceding,
    number_block,
    running,
    running_in_small_groups,
)
from tillwire.operators.tills import with_till_identity
from tillwire.schemas import ENTRY_KEY
from tillwire.session import register_pickle_by_value
from tillwire.sources.scratch import ScratchDir

_TILLS_PER_BATCH = 10_000
_LANES = ("store", "fresh", "backlog")
_REPLY_SUMMARY_COLUMNS = [
    "unsent",
    "store_replies",
    "store_ok",
    "queued",
    "apply_replies",
    "apply_ok",
]


def catch_up(
    outbox: DataFrame,
    tills: DataFrame,
    replies: DataFrame,
    budget: int,
    failure_limit: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Simulate the store and apply phases for ``tills`` until a session consumes no recorded reply.

    Returns:
        ``sessions`` and ``replies_used`` per till with pending entries; and the consumed replies as acks for
        ``merge_acks``, with their ``turn``: the order in which their entry consumed them.
    """
    acks = scratch.keep(classify_acks(replies)).withColumnRenamed("entry_id", "id")
    attempt_number = agg_preceding(F.sum, F.lit(1), inclusive=True)
    attempts = scratch.keep(
        running_in_small_groups(
            acks, [*ENTRY_KEY, "phase"], ["seq"], try_no=attempt_number
        )
    )
    reply_summaries = scratch.keep(
        _summarize_replies(
            with_till_identity(outbox.filter(is_pending()), tills), attempts
        )
    )
    reply_summaries = _drop_blocked_entries(reply_summaries, scratch)
    totals = scratch.keep(
        _count_sessions(_run_length_encode(reply_summaries), budget, failure_limit)
    )
    till_summary = totals.selectExpr(
        "source_id", "sessions", f"{' + '.join(_LANES)} AS replies_used"
    )
    return till_summary, _select_consumed_acks(attempts, reply_summaries, totals)


def _summarize_replies(pending: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute, per entry and phase, the number of replies needed and whether the terminal reply is ``ok``.

    ``ok`` is null if there is no terminal reply, in which case the entry blocks its queue permanently.
    ``queued`` indicates whether the entry ever enters the apply queue.
    """
    attempt_stats = attempts.groupBy(*ENTRY_KEY).agg(
        F.expr("count_if(phase = 'store') AS store_tries"),
        F.expr("count_if(phase = 'apply') AS apply_tries"),
        F.expr(
            "min(struct(try_no, ok, status)) FILTER (WHERE phase = 'store' AND status IS NOT NULL) AS stored"
        ),
        F.expr(
            "min(struct(try_no, ok)) FILTER (WHERE phase = 'apply' AND status > 0) AS applied"
        ),
    )
    entries = pending.join(attempt_stats, ENTRY_KEY, "left").withColumns(
        {
            "unsent": F.isnull("status"),
            "queued": F.expr("coalesce(status, stored.status, 1) <= 0"),
        }
    )
    return entries.selectExpr(
        *ENTRY_KEY,
        "unsent",
        "if(unsent, coalesce(stored.try_no, store_tries, 0), 0) AS store_replies",
        "if(unsent, stored.ok, NULL) AS store_ok",
        "queued",
        "if(queued, coalesce(applied.try_no, apply_tries, 0), 0) AS apply_replies",
        "if(queued, applied.ok, NULL) AS apply_ok",
    )


def _drop_blocked_entries(reply_summaries: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Drop the entries behind the first blocking entry in each queue, since no session reaches them."""
    queue_keys = ["source_id", "unsent"]
    blocking_entries = reply_summaries.filter("if(unsent, store_ok, apply_ok) IS NULL")
    first_blockers = scratch.keep(
        blocking_entries.groupBy(*queue_keys).agg(F.min("id").alias("blocker_id"))
    )
    joined = skew_safe_join(
        reply_summaries, first_blockers, queue_keys, number_block("id"), "left"
    )
    return joined.filter("blocker_id IS NULL OR id <= blocker_id").select(
        *reply_summaries.columns
    )


def _run_length_encode(reply_summaries: DataFrame) -> DataFrame:
    """Merge consecutive entries with equal reply summaries into runs (gaps and islands)."""
    with_block = reply_summaries.withColumn("block", number_block("id"))
    block_window = Window.partitionBy("source_id", "block").orderBy("id")
    summary_window = Window.partitionBy(
        "source_id", "block", *_REPLY_SUMMARY_COLUMNS
    ).orderBy("id")
    islands = with_block.withColumn(
        "island",
        F.row_number().over(block_window) - F.row_number().over(summary_window),
    )
    runs = islands.groupBy("source_id", "block", "island", *_REPLY_SUMMARY_COLUMNS)
    return runs.agg(F.min("id").alias("id"), F.count("*").alias("entries")).drop(
        "block", "island"
    )


def _count_sessions(runs: DataFrame, budget: int, failure_limit: int) -> DataFrame:
    """Count each till's ``sessions`` and the replies it consumes from each lane."""

    def count_per_till(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tills = groupby(
            (run for batch in batches for run in batch.to_pylist()),
            itemgetter("source_id"),
        )
        totals = (
            {"source_id": till, **_SessionCounter(budget, failure_limit).count(group)}
            for till, group in tills
        )
        return map(pa.RecordBatch.from_pylist, batched(totals, _TILLS_PER_BATCH))

    register_pickle_by_value()
    schema = ", ".join(f"{name} bigint" for name in ("source_id", "sessions", *_LANES))
    return (
        runs.repartition("source_id")
        .sortWithinPartitions(*ENTRY_KEY)
        .mapInArrow(count_per_till, schema)
    )


def _select_consumed_acks(
    attempts: DataFrame, reply_summaries: DataFrame, totals: DataFrame
) -> DataFrame:
    """Select the replies within the consumed prefix of their lane."""
    lengths = {
        "store": "store_replies",
        "fresh": "if(unsent, apply_replies, 0)",
        "backlog": "if(unsent, 0, apply_replies)",
    }
    offsets = {
        f"{lane}_before": agg_preceding(F.sum, F.expr(length))
        for lane, length in lengths.items()
    }
    with_offsets = running(
        with_till_identity(reply_summaries, totals), ["source_id"], ["id"], **offsets
    )
    usage = with_offsets.selectExpr(
        *ENTRY_KEY,
        "least(store_replies, store - store_before) AS store_used",
        "least(apply_replies, if(unsent, fresh - fresh_before, backlog - backlog_before)) AS apply_used",
    )
    acks = salted_join(attempts, usage, ENTRY_KEY, "seq").filter(
        "try_no <= if(phase = 'store', store_used, apply_used)"
    )
    reply_order = F.expr(
        "try_no + if(phase = 'apply', greatest(store_used, 0), 0) AS turn"
    )
    return acks.withColumnRenamed("id", "entry_id").select(*ACK_COLUMNS, reply_order)


class _PhaseState:
    """Tracks the sessions in which one phase can still make requests, as ``[session_number, requests, streak]``.

    ``streak`` counts consecutive failures. Unless the phase is ``blocked``, an unlimited number of unused
    sessions implicitly follow the last one.
    """

    def __init__(self, budget: int, failure_limit: int) -> None:
        self.budget = budget
        self.failure_limit = failure_limit
        self.sessions = deque([[1, 0, 0]])
        self.blocked = False
        self.last_used = 0

    def wait_for(self, session_number: int) -> None:
        """Make ``session_number`` the earliest session for fresh entries; skipped ones stay open for the backlog."""
        self.sessions.extend(
            [number, 0, 0]
            for number in range(self.sessions[-1][0] + 1, session_number + 1)
        )

    def play(
        self, num_replies: int, ok: bool | None, num_entries: int, earliest: bool
    ) -> int:
        """Replay one entry, or ``num_entries`` failure-free entries, and return the number of replies consumed."""
        successes = num_entries if ok else 0
        consumed = self._spend(
            num_replies * num_entries - successes, False, earliest
        ) + self._spend(successes, True, earliest)
        if ok is None:
            self.blocked = True
            if earliest:
                self.sessions.clear()
            else:
                self.sessions.pop()
        return consumed

    def _spend(self, num_replies: int, ok: bool, earliest: bool) -> int:
        remaining = num_replies
        index = 0 if earliest else -1
        while remaining and self.sessions:
            session_number, requests, streak = self.sessions[index]
            consumed = min(
                remaining,
                self.budget - requests,
                remaining if ok else self.failure_limit - streak,
            )
            remaining = remaining - consumed
            requests = requests + consumed
            streak = 0 if ok else streak + consumed
            self.last_used = max(self.last_used, session_number)
            if requests < self.budget and streak < self.failure_limit:
                self.sessions[index] = [session_number, requests, streak]
            elif not self.blocked and session_number == self.sessions[-1][0]:
                self.sessions[index] = [session_number + 1, 0, 0]
            else:
                del self.sessions[index]
        return num_replies - remaining


class _SessionCounter:
    """Counts the sessions and consumed replies for one till.

    Entries are processed in id order. The result is exact because lower ids always go first within a session:
    each entry takes the first slot left free by lower ids, in a session no earlier than the one that
    stored it.
    """

    def __init__(self, budget: int, failure_limit: int) -> None:
        self.counts = dict.fromkeys(_LANES, 0)
        self.store = _PhaseState(budget, failure_limit)
        self.apply = _PhaseState(budget, failure_limit)

    def count(self, runs: Iterable[dict]) -> dict[str, int]:
        for run in runs:
            remaining = run["entries"]
            while remaining and (self.store if run["unsent"] else self.apply).sessions:
                remaining -= self._take(run, remaining)
        return {
            "sessions": max(self.store.last_used, self.apply.last_used),
            **self.counts,
        }

    def _take(self, run: dict, remaining: int) -> int:
        """Replay as many entries of a run as fit in one step, and return the number replayed."""
        failure_free = run["store_replies"] == bool(run["store_ok"]) and run[
            "apply_replies"
        ] == bool(run["apply_ok"])
        num_entries = remaining if failure_free else 1
        if not run["unsent"]:
            self.counts["backlog"] += self.apply.play(
                run["apply_replies"], run["apply_ok"], num_entries, earliest=True
            )
            return num_entries
        num_entries = min(num_entries, self.store.budget - self.store.sessions[0][1])
        self.counts["store"] += self.store.play(
            run["store_replies"], run["store_ok"], num_entries, earliest=True
        )
        if run["queued"] and not self.apply.blocked:
            self.apply.wait_for(self.store.last_used)
            self.counts["fresh"] += self.apply.play(
                run["apply_replies"], run["apply_ok"], num_entries, earliest=False
            )
        return num_entries
