"""Sequential reference implementation of sync sessions, used to validate the Spark jobs.

Replies are decoded by DuckDB to keep this implementation independent of the code under test.
"""

from __future__ import annotations

from collections import defaultdict, deque

from tests.helpers import run_duckdb_query, read_table_rows
from tillwire.queries.common import prepend_shared_ctes

_PENDING_PREDICATES = {
    "store": lambda status: status is None,
    "apply": lambda status: status is not None and status <= 0,
}


def shared(data_dir: str, cte_name: str, order_by: str = "source_id") -> list[dict]:
    return run_duckdb_query(
        data_dir,
        prepend_shared_ctes(f"-- with: {cte_name}\nSELECT * FROM {cte_name}\n")
        + f" ORDER BY {order_by}",
    )


def assert_consecutive_entry_ids(data_dir: str, entries: list[dict]) -> None:
    """Assert that each till's new entry IDs continue from its previous maximum with no gaps or duplicates."""
    last_ids = {
        row["source_id"]: row["last_id"] for row in shared(data_dir, "last_ids")
    }
    offsets_by_till = defaultdict(list)
    for row in entries:
        offsets_by_till[row["source_id"]].append(
            row["id"] - last_ids.get(row["source_id"], 0)
        )
    assert offsets_by_till and all(
        sorted(offsets) == list(range(1, len(offsets) + 1))
        for offsets in offsets_by_till.values()
    )


class TillSimulator:
    """Simulate sync sessions, tracking each till's outbox and unconsumed recorded replies."""

    def __init__(self, data_dir: str, budget: int, failure_limit: int) -> None:
        self.budget = budget
        self.failure_limit = failure_limit
        self.named = [row["source_id"] for row in shared(data_dir, "named_tills")]
        self.outbox = sorted(
            read_table_rows(data_dir, "outbox"), key=lambda row: row["id"]
        )
        self.entries = defaultdict(list)
        for row in self.outbox:
            self.entries[row["source_id"]].append(row)
        self.recorded = defaultdict(deque)
        for ack in shared(data_dir, "acks", "seq"):
            self.recorded[ack["source_id"], ack["phase"], ack["entry_id"]].append(ack)
        for poll in shared(data_dir, "polls", "seq"):
            self.recorded[poll["source_id"], "poll", None].append(
                {**poll, "ok": poll["outcome"] != "error"}
            )

    def queue(self, source_id: int, phase: str) -> list[dict]:
        return [
            row
            for row in self.entries[source_id]
            if _PENDING_PREDICATES[phase](row["status"])
        ]

    def run_phase(self, source_id: int, phase: str) -> list[dict]:
        """Simulate one phase for a till and return the request log."""
        log, consecutive_failures = [], 0
        while len(log) < self.budget and consecutive_failures < self.failure_limit:
            queue = [{"id": None}] if phase == "poll" else self.queue(source_id, phase)
            if not queue:
                break
            head = queue[0]
            remaining_replies = self.recorded[source_id, phase, head["id"]]
            reply = (
                remaining_replies.popleft()
                if remaining_replies
                else {"seq": None, "ok": False}
            )
            consecutive_failures = 0 if reply["ok"] else consecutive_failures + 1
            request = {
                "source_id": source_id,
                "phase": phase,
                "request_no": len(log) + 1,
                "entry_id": head["id"],
            }
            log.append(
                {
                    **request,
                    "reply_seq": reply["seq"],
                    "ok": reply["ok"],
                    "streak": consecutive_failures,
                }
            )
            if reply.get("booked"):
                head.update(
                    {name: reply[name] for name in ("status", "msg", "applied_at")}
                )
                head.update(
                    attempts=head["attempts"] + 1, updated_at=reply["replied_at"]
                )
            if reply.get("outcome") == "empty":
                break
        return log

    def run_session(self) -> list[dict]:
        return [
            request
            for source_id in self.named
            for phase in ("poll", "store", "apply")
            for request in self.run_phase(source_id, phase)
        ]

    def drain(self, source_id: int) -> dict:
        sessions = replies_used = 0
        while reply_count := sum(
            request["reply_seq"] is not None
            for phase in _PENDING_PREDICATES
            for request in self.run_phase(source_id, phase)
        ):
            sessions = sessions + 1
            replies_used = replies_used + reply_count
        unsent, unapplied = (
            len(self.queue(source_id, phase)) for phase in _PENDING_PREDICATES
        )
        backlog = {
            "unsent": unsent,
            "unapplied": unapplied,
            "drained": unsent + unapplied == 0,
        }
        return {
            "source_id": source_id,
            "sessions": sessions,
            "replies_used": replies_used,
            **backlog,
        }
