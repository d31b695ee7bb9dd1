"""Request delivery: strictly ordered within a till, and parallel across tills.

Whether a till sends its next request depends on the previous reply, so this step runs as a loop
on the executors. The request budget limits the input per till. Selecting and building requests
upstream, and recording replies downstream, are DataFrame operations.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwire.operators.replies import get_reply_outcomes, stop_reason
from tillwire.operators.skew import (
    agg_preceding,
    top_n_per_group,
    add_row_numbers,
    running,
)
from tillwire.session import register_pickle_by_value, get_shuffle_partitions
from tillwire.sources.scratch import checkpoint
from tillwire.sources.service import Reply, Request, Service

REQUEST_LOG_SCHEMA = """
    source_id bigint, phase string, request_no bigint, entry_id bigint, request string, content_type string,
    body string, replied_at timestamp_ntz, reply_seq bigint, ok boolean, streak bigint
"""

_INTEGER_PATTERN = re.compile(r" *(-?)0*([0-9]{1,10}) *")
_TIMESTAMP_PATTERN = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_LOG_BATCH_ROWS = 2000


def deliver_requests(
    requests: DataFrame,
    phase: str,
    service: Service,
    budget: int | None,
    failure_limit: int,
) -> DataFrame:
    """Send each till's requests in ``id`` order and return one ``REQUEST_LOG_SCHEMA`` row per attempt.

    A request is retried until a reply dequeues it. A till stops when its queue is empty,
    after ``budget`` attempts, or after ``failure_limit`` consecutive failures.

    Requests are sent each time the result is evaluated, so save it before reading it twice. A retried
    task resends its tills' requests from the beginning, so delivery is at-least-once.

    Args:
        requests: ``source_id``, ``id`` (null for a poll) and ``request``; at most ``budget`` rows per till.
            To resume a phase, include the till's ``made`` (attempts so far) and ``streak`` (consecutive failures).
        budget: maximum attempts per till. If None, queues of any length are streamed, one till at a time per task.
    """
    spark = requests.sparkSession
    if (
        service.live
        and spark.sparkContext.getConf().get("spark.speculation", "false").lower()
        == "true"
    ):
        raise ValueError(
            "turn spark.speculation off: two copies of a task would send a till's requests at once"
        )
    queues = requests.select(
        "source_id",
        "id",
        "request",
        *sorted({"made", "streak"} & set(requests.columns)),
    )
    if budget is None:
        service, budget = replace(service, connections=1), sys.maxsize
    if service.prepare:
        queues = service.prepare(
            queues, phase, budget if phase == "poll" else min(budget, failure_limit)
        )
    # Drop ``prepare`` before the service is serialized to the executors, since it may reference a DataFrame.
    sender = replace(service, prepare=None)
    schema = to_arrow_schema(StructType.fromDDL(REQUEST_LOG_SCHEMA))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        till_queues = (queue for _, queue in groupby(rows, itemgetter("source_id")))
        till_queues = map(list, till_queues) if sender.connections > 1 else till_queues
        logs = (
            _drain_queue(queue, phase, sender, budget, failure_limit)
            for queue in till_queues
        )
        for log_rows in batched(
            _drain_concurrently(logs, sender.connections), _LOG_BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*log_rows, strict=True)), schema=schema)

    register_pickle_by_value()
    # The tasks are network-bound, so parallelism must not shrink with the data size. Partition by a hash: if the input
    # is already shuffled by ``source_id``, Spark would skip a repartition on it and coalesce the small partitions.
    partitioned = queues.repartition(
        get_shuffle_partitions(spark), F.xxhash64("source_id")
    )
    return partitioned.sortWithinPartitions("source_id", "id").mapInArrow(
        send_partition, REQUEST_LOG_SCHEMA
    )


def _drain_concurrently(
    logs: Iterable[Iterator[tuple]], max_workers: int
) -> Iterator[tuple]:
    """Yield the rows of all per-till ``logs``, consuming up to ``max_workers`` at a time with no further read-ahead."""
    if max_workers == 1:
        yield from chain.from_iterable(logs)
        return
    with ThreadPoolExecutor(max_workers) as pool:
        in_flight: set[Future] = set()
        for log in logs:
            in_flight.add(pool.submit(list, log))
            if len(in_flight) == max_workers:
                finished, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                yield from chain.from_iterable(map(Future.result, finished))
        yield from chain.from_iterable(map(Future.result, in_flight))


def _drain_queue(
    queue: Iterable[dict], phase: str, service: Service, budget: int, failure_limit: int
) -> Iterator[tuple]:
    """Send one till's queued requests, yielding one request log row per attempt."""
    attempts = failure_streak = None
    for row in queue:
        if attempts is None:
            attempts = row.get("made", 0)
            failure_streak = row.get("streak", 0)
        source_id = row["source_id"]
        entry_id = row["id"]
        payload = row["request"]
        for repeat in count():
            reply = (
                service.send(
                    Request(
                        source_id, phase, entry_id, payload, repeat, row.get("context")
                    )
                )
                or Reply()
            )
            replied_at = reply.replied_at or (
                datetime.now(UTC).replace(tzinfo=None) if service.live else None
            )
            ok, should_dequeue = classify_reply(phase, reply)
            attempts = attempts + 1
            failure_streak = 0 if ok else failure_streak + 1
            yield source_id, phase, attempts, entry_id, payload, reply.content_type, reply.body, replied_at, reply.seq, ok, failure_streak
            if attempts >= budget or failure_streak >= failure_limit:
                return
            if should_dequeue:
                break


def classify_reply(phase: str, reply: Reply) -> tuple[bool, bool]:
    """Return whether the reply is a success and whether its request should be dequeued.

    Mirrors the parts of ``classify_replies`` and ``classify_acks`` that the send loop needs immediately.
    """
    body = _parse_reply_body(reply)
    if body is None:
        return False, False
    if phase in ("poll", "receipt"):
        return True, phase == "receipt" or body.get("item") is None
    result = body.get("resultItem") or {}
    state = str(result.get("STATE"))
    applied_date = result.get("APPLIED_DATE")
    state_match = _INTEGER_PATTERN.fullmatch(state)
    if not (
        state_match
        and -(2**31) <= (status := int(state_match[1] + state_match[2])) < 2**31
    ):
        return False, False
    ok = state == "1" or (state == "0" and phase == "store")
    if (
        (ok or phase == "apply")
        and applied_date not in (None, "")
        and not _is_valid_timestamp(str(applied_date))
    ):
        return False, False
    return ok, phase == "store" or status > 0


def _parse_reply_body(reply: Reply) -> dict | None:
    """Parse the reply's JSON body, returning None if it is invalid or reports an error."""
    if "application/json" not in (reply.content_type or ""):
        return None
    try:
        # Preserve numbers as their original text. int() rejects NaN and Infinity, which are not valid JSON.
        body = json.loads(
            reply.body or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
    is_well_formed = isinstance(body, dict) and isinstance(
        body.get("resultItem"), dict | None
    )
    return body if is_well_formed and body.get("error") is None else None


def _is_valid_timestamp(text: str) -> bool:
    try:
        return bool(_TIMESTAMP_PATTERN.fullmatch(text) and datetime.fromisoformat(text))
    except ValueError:
        return False


def make_replay_service(replies: DataFrame) -> Service:
    """Create a stub service that replays recorded replies, for dry runs and analysis of past sessions.

    The n-th request for an entry gets the n-th reply recorded for that till, entry and phase. The n-th poll
    or receipt gets the till's n-th poll reply. Once the recordings are exhausted, requests get no reply.
    """
    return Service(_replay_reply, partial(_attach_recordings, replies), live=False)


def _replay_reply(request: Request) -> Reply | None:
    recorded = request.context or ()
    return Reply(**recorded[request.repeat]) if request.repeat < len(recorded) else None


def _attach_recordings(
    replies: DataFrame, requests: DataFrame, phase: str, depth: int
) -> DataFrame:
    """Join each request to its first ``depth`` recorded replies, the most it can consume."""
    fields = ["seq", "content_type", "body", "replied_at"]
    if phase == "receipt":
        # Each success delivers one receipt, so the count of preceding successes identifies a reply's receipt.
        join_keys = ["source_id", "turn"]
        polls = get_reply_outcomes(replies.where("phase = 'poll'"), *fields[1:], "ok")
        with_counts = running(
            checkpoint(polls),
            ["source_id"],
            ["seq"],
            successes=agg_preceding(F.sum, F.col("ok").cast("int")),
        )
        recorded = with_counts.selectExpr("source_id", "successes + 1 AS turn", *fields)
        requests = add_row_numbers(requests, ["source_id"], ["id"], "turn")
    else:
        join_keys = ["source_id"] if phase == "poll" else ["source_id", "id"]
        phase_replies = replies.where(F.col("phase") == phase).withColumnRenamed(
            "entry_id", "id"
        )
        recorded = phase_replies.select(*join_keys, *fields).distinct()
    first_replies = top_n_per_group(recorded, join_keys, "seq", depth, "place")
    recordings = first_replies.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("context")
    )
    return requests.join(recordings, join_keys, "left")


def summarize_phase_outcomes(
    log: DataFrame,
    named_tills: DataFrame,
    phases: list[str],
    budget: int,
    failure_limit: int,
) -> DataFrame:
    """Return one session's request count, success count and stop reason per named till and phase."""
    totals = log.groupBy("source_id", "phase").agg(
        F.count("*").alias("requests"),
        F.count_if("ok").alias("succeeded"),
        F.max("streak").alias("streak"),
    )
    till_phases = named_tills.select(
        "source_id", F.explode(F.lit(phases)).alias("phase")
    )
    reason = F.coalesce(
        stop_reason(F.col("requests"), F.col("streak"), budget, failure_limit),
        F.lit("drained"),
    )
    outcomes = till_phases.join(totals, ["source_id", "phase"], "left").fillna(
        0, ["requests", "succeeded"]
    )
    return outcomes.withColumn("stop_reason", reason).drop("streak")
