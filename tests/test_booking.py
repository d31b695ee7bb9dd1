from __future__ import annotations

import pytest

from tests.helpers import (
    measure_shuffle_bytes,
    make_entry,
    make_padding,
    make_reply,
    result,
    table,
    values,
)
from tillwire.plans.booking import book_replies


@pytest.mark.parametrize("rewrite", [True, False])
def test_late_replies_increment_attempts_and_duplicates_are_ignored(
    spark, warehouse_over, rewrite
):
    warehouse = warehouse_over(outbox=[make_entry(1), make_entry(2), make_entry(3)])
    first_batch = [
        make_reply(5, "apply", 1, result("1")),
        make_reply(6, "store", 2, result("0")),
        make_reply(7, "store", 3, None),
    ]
    second_batch = [
        make_reply(4, "store", 1, result("0")),
        make_reply(8, "apply", 2, {"error": "busy"}),
        make_reply(9, "store", 77, result("0")),
    ]

    book_replies(warehouse, table(spark, "service_replies", first_batch), rewrite)
    outbox_snapshot_df = warehouse.read("outbox")
    for _ in range(2):
        book_replies(
            warehouse,
            table(spark, "service_replies", first_batch + second_batch),
            rewrite,
        )
        assert values(warehouse.read("outbox"), "id", "status", "attempts") == [
            (1, 1, 2),
            (2, -1, 2),
            (3, None, 0),
        ]
        assert values(warehouse.read("quarantined_replies"), "seq", "reason") == [
            (7, "transport_failure"),
            (9, "no_entry"),
        ]
    assert values(outbox_snapshot_df, "id", "status", "attempts") == [
        (1, 1, 1),
        (2, 0, 1),
        (3, None, 0),
    ]


def test_large_batch_shuffles_only_matched_entries(
    spark, warehouse_over, few_broadcasts, tmp_path
):
    matched_ids = range(0, 2000, 10)
    warehouse = warehouse_over(
        outbox=[
            make_entry(n, msg=None if n in matched_ids else make_padding(n))
            for n in range(2000)
        ],
        service_replies=[
            make_reply(n, "store", n, result("0")) for n in [*matched_ids, 5000]
        ],
    )
    replies_df = warehouse.read("service_replies")
    assert (
        measure_shuffle_bytes(
            spark, tmp_path, lambda: book_replies(warehouse, replies_df, rewrite=False)
        )
        < 500_000
    )
    book_replies(warehouse, replies_df, rewrite=False)
    assert values(warehouse.read("outbox"), "id", "attempts") == [
        (n, int(n in matched_ids)) for n in range(2000)
    ]
    assert values(warehouse.read("quarantined_replies"), "seq", "reason") == [
        (5000, "no_entry")
    ]
