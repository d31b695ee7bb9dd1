"""Check that end-to-end jobs keep shuffle volume low, even when no table is small enough to broadcast."""

from __future__ import annotations

from tests.helpers import (
    NOON,
    measure_shuffle_bytes,
    change,
    make_entry,
    make_padding,
    make_reply,
    result,
    values,
)
from tillwire.catalog import PAYMENTS
from tillwire.plans.commands import NIGHTLY_COMMANDS, run_commands
from tillwire.plans.purge import purge
from tillwire.queries.common import SETTINGS


def make_sales_tables(delivered: int) -> dict[str, list[dict]]:
    """Build 2,000 padded payments with outbox entries; the first `delivered` are delivered and past retention."""
    return {
        "outbox": [
            make_entry(
                n,
                PAYMENTS,
                f"p{n}",
                status=1 if n < delivered else None,
                updated_at=NOON,
                msg=make_padding(-n),
            )
            for n in range(2000)
        ],
        "payments": [{"id": f"p{n}", "note": make_padding(n)} for n in range(2000)],
    }


def test_nightly_commands_avoid_full_table_shuffle(
    spark, warehouse_over, few_broadcasts, tmp_path
):
    warehouse = warehouse_over(
        **make_sales_tables(delivered=1000),
        service_replies=[
            make_reply(n, "apply", n, result("1")) for n in range(0, 2000, 40)
        ],
        change_feed=[
            change(n, PAYMENTS, "U", {"ID": f"p{n}"}) for n in range(1, 1000, 10)
        ],
    )
    assert (
        measure_shuffle_bytes(
            spark, tmp_path, lambda: run_commands(warehouse, SETTINGS, NIGHTLY_COMMANDS)
        )
        < 1_000_000
    )
    assert (
        warehouse.read("outbox").count()
        == warehouse.read("payments").count()
        == 1000 - 25 + 100
    )


def test_resumed_purge_validates_plan_without_shuffling_it(
    spark, warehouse_over, few_broadcasts, tmp_path
):
    outbox = [
        make_entry(
            n,
            PAYMENTS,
            make_padding(n),
            status=1 if n < 1500 else None,
            updated_at=NOON,
        )
        for n in range(2000)
    ]
    warehouse = warehouse_over(outbox=outbox, payments=[{"id": make_padding(1499)}])
    purge(warehouse, SETTINGS, stop_after=SETTINGS.catalog.datasets[0])
    restarted = warehouse.reopen()
    assert (
        measure_shuffle_bytes(spark, tmp_path, lambda: purge(restarted, SETTINGS))
        < 500_000
    )
    assert values(restarted.read("outbox"), "id") == [(n,) for n in range(1500, 2000)]


def test_purge_shuffles_only_keys(spark, warehouse_over, few_broadcasts, tmp_path):
    tables = make_sales_tables(delivered=1000)
    tables["outbox"] += [make_entry(-n, key=f"r{n}", status=1) for n in range(1, 500)]
    warehouse = warehouse_over(
        **tables,
        taxlines=[
            {"receipt": f"r{n // 2}", "taxid": make_padding(n)} for n in range(2000)
        ],
    )
    assert (
        measure_shuffle_bytes(spark, tmp_path, lambda: purge(warehouse, SETTINGS))
        < 500_000
    )
    assert values(warehouse.read("outbox"), "id") == [(n,) for n in range(1000, 2000)]
    assert values(warehouse.read("payments"), "id", "note") == [
        (f"p{n}", make_padding(n)) for n in range(1000, 2000)
    ]
    assert values(warehouse.read("taxlines"), "taxid") == sorted(
        (make_padding(n),) for n in [0, 1, *range(1000, 2000)]
    )
