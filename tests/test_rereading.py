"""Check that rereading tills shuffles only keys and typed rows, not full tables or payloads."""

from __future__ import annotations

from tests.helpers import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_entry,
    make_padding,
    values,
)
from tillwire.operators.rows import encode_rows, filter_entries_with_row_key
from tillwire.plans.rereading import reread_rows
from tillwire.queries.common import CATALOG
from tillwire.schemas import ROW_KEY
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import TOMBSTONE_COLUMN


def test_reread_rows_avoids_full_table_shuffle(
    spark, warehouse_over, few_broadcasts, tmp_path
):
    entry_ids, reread_tables = range(0, 2000, 4), {}
    warehouse = warehouse_over(
        outbox=[make_entry(n, "APP.PAYMENTS", f"p{n}") for n in entry_ids],
        payments=[{"id": f"p{n}", "note": make_padding(n)} for n in range(2000)],
    )
    with ScratchDir(spark) as scratch:
        inputs = (
            warehouse.read("outbox"),
            warehouse.read_all(["payments"]),
            CATALOG,
            scratch,
        )
        assert (
            measure_shuffle_bytes(
                spark, tmp_path, lambda: reread_tables.update(reread_rows(*inputs))
            )
            < 500_000
        )
        matched_rows = reread_tables["payments"].filter(f"{TOMBSTONE_COLUMN} IS NULL")
        assert values(matched_rows, "id", "note") == sorted(
            (f"p{n}", make_padding(n)) for n in entry_ids
        )


def test_encode_rows_with_extra_columns_matches_full_outer_join(warehouse_over):
    warehouse = warehouse_over(
        outbox=[make_entry(1, key="r1"), make_entry(2, key="gone")],
        receipts=[{"id": "r1"}, {"id": "r2"}],
    )
    tables = warehouse.read_all(CATALOG.datasets)
    entry_keys = filter_entries_with_row_key(warehouse.read("outbox"), CATALOG).select(
        *ROW_KEY, "id"
    )
    expected = entry_keys.join(encode_rows(tables, CATALOG), ROW_KEY, "full")
    assert_same_rows(encode_rows(tables, CATALOG, beside=entry_keys), expected)
