from __future__ import annotations

import gzip
from pathlib import Path

from tests.helpers import assert_same_rows, make_entry, till
from tillwire.operators.requests import build_store_requests
from tillwire.operators.rows import hydrate_changes
from tillwire.operators.tills import named_tills, with_till_identity
from tillwire.queries.common import CATALOG
from tillwire.sources.request_files import in_file_order
from tillwire.sources.warehouse import ReplaceRequests


def test_presorted_gzip_requests_match_uncompressed_output(
    warehouse_over, few_broadcasts
):
    warehouse = warehouse_over(
        tills=[till(1), till(2)],
        outbox=[
            make_entry(n * 7 % 600, key=f"r{n}", source_id=1 + n % 2)
            for n in range(600)
        ],
        receipts=[{"id": f"r{n}", "money": "kassa\né"} for n in range(500)],
    )
    entries = with_till_identity(
        warehouse.read("outbox"), named_tills(warehouse.read("tills"), CATALOG)
    )
    unsorted_requests, presorted_requests = (
        build_store_requests(
            hydrate_changes(
                entries, warehouse.read_all(CATALOG.datasets), CATALOG, arrange=sort_fn
            )
        )
        for sort_fn in (None, in_file_order)
    )
    warehouse.commit(
        ReplaceRequests("plain", unsorted_requests, by_till=True),
        ReplaceRequests(
            "small", presorted_requests, by_till=True, ordered=True, gzip=True
        ),
    )
    uncompressed, compressed = (
        b"".join(
            file.read_bytes()
            for file in sorted(Path(warehouse.root, name).rglob("part-*"))
        )
        for name in ("plain", "small")
    )
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 5
    )
    assert_same_rows(warehouse.read("small"), warehouse.read("plain"))
