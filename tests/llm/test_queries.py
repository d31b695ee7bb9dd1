from __future__ import annotations

import duckdb
import pytest

from tests.helpers import assert_same_rows, get_query_plan
from tillwire.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.remaining_lines, queries.LINE_DEDUP_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.exact_copies, queries.EXACT_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
        )
    assert_same_rows(
        query(spark, corpus), connection.sql(statement).to_arrow_table().to_pylist()
    )


def test_packing_prunes_columns_and_avoids_shuffle(spark, corpus):
    plan = get_query_plan(queries.packed_sequences(spark, corpus))
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )
