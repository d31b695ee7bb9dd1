from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_entry,
    session_conf,
    read_table_rows,
    table,
    values,
)
from tillwire.operators.joins import JoinProbe
from tillwire.plans.staging import stage_tables, get_till_table_keys
from tillwire.queries.common import CATALOG, read
from tillwire.queries.tables import scan_till_tables
from tillwire.reports.quality import profile_columns
from tillwire.sources.scratch import ScratchDir, new_shared_path
from tillwire.sources.tables import Source, scan_table, write_table
from tillwire.sources.warehouse import TOMBSTONE_COLUMN, Append, Replace, Upsert


def numbers(spark, *rows: tuple[int, str]):
    return spark.createDataFrame(rows, "source_id bigint, word string")


def test_staging_profiles_every_column(spark, odd_chain):
    expected = []
    for name in get_till_table_keys(CATALOG):
        rows = read_table_rows(odd_chain, name)
        for position, column in enumerate(rows[0], start=1):
            non_null_tills = [
                row["source_id"] for row in rows if row[column] is not None
            ]
            counts = {
                "n_rows": len(rows),
                "n_null": len(rows) - len(non_null_tills),
                "n_tills": len(set(non_null_tills)),
            }
            expected.append(
                {"dataset": name, "column_name": column, "position": position, **counts}
            )
    assert_same_rows(scan_till_tables(spark, odd_chain), expected)


def test_empty_staged_table_preserves_columns(warehouse_over):
    warehouse = warehouse_over()
    stage_tables(warehouse, {"taxlines": ["receipt"]})
    profile = values(
        profile_columns(warehouse.read("taxlines")),
        "position",
        "column_name",
        "n_rows",
        "n_null",
        "n_tills",
    )
    assert profile == [
        (position, name, 0, 0, 0)
        for position, name in enumerate(
            ["source_id", "receipt", "taxid", "base", "amount"], 1
        )
    ]


def test_staged_table_matches_source_and_till_filter_prunes_partitions(
    warehouse_over, odd_chain
):
    warehouse = warehouse_over(odd_chain)
    source_df = warehouse.read("ticketlines")
    stage_tables(warehouse, {"ticketlines": ["ticket", "line"]})
    assert warehouse.read("ticketlines").dtypes == source_df.dtypes
    assert_same_rows(warehouse.read("ticketlines"), source_df)

    till_df = warehouse.read("ticketlines", till=-6)
    assert_same_rows(till_df, source_df.filter("source_id = -6"))
    assert {
        Path(name).parent.name
        for (name,) in till_df.select(F.input_file_name()).collect()
    } == {"till_group=0"}


def test_scan_table_reports_missing_key_column(spark, odd_chain):
    with pytest.raises(ValueError, match="table taxlines lacks the key column id"):
        scan_table(spark, odd_chain, "taxlines", ["id"])


def test_jdbc_round_trip_with_embedded_database(spark, chain, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    inbox_df = read(spark, chain, "inbox")
    write_table(inbox_df.toDF(*map(str.upper, inbox_df.columns)), jdbc_url, "inbox")

    jdbc_df = Source(spark, jdbc_url, {"numPartitions": "3"}).read("inbox")
    assert jdbc_df.dtypes == inbox_df.dtypes and jdbc_df.rdd.getNumPartitions() == 3
    assert_same_rows(jdbc_df, inbox_df)
    with pytest.raises(AnalysisException):
        write_table(inbox_df, jdbc_url, "inbox")
    with pytest.raises(ValueError, match="not a plain table name"):
        scan_table(spark, jdbc_url, "inbox WHERE 1 = 1")


def test_failed_commit_publishes_no_tables(spark, warehouse_over):
    warehouse = warehouse_over()
    warehouse.commit(Replace("words", numbers(spark, (1, "old"))), progress={"job": 1})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("executor lost")).cast("string").alias("word")
    )
    with pytest.raises(Exception, match="executor lost"):
        warehouse.commit(
            Replace("words", numbers(spark, (1, "new"))),
            Replace("other", failing_df),
            progress={"job": 2},
        )
    reopened = warehouse.reopen()
    assert values(reopened.read("words"), "word") == [("old",)]
    assert (reopened.saved_tables, reopened.progress("job")) == (["words"], 1)


@pytest.mark.parametrize(
    ("column", "unfit"), [("lane", "lane int"), ("word", "word int")]
)
def test_append_rejects_incompatible_schema(spark, warehouse_over, column, unfit):
    warehouse = warehouse_over()
    words_df = numbers(spark, (1, "old"))
    warehouse.commit(Replace("words", words_df))
    with pytest.raises(ValueError, match=f"table words has no column {unfit}"):
        warehouse.commit(Append("words", words_df.withColumn(column, F.lit(4))))


def test_concurrent_commit_from_same_version_is_rejected(spark, warehouse_over):
    first_writer = warehouse_over()
    second_writer = first_writer.reopen()
    first_writer.commit(Replace("words", numbers(spark, (1, "first"))))
    with pytest.raises(FileExistsError):
        second_writer.commit(Replace("words", numbers(spark, (1, "second"))))
    assert values(second_writer.reopen().read("words"), "word") == [("first",)]


def test_compaction_preserves_upserts_and_appends(spark, warehouse_over):
    warehouse = warehouse_over(outbox=[make_entry(1), make_entry(2)])
    key = ["source_id", "id"]
    warehouse.commit(
        *warehouse.adopt("outbox", by_till=True),
        Upsert("outbox", table(spark, "outbox", [make_entry(1, status=0)]), key),
    )
    warehouse.commit(
        Append("outbox", table(spark, "outbox", [make_entry(3), make_entry(4)]))
    )
    warehouse.commit(
        Upsert(
            "outbox",
            table(spark, "outbox", [make_entry(1, status=1), make_entry(3, status=0)]),
            key,
        )
    )
    expected = [(1, 1), (2, None), (3, 0), (4, None)]
    segment_paths = warehouse.paths("outbox")
    assert (
        values(warehouse.read("outbox"), "id", "status") == expected
        and not warehouse.superseded_paths()
    )

    warehouse.compact()
    assert values(warehouse.reopen().read("outbox"), "id", "status") == expected
    assert (
        len(warehouse.paths("outbox")) == 1
        and warehouse.superseded_paths() == segment_paths
    )


def test_minor_compaction_preserves_tombstones_and_base_segment(spark, warehouse_over):
    warehouse, key = warehouse_over(), ["source_id"]
    warehouse.commit(
        Replace("words", numbers(spark, (1, "old"), (2, "old"), (3, "old"))),
        Append("words", numbers(spark, (4, "added"))),
        Append("words", numbers(spark, (5, "added"))),
        Upsert("words", numbers(spark, (1, "first"), (2, "first")), key),
        Upsert("words", numbers(spark, (1, "one"), (1, "of two")), key),
        Upsert(
            "words",
            numbers(spark, (2, None), (4, None)).withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            ),
            key,
        ),
    )
    base_path, *delta_paths = warehouse.paths("words")
    for _ in range(2):
        assert values(warehouse.read("words"), *key, "word") == [
            (1, "of two"),
            (1, "one"),
            (3, "old"),
            (5, "added"),
        ]
        warehouse.merge_new_pieces(more_than=1)
    assert (
        warehouse.version,
        warehouse.paths("words")[0],
        warehouse.superseded_paths(),
    ) == (2, base_path, delta_paths)


def test_join_probe_prefilters_every_segment_before_merging_upserts(
    spark, warehouse_over
):
    warehouse = warehouse_over(outbox=[make_entry(id) for id in range(50)])
    key = ["source_id", "id"]
    for status, ids in enumerate([(1, 2, 3), (2, 4)]):
        updates_df = table(
            spark, "outbox", [make_entry(id, status=status) for id in ids]
        )
        warehouse.commit(*warehouse.adopt("outbox"), Upsert("outbox", updates_df, key))
    probe = JoinProbe(
        table(spark, "outbox", [make_entry(1), make_entry(2), make_entry(9)]), key
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert values(warehouse.read("outbox", only=probe.narrow), "id", "status") == [
            (1, 0),
            (2, 1),
            (9, None),
        ]


def test_scratch_tables_are_written_to_shared_dir_and_cleaned_up(spark):
    shared_dir = new_shared_path(spark, "any").rsplit("/", 1)[0].removeprefix("file:")
    with ScratchDir(spark) as scratch:
        files = [
            Path(name.removeprefix("file://"))
            for name in scratch.keep(spark.range(3)).inputFiles()
        ]
        assert files and all(
            path.exists() and path.is_relative_to(shared_dir) for path in files
        )
    assert not any(path.exists() for path in files) and Path(shared_dir).exists()
