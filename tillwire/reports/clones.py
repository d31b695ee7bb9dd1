"""Detect cloned tills, whose database began as a copy of another till's and which the service could confuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.components import connected_components
from tillwire.operators.joins import salted_join
from tillwire.operators.rows import union_all
from tillwire.operators.tills import named_tills
from tillwire.sources.scratch import ScratchDir, checkpoint


def cloned_tills(
    tills: DataFrame, receipts: DataFrame, payments: DataFrame, catalog: Catalog
) -> DataFrame:
    """Group tills that share a receipt id, payment id or sync name, directly or transitively.

    Returns one row per grouped till with ``group_id`` (the group's minimum till id), ``group_size``,
    ``shared_receipts`` and ``shared_payments``. Each till is linked only to the minimum till id for a shared key,
    so the number of edges grows linearly rather than quadratically with the tills sharing that key.
    """
    sync_names = named_tills(tills, catalog).withColumnRenamed("pos_name", "id")
    dfs_by_kind = {"receipts": receipts, "payments": payments, "names": sync_names}
    till_keys = union_all(
        df.select("source_id", F.lit(kind).alias("kind"), "id")
        for kind, df in dfs_by_kind.items()
    )
    till_bounds = till_keys.groupBy("kind", "id").agg(
        F.min("source_id").alias("lowest"), F.max("source_id").alias("highest")
    )
    with ScratchDir(tills.sparkSession) as scratch:
        shared_keys = salted_join(
            till_keys,
            scratch.keep(till_bounds.filter("lowest < highest")),
            ["kind", "id"],
            "source_id",
        )
        edges = checkpoint(shared_keys.groupBy("source_id", "lowest", "kind").count())
    members = connected_components(edges, "source_id", "lowest").toDF(
        "source_id", "group_id"
    )
    group_sizes = checkpoint(
        members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    count_aggs = (
        F.expr(f"sum(if(kind = '{kind}', count, 0)) AS shared_{kind}")
        for kind in ("receipts", "payments")
    )
    members_with_size = salted_join(members, group_sizes, ["group_id"], "source_id")
    return members_with_size.join(
        edges.groupBy("source_id").agg(*count_aggs), "source_id"
    )
