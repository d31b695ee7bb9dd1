"""Read landing files as a stream and start streaming queries that update warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwire.plans.purge import finish_purge
from tillwire.schemas import DECLARED_SCHEMAS
from tillwire.session import default_conf, get_shuffle_partitions
from tillwire.settings import Settings
from tillwire.sources.scratch import temporary_checkpoints
from tillwire.sources.warehouse import Warehouse

# Every micro-batch adds a segment to its tables. Above this count, compacting is cheaper than reading them separately.
MAX_SEGMENTS = 100

# State is unbounded without a watermark, so keep it on executor disks rather than on the heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, table: str, folder: str, max_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``.

    ``max_bytes`` limits the micro-batch size, which also bounds how many duplicates of a row a stateful task receives.
    """
    reader = spark.readStream.schema(DECLARED_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    ).parquet(folder)


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``batch_handler``, resuming from the named checkpoint.

    Streams that share a ``warehouse`` hold a lock for each micro-batch, so they cannot overwrite each other's writes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.turn(), temporary_checkpoints(warehouse.spark):
            finish_purge(warehouse, settings)
            batch_handler(batch_df)
            warehouse.merge_new_pieces(more_than=MAX_SEGMENTS)
            warehouse.own_versions.remove_replaced(
                timedelta(hours=settings.reader_grace_hours)
            )

    spark = df.sparkSession
    interval = settings.trigger_interval
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{warehouse.root}/_checkpoints/{checkpoint_name}"
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with default_conf(
        spark,
        {**_STATE_CONF, "spark.sql.shuffle.partitions": get_shuffle_partitions(spark)},
    ):
        return writer.start()
