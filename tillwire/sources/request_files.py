"""Read and write requests as UTF-8 JSON Lines, partitioned by ``source_id`` when their order matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwire.session import default_conf, get_shuffle_partitions

# Gzip is not splittable (one task reads each file), so cap the file size for large tills.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}


def in_file_order(entries: DataFrame) -> DataFrame:
    """Range-partition and sort entries by till and id, so a large till's file names sort in id order.

    Sampling the range boundaries recomputes ``entries`` from their last shuffle.
    """
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    return entries.repartitionByRange(
        num_partitions, "source_id", "id"
    ).sortWithinPartitions("source_id", "id")


def write_request_files(
    requests: DataFrame,
    path: str,
    by_till: bool = True,
    ordered: bool = False,
    gzip: bool = False,
) -> None:
    """Write the ``request`` column as text files.

    Args:
        by_till: partition the output by till and sort it by ``id``.
        ordered: whether the rows have already been sorted with ``in_file_order``.
        gzip: compress the files. ``read_request_files`` reads both compressed and uncompressed files.
    """
    options = _GZIP_OPTIONS if gzip else {}
    if not by_till:
        requests.select("request").write.options(**options).text(path)
        return
    requests = requests if ordered else in_file_order(requests)
    requests.select("source_id", "request").write.options(**options).partitionBy(
        "source_id"
    ).text(path)


def read_request_files(
    spark: SparkSession, *paths: str, base_path: str | None = None
) -> DataFrame:
    """Read one row per line, with the raw ``request`` and its ``source_id`` partition value (null if unpartitioned).

    Reading multiple ``paths`` requires their common ``base_path``.
    """
    # By default, partition discovery launches one task per till just to list its directory.
    with default_conf(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
                spark
            )
        },
    ):
        lines = spark.read.option("basePath", base_path or paths[0]).text(list(paths))
    source_id_expr = "source_id" if "source_id" in lines.columns else "NULL"
    return lines.selectExpr(
        f"bigint({source_id_expr}) AS source_id", "value AS request"
    )
