"""Read and write whole tables at a location: a directory of ``<name>.parquet`` tables or a JDBC URL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillwire.schemas import DECLARED_SCHEMAS
from tillwire.session import run_in_parallel
from tillwire.sources.folders import Folder

# Candidate partition columns for JDBC reads. Ids and sequence numbers come first, as they also split a large till.
_PARTITION_COLUMNS = ("id", "seq", "source_id")
# Writing up to this many files per task is cheaper than shuffling the whole table before the write.
_FILES_PER_TASK = 16


def is_database(location: str) -> bool:
    """Return whether ``location`` is a JDBC URL rather than a directory."""
    return location.startswith("jdbc:")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).limit(0)


def scan_table(
    spark: SparkSession,
    location: str,
    name: str,
    keys: Iterable[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table with its inferred schema and lowercase the column names.

    Raises:
        ValueError: if ``source_id`` or any column in ``keys`` is missing.
    """
    if is_database(location):
        df = scan_database(spark, location, name, options or {})
    else:
        df = spark.read.parquet(f"{location}/{name}.parquet")
    columns = [column.lower() for column in df.columns]
    require_keys(name, columns, ("source_id", *keys))
    return df if columns == df.columns else df.toDF(*columns)


def require_keys(name: str, columns: list[str], keys: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``keys`` that are missing from ``columns``."""
    if missing_keys := [key for key in keys if key not in columns]:
        raise ValueError(
            f"table {name} lacks the key column {', '.join(missing_keys)}; it has {', '.join(columns)}"
        )


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Zstandard-compressed Parquet. Till data is mostly hex keys, which Snappy cannot compress."""
    return df.write.option("compression", "zstd")


def write_table(
    df: DataFrame, location: str, name: str, options: Mapping[str, str] | None = None
) -> None:
    """Write a new table that ``scan_table`` can read. An existing table is never overwritten."""
    if is_database(location):
        df.write.jdbc(
            location, validate_sql_identifier(name), properties=dict(options or {})
        )
    else:
        zstd_writer(df).parquet(f"{location}/{name}.parquet")


def write_by_till(df: DataFrame, path: str, num_groups: int) -> None:
    """Write Parquet partitioned by ``till_group=<source_id mod num_groups>``, each file sorted by till and entry id.

    Most tills are tiny, so many share a partition to avoid small files. Reading one till scans a single partition
    and skips the other tills' row groups.
    """
    with_till_group = df.withColumn(
        "till_group", F.pmod("source_id", F.lit(num_groups))
    )
    if num_groups > _FILES_PER_TASK:
        # Rebalancing co-locates each group's rows and splits groups skewed by a large till across tasks.
        with_till_group = with_till_group.hint("rebalance", "till_group")
    sort_cols = [
        "till_group",
        "source_id",
        *(["id"] if ("id", "bigint") in df.dtypes else []),
    ]
    zstd_writer(with_till_group.sortWithinPartitions(*sort_cols)).partitionBy(
        "till_group"
    ).parquet(path)


def validate_sql_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def scan_database(
    spark: SparkSession, url: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table unmodified over parallel JDBC connections, range-partitioned on an integer column if possible."""
    defaults = {
        "preferTimestampNTZ": "true",
        "numPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.read.format("jdbc").options(
        **{**defaults, **options}, url=url, dbtable=validate_sql_identifier(name)
    )
    df = reader.load()
    integer_cols = {
        c.name.lower(): c.name
        for c in df.schema
        if isinstance(c.dataType, IntegralType)
    }
    partition_col = next(
        (
            integer_cols[column]
            for column in _PARTITION_COLUMNS
            if column in integer_cols
        ),
        None,
    )
    if (
        partition_col is None
        or "partitionColumn" in options
        or str(options.get("numPartitions")) == "1"
    ):
        return df
    lower_bound, upper_bound = df.agg(
        F.min(partition_col), F.max(partition_col)
    ).first()
    if lower_bound is None:
        return df
    return reader.options(
        partitionColumn=partition_col, lowerBound=lower_bound, upperBound=upper_bound
    ).load()


@dataclass(frozen=True)
class Source:
    """Reader for the input tables at one location, with declared schemas for the logs and feeds."""

    spark: SparkSession
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def has(self, name: str) -> bool:
        """Return whether the table exists. Database tables are always assumed to exist."""
        return is_database(self.location) or Folder(self.spark, self.location).has(
            f"{name}.parquet"
        )

    def scan(self, name: str, keys: Iterable[str] = ()) -> DataFrame:
        """Read a table with its inferred schema."""
        return scan_table(self.spark, self.location, name, keys, self.options)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to schema inference."""
        if name not in DECLARED_SCHEMAS:
            return self.scan(name)
        if is_database(self.location):
            return self.scan(name).to(StructType.fromDDL(DECLARED_SCHEMAS[name]))
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by name, inferring their schemas in parallel."""
        return dict(
            zip(names, run_in_parallel(self.spark, self.read, names), strict=True)
        )
