"""Resolve the sync name that identifies each till to the service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.joins import skew_safe_join
from tillwire.operators.skew import number_block


def resolve_sources(tills: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each till's ``host`` and either its sync name (``pos_name``) or the ``error`` that prevents syncing.

    The name is the content of the first stored setting called ``catalog.name_setting``.
    """
    setting = F.get(
        F.filter(
            "resources", lambda resource: resource["name"] == catalog.name_setting
        ),
        0,
    )
    content = setting["content"]
    name = F.when(F.length(content) > 0, F.try_validate_utf8(content.cast("string")))
    error = (
        F.when(setting.isNull(), "missing")
        .when(content.isNull() | (F.length(content) == 0), "unset")
        .when(name.isNull(), "not_utf8")
    )
    return tills.select(
        "source_id", "host", name.alias("pos_name"), error.alias("error")
    )


def named_tills(tills: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``source_id``, ``pos_name`` and ``host`` for tills with a valid sync name."""
    return (
        resolve_sources(tills, catalog)
        .filter("pos_name IS NOT NULL")
        .select("source_id", "pos_name", "host")
    )


def get_unnamed_tills(tills: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``source_id``, ``host`` and ``error`` for tills without a valid sync name."""
    return resolve_sources(tills, catalog).filter("pos_name IS NULL").drop("pos_name")


def flag_duplicate_names(sources: DataFrame) -> DataFrame:
    """Add a ``name_shared`` flag for duplicate sync names, as the service cannot distinguish those tills."""
    duplicate_names = sources.groupBy("pos_name").count().filter("count > 1")
    joined = skew_safe_join(
        sources, duplicate_names, ["pos_name"], number_block("source_id"), "left"
    )
    return joined.select(
        *sources.columns, F.col("count").isNotNull().alias("name_shared")
    )


def with_till_identity(entries: DataFrame, till_identities: DataFrame) -> DataFrame:
    """Inner join log entries with ``till_identities`` to add each till's ``pos_name`` and ``host``."""
    return skew_safe_join(entries, till_identities, ["source_id"], number_block("id"))
