"""Job settings and their TOML loader."""

from __future__ import annotations

import logging
import tomllib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from tillwire.catalog import (
    POINT_OF_SALE,
    Catalog,
    ChildLink,
    InboundTarget,
    ParentLink,
    TableSpec,
)
from tillwire.sources.till_databases import TillDatabase

log = logging.getLogger(__name__)

# Minimum allowed value for each numeric setting.
_MINIMUMS = {
    "request_budget": 1,
    "failure_limit": 1,
    "retention_days": 0,
    "till_groups": 1,
    "service_timeout": 1,
    "service_connections": 1,
    "reader_grace_hours": 0,
}


@dataclass(frozen=True)
class Settings:
    """Job configuration.

    Attributes:
        source: the directory or JDBC URL of the read-only input tables.
        source_options: additional options for Spark's JDBC reader, such as the user.
        till_databases: the locations of the tills' own tables, for onboard, refresh and write-back. Database
            connections use ``source_options``.
        warehouse: the shared directory that jobs write their tables to.
        till_groups: the number of partitions that tills are assigned to in a partitioned table.
        request_budget: the maximum number of requests per till in one phase of one session.
        failure_limit: the number of consecutive failures that ends a phase.
        retention_days: how long a till retains delivered sales.
        as_of: a fixed timestamp used instead of the current time for new entries and retention.
        service_url: the URL of the central service; if unset, recorded replies are replayed.
        service_timeout: the request timeout in seconds.
        service_connections: the number of tills each task sends requests for concurrently.
        service_headers: additional HTTP headers for every request.
        backfill_table: the tracked table whose existing rows the backfill command enqueues.
        backfill_where: a SQL predicate that filters the rows to backfill.
        landing: the directory whose ``change_feed`` and ``service_replies`` subdirectories the streams watch.
        trigger_interval: how often a stream polls for new files, such as ``1 minute``. If unset, it processes
            the available files and stops.
        reader_grace_hours: how long a stream retains a table version that it wrote and then replaced, so that
            reports still reading it can finish.
        catalog: the tracked tables.
    """

    source: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    till_databases: tuple[TillDatabase, ...] = ()
    warehouse: str | None = None
    till_groups: int = 8
    request_budget: int = 100
    failure_limit: int = 10
    retention_days: int = 100
    as_of: datetime | None = None
    service_url: str | None = None
    service_timeout: int = 30
    service_connections: int = 1
    service_headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    backfill_table: str | None = None
    backfill_where: str = "true"
    landing: str | None = None
    trigger_interval: str | None = None
    reader_grace_hours: int = 24
    catalog: Catalog = POINT_OF_SALE

    @property
    def now(self) -> datetime:
        return self.as_of or datetime.now(UTC).replace(tzinfo=None)


def load_settings(
    path: str | None = None, overrides: Mapping[str, Any] | None = None
) -> Settings:
    """Load settings from an optional TOML file and apply ``overrides``.

    A missing or invalid numeric setting falls back to its default, so that a typo does not stop
    an unattended run. An unknown setting raises ``ValueError``.
    """
    values = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    values.update(overrides or {})
    if unknown := sorted(set(values) - {setting.name for setting in fields(Settings)}):
        raise ValueError(f"unknown settings: {', '.join(unknown)}")
    for name in _MINIMUMS.keys() & values.keys():
        values[name] = _parse_int_setting(name, values[name])
    if "as_of" in values:
        values["as_of"] = datetime.fromisoformat(str(values["as_of"]))
    if "till_databases" in values:
        values["till_databases"] = _parse_till_databases(values["till_databases"])
    if "catalog" in values:
        values["catalog"] = _parse_catalog(values["catalog"])
    return Settings(**values)


def _parse_int_setting(name: str, value: Any) -> int:
    text = str(value).strip()
    if text.isdecimal() and int(text) >= _MINIMUMS[name]:
        return int(text)
    default = getattr(Settings, name)
    log.warning("%s = %r is not valid; using %d", name, value, default)
    return default


def _parse_till_databases(sections: list[dict]) -> tuple[TillDatabase, ...]:
    tills = tuple(
        TillDatabase(**{"source_id": None, **section}) for section in sections
    )
    if duplicate_ids := [
        str(source_id)
        for source_id, count in Counter(till.source_id for till in tills).items()
        if count > 1
    ]:
        raise ValueError(
            f"till_databases lists till {', '.join(duplicate_ids)} more than once"
        )
    return tills


def _parse_catalog(section: Mapping[str, Any]) -> Catalog:
    """Return the point-of-sale catalog with the overrides in ``section`` applied."""
    overrides = dict(section)
    if "tables" in overrides:
        overrides["tables"] = tuple(
            _parse_table_spec(**table) for table in overrides["tables"]
        )
    if "inbound" in overrides:
        inbound = overrides["inbound"]
        overrides["inbound"] = InboundTarget(
            **{**inbound, "columns": tuple(inbound["columns"])}
        )
    if "private_columns" in overrides:
        overrides["private_columns"] = tuple(overrides["private_columns"])
    return replace(POINT_OF_SALE, **overrides)


def _parse_table_spec(
    keys: list[str], parent: dict | None = None, children: tuple = (), **kwargs: Any
) -> TableSpec:
    return TableSpec(
        keys=tuple(keys),
        parent=ParentLink(**parent) if parent else None,
        children=tuple(ChildLink(**link) for link in children),
        **kwargs,
    )
