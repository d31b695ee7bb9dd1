"""Catalog of the synced tables, their keys and their parent-child relationships.

Table and column names from incoming data are only looked up here; they are never interpolated into SQL.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ParentLink:
    """A foreign key: ``column`` references the parent row in the tracked ``table``."""

    table: str
    column: str


@dataclass(frozen=True)
class ChildLink:
    """An untracked child ``dataset`` whose foreign key ``column`` references a tracked row."""

    dataset: str
    column: str


@dataclass(frozen=True)
class TableSpec:
    """A table whose changes are captured and delivered.

    Attributes:
        name: the table's name in the change feed, the outbox and requests.
        dataset: the stored table that holds its current rows.
        keys: a single key column, or a two-column composite key whose second column is a line number.
        as_images: whether the dataset is shared by several tables and stores each row as a JSON image, in the
            columns ``table_name``, ``row_key`` and ``image``.
        parent: the foreign key to its tracked parent table.
        children: untracked child datasets that purges cascade to.
    """

    name: str
    dataset: str
    keys: tuple[str, ...]
    as_images: bool = False
    parent: ParentLink | None = None
    children: tuple[ChildLink, ...] = ()

    def __post_init__(self) -> None:
        if not 1 <= len(self.keys) <= (1 if self.as_images else 2):
            raise ValueError(
                f"{self.name} needs one key column, or two if it has a dataset of its own"
            )


@dataclass(frozen=True)
class InboundTarget:
    """The target table for inbound changes from head office.

    Attributes:
        name: the table's name in inbound messages.
        dataset: the stored table that holds its rows.
        key: the name of its key column in messages.
        columns: the columns that a message may set; their types come from the dataset's schema.
        current_flag: the boolean column that flags current rows, if the dataset also holds a snapshot.
    """

    name: str
    dataset: str
    key: str
    columns: tuple[str, ...]
    current_flag: str | None = None

    @property
    def row_key(self) -> list[str]:
        """The columns that identify a current row in the dataset."""
        return ["source_id", self.key.lower()]


@dataclass(frozen=True)
class Catalog:
    """Metadata about the till databases, used by the operators.

    Attributes:
        tables: the tracked tables, parents before their children.
        closing_table: the table whose insert completes a sale.
        inbound: the target of changes from head office.
        sync_account: the database account of the sync process, whose writes are not replicated back.
        private_columns: columns that are excluded from outbound data.
        name_setting: the stored setting that holds a till's sync name.
    """

    tables: tuple[TableSpec, ...]
    closing_table: str
    inbound: InboundTarget
    sync_account: str
    private_columns: tuple[str, ...]
    name_setting: str

    def table(self, name: str) -> TableSpec:
        for spec in self.tables:
            if spec.name == name:
                return spec
        raise ValueError(f"{name} is not a tracked table")

    def tables_in(self, dataset: str) -> list[TableSpec]:
        return [spec for spec in self.tables if spec.dataset == dataset]

    @property
    def datasets(self) -> list[str]:
        """The stored tables that hold tracked rows."""
        return list(dict.fromkeys(spec.dataset for spec in self.tables))

    @property
    def child_datasets(self) -> list[str]:
        """The untracked tables that are purged along with tracked rows."""
        return list(
            dict.fromkeys(
                link.dataset for spec in self.tables for link in spec.children
            )
        )

    @property
    def business_datasets(self) -> list[str]:
        """The tracked datasets and their children."""
        return [*self.datasets, *self.child_datasets]

    def key_columns(self, dataset: str) -> list[str]:
        """Return the key columns used to look up rows of a tracked or child dataset within a till."""
        for spec in self.tables_in(dataset):
            return (
                ["table_name", "row_key"]
                if spec.as_images
                else [key.lower() for key in spec.keys]
            )
        return [
            link.column
            for spec in self.tables
            for link in spec.children
            if link.dataset == dataset
        ]


# Point-of-sale table names, as used by the tills and the central service.
PURPOSES = "APP.RECEIPT_PURPOSES"
CASH_SESSIONS = "APP.CLOSEDCASH"
RECEIPTS = "APP.RECEIPTS"
TICKETS = "APP.TICKETS"
TICKET_LINES = "APP.TICKETLINES"
RECEIPT_PURPOSE_LINKS = "APP.RECEIPTS_PURPOSES"
PAYMENTS = "APP.PAYMENTS"
PRODUCTS = "APP.PRODUCTS"

POINT_OF_SALE = Catalog(
    tables=(
        TableSpec(PURPOSES, "side_rows", ("ID",), as_images=True),
        TableSpec(CASH_SESSIONS, "side_rows", ("MONEY",), as_images=True),
        TableSpec(
            RECEIPTS,
            "receipts",
            ("ID",),
            parent=ParentLink(CASH_SESSIONS, "money"),
            children=(ChildLink("taxlines", "receipt"),),
        ),
        TableSpec(TICKETS, "tickets", ("ID",), parent=ParentLink(RECEIPTS, "id")),
        TableSpec(
            TICKET_LINES,
            "ticketlines",
            ("TICKET", "LINE"),
            parent=ParentLink(TICKETS, "ticket"),
        ),
        TableSpec(RECEIPT_PURPOSE_LINKS, "side_rows", ("RECEIPT_ID",), as_images=True),
        TableSpec(
            PAYMENTS, "payments", ("ID",), parent=ParentLink(RECEIPTS, "receipt")
        ),
    ),
    closing_table=PAYMENTS,
    inbound=InboundTarget(
        PRODUCTS,
        "products",
        "ID",
        ("CODE", "TITLE", "PRICESELL", "PACKSIZE", "ONSALE"),
        "is_current",
    ),
    sync_account="APPSYNCSRV",
    private_columns=("ATTRIBUTES",),
    name_setting="POS.clientSyncName",
)
