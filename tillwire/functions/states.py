"""The delivery states of an outbox entry.

``status`` is null until the service has stored the entry, then 0, and 1 once it is applied or -1 if
applying failed. Any other status code from the service is interpreted by its sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED, APPLIED, FAILED = 0, 1, -1


def is_unsent() -> Column:
    """Return whether the entry is in the store queue."""
    return F.col("status").isNull()


def is_unapplied() -> Column:
    """Return whether the entry is in the apply queue; null for an unsent entry."""
    return F.col("status") <= STORED


def is_applied() -> Column:
    """Return whether the entry has been applied (a terminal state); null for an unsent entry."""
    return F.col("status") > STORED


def is_pending() -> Column:
    """Return whether the entry is in the store queue or the apply queue; never null."""
    return is_unsent() | is_unapplied()
