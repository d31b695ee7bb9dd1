"""Cleanup of table versions that were written and then replaced by the same run."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Container, Iterable
from datetime import timedelta

from tillwire.sources.folders import RunScopedFolder


class RunVersionTracker:
    """Tracks only the directories published by this run, so it cannot delete any others."""

    def __init__(self) -> None:
        self._current: list[RunScopedFolder] = []
        self._replaced: deque[tuple[float, RunScopedFolder]] = deque()

    def note_commit(
        self, new_folders: Iterable[RunScopedFolder], active_paths: Container[str]
    ) -> None:
        """Record a commit's new directories; ``active_paths`` holds the paths used by any table after the commit."""
        folders = [*self._current, *new_folders]
        self._current = [folder for folder in folders if folder.path in active_paths]
        self._replaced.extend(
            (time.monotonic(), folder)
            for folder in folders
            if folder.path not in active_paths
        )

    def remove_replaced(self, grace_period: timedelta = timedelta()) -> None:
        """Delete directories replaced at least ``grace_period`` ago. The delay gives readers time to finish."""
        while (
            self._replaced
            and time.monotonic() - self._replaced[0][0] >= grace_period.total_seconds()
        ):
            self._replaced.popleft()[1].remove()
