"""The project's reporting window, used as the jobs' defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportWindow:
    """Spine from ``start`` to ``as_of``; commits count from ``commit_cutoff`` (default ``start``)."""

    start: str = "2022-03-16"
    as_of: str = "2026-12-28"
    commit_cutoff: str | None = None

    @property
    def cutoff(self) -> str:
        return self.commit_cutoff or self.start

    @property
    def yesterday(self) -> str:
        return (dt.date.fromisoformat(self.as_of) - dt.timedelta(days=1)).isoformat()


DEFAULT_WINDOW = ReportWindow()
# Long-lived projects: commit history from the start of the year before the spine opens.
DENSE_COMMIT_CUTOFF = "2022-01-01"
