"""Run parameters of an export: the reporting window and the stamps it carries.

One ``RunParams`` object is fixed per run on the Spark driver and bound into the
plan as literals, so every row of one run carries the same run time and window.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, replace

# Version stamp of the export definition whose columns and rules this library
# reproduces; it is delivered in the patient_lname column.
EXPORT_DEFINITION_VERSION = "[2025-08-04 13:26:23]"


@dataclass(frozen=True)
class RunParams:
    """Window and stamps of one export run.

    ``start`` and ``end`` are both included. ``run_time`` is fixed once for the
    whole run and printed in both stamp columns. ``engine_version`` is printed in
    ``patient_fname``; ``None`` means the running Spark version.
    """

    start: dt.date
    end: dt.date
    run_time: dt.datetime
    hospcode: str | None
    engine_version: str | None = None
    definition_version: str = EXPORT_DEFINITION_VERSION

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"window ends {self.end} before it starts {self.start}")

    @property
    def end_exclusive(self) -> dt.date:
        """First day after the window, for half-open timestamp ranges."""
        return self.end + dt.timedelta(days=1)

    def with_window(self, start: dt.date, end: dt.date) -> "RunParams":
        return replace(self, start=start, end=end)

    def months(self) -> list["RunParams"]:
        """Split the window into calendar months, each clipped to the window."""
        out = []
        y, m = self.start.year, self.start.month
        while dt.date(y, m, 1) <= self.end:
            first = max(dt.date(y, m, 1), self.start)
            last = min(dt.date(y, m, calendar.monthrange(y, m)[1]), self.end)
            out.append(self.with_window(first, last))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


# The standard monitoring run: July 2025 for facility 07801, with a pinned run
# time and engine label so that a rerun reproduces the delivery row for row.
MONITORING_RUN = RunParams(
    start=dt.date(2025, 7, 1),
    end=dt.date(2025, 7, 31),
    run_time=dt.datetime(2025, 8, 1, 9, 0, 0),
    hospcode="07801",
    engine_version="test",
)

# The span covered by the clinic data, used by whole-span jobs.
DATA_SPAN = (dt.date(2025, 4, 1), dt.date(2025, 10, 31))
