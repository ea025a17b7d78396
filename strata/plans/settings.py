"""Run parameters shared by the models: the as-of date and the load time stamp."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class RunSettings:
    """``as_of`` decides which birth dates are in the future; ``load_ts`` stamps silver rows."""

    as_of: dt.date = field(default_factory=dt.date.today)
    load_ts: dt.datetime = field(default_factory=_now)

    def load_ts_column(self) -> Column:
        # Built from text so the stamp is a wall-clock value, independent of time zones.
        return F.lit(self.load_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# The as-of date and load stamp of the extract snapshot the bundled jobs describe.
SNAPSHOT_RUN = RunSettings(as_of=dt.date(2026, 1, 1), load_ts=dt.datetime(2026, 1, 1, 0, 0, 0))
