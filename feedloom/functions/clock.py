"""The processing clock: an explicit ``as_of`` instant, or the real clock when none is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = str | dt.datetime | None


def as_of_column(as_of: AsOf) -> Column:
    """``as_of`` as a timestamp literal (UTC); ``current_timestamp()`` when it is None.

    Passing the instant as a literal lets Catalyst fold every clock expression
    to a constant, so filters on it prune partitions.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp")


def as_of_date(as_of: AsOf) -> Column:
    """The UTC calendar date of ``as_of``."""
    return F.to_date(as_of_column(as_of))
