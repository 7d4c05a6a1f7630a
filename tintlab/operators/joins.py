"""Join helpers with an explicit, checked broadcast decision.

A side is broadcast only after a count proves it holds at most ``max_rows``
rows (session setting ``tintlab.broadcast.maxRows``, default 200,000). Past
that bound the join is left to the planner as a shuffle join, where adaptive
query execution can still switch to a broadcast from measured shuffle sizes
and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("tintlab.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1`` of them."""
    bound = max_broadcast_rows(df) if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str,
    max_rows: int | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its row count is within the bound.

    ``fits`` passes a decision already proven for ``small`` (for example because
    it is a subset of a side that was counted), so no second count runs.
    """
    if fits is None:
        fits = fits_broadcast(small, max_rows)
    if fits:
        small = F.broadcast(small)
    return big.join(small, on, how)
