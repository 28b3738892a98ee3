"""Top-N, paging, bounds and weighted totals.

Top-N is ``orderBy(...).limit(n)``, which Spark plans as a
``TakeOrderedAndProject``: each partition keeps its own best ``n`` and only
those meet, so no full sort happens.  Ranks are numbered afterwards over at
most ``n`` rows.  Every ordering is total (ties broken down to the last
column), so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_range(name: str, value: int, lo: int, hi: int | None = None) -> None:
    if value < lo or (hi is not None and value > hi):
        bound = f"{lo}..{hi}" if hi is not None else f">= {lo}"
        raise ValueError(f"{name} must be {bound}, got {value}")


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(rank), "*")


def weighted_total(weights: dict[str, float]) -> Column:
    """Sum of ``column * weight`` in a fixed order; any null input gives null."""
    total = None
    for col, w in weights.items():
        term = F.col(col).cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return total


def page_bounds(df: DataFrame, bounds: dict[str, int | None]) -> DataFrame:
    """Rows passing every set bound ``column >= value``.

    A bound that is unset, or on a column the table lacks, is skipped; a bound
    of 0 still applies.  Nulls never pass.
    """
    out = df
    for col, value in bounds.items():
        if value is None or col not in df.columns:
            continue
        out = out.where(F.col(col) >= F.lit(value))
    return out
