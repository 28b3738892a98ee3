"""Reading named tables and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blockreach.operators.ranking import check_range


def scan_view(spark: SparkSession, view: str, columns: Sequence[str] = ("*",), limit: int = 20, key: str | None = None) -> DataFrame:
    """``columns`` of the first ``limit`` rows of a view, by ``key`` or else its first column.

    A view or column that doesn't exist is an error here, not an empty result.
    """
    check_range("limit", limit, 1)
    rows = spark.table(view)
    return rows.orderBy(key or rows.columns[0]).limit(limit).select(*columns)
