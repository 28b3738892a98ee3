"""Row positions in a sorted table of any size, so that any page is found without reading what comes before it.

The table is stored once: equal rows become one row with its number of copies,
rows are dealt to ranges of the sort order, and a small table holds how many rows
precede each range.  A row's position is then known within its range, and a page
reads only the ranges that it touches.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockreach.operators.ranking import check_range
from blockreach.session import written

_OWN = ("range", "copies", "before")


def write_sorted(df: DataFrame, path: str, range_rows: int = 100_000) -> str:
    """Store ``df`` at the new folder ``path``, sorted by all its columns in their order, nulls last.

    Columns must be sortable and not be named range, copies or before.  ``range_rows``
    is about how many different rows one range holds.
    """
    if clash := {*_OWN} & {*df.columns}:
        raise ValueError(f"reserved column names: {sorted(clash)}")
    # Equal rows are counted first: a row repeated without end still fills no range.
    rows = written(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")), "distinct-rows")
    order = [F.col(c).asc_nulls_last() for c in df.columns]
    ranges = max(1, math.ceil(rows.count() / range_rows))
    dealt = rows.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id())
    dealt.sortWithinPartitions(*order).write.partitionBy("range").parquet(os.path.join(path, "rows"))
    dealt.limit(0).write.parquet(os.path.join(path, "columns"))  # an empty table has no files that tell them
    sizes = df.sparkSession.read.schema(dealt.schema).parquet(os.path.join(path, "rows")).groupBy("range").agg(F.sum("copies").alias("copies"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("before", F.coalesce(F.sum("copies").over(earlier), F.lit(0))).write.parquet(os.path.join(path, "ranges"))
    return path


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    columns = spark.read.parquet(os.path.join(path, "columns")).schema
    return spark.read.schema(columns).parquet(os.path.join(path, "rows")), spark.read.parquet(os.path.join(path, "ranges"))


def total_rows(spark: SparkSession, path: str) -> int:
    """Number of rows of a table stored by ``write_sorted``, from its ranges alone."""
    return _stored(spark, path)[1].agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]


def _with_positions(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    columns = [c for c in rows.columns if c not in _OWN]
    earlier = Window.partitionBy("range").orderBy(*(F.col(c).asc_nulls_last() for c in columns)).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("within", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    return within.join(ranges.select("range", "before"), "range").select(*columns, "copies", (F.col("before") + F.col("within")).alias("before"))


def positions(spark: SparkSession, path: str) -> DataFrame:
    """Every different row of a stored table with its ``copies`` and the number of rows ``before`` it."""
    return _with_positions(*_stored(spark, path))


def read_page(spark: SparkSession, path: str, offset: int, limit: int) -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` of a stored table, with their 1-based ``position``."""
    check_range("offset", offset, 0)
    check_range("limit", limit, 1)
    rows, ranges = _stored(spark, path)
    touched = ranges.where((F.col("before") < offset + limit) & (F.col("before") + F.col("copies") > offset))
    numbers = [r["range"] for r in touched.select("range").collect()]  # as many as a page touches
    found = _with_positions(rows.where(F.col("range").isin(numbers)), touched)
    first, last = F.greatest("before", F.lit(offset)), F.least(F.col("before") + F.col("copies"), F.lit(offset + limit))
    columns = [c for c in rows.columns if c not in _OWN]
    return found.where(first < last).select(F.explode(F.sequence(first + 1, last)).alias("position"), *columns)


def all_pages(spark: SparkSession, path: str, limit: int) -> DataFrame:
    """Every page of a stored table: ``offset``, the number of its ``rows`` and ``data``, the array of them in order."""
    check_range("limit", limit, 1)
    rows = positions(spark, path)
    columns = [c for c in rows.columns if c not in _OWN]
    end = F.col("before") + F.col("copies")
    offsets = F.sequence(F.col("before") - F.col("before") % limit, end - 1, F.lit(limit).cast("long"))
    parts = rows.withColumn("offset", F.explode(offsets)).select(
        "offset", F.greatest("before", "offset").alias("first"), F.least(end, F.col("offset") + limit).alias("end"), F.struct(*columns).alias("row"))
    pages = parts.groupBy("offset").agg(F.sum(F.col("end") - F.col("first")).cast("int").alias("rows"), F.collect_list(F.struct("first", "end", "row")).alias("parts"))
    repeated = F.transform(F.array_sort("parts"), lambda p: F.array_repeat(p["row"], (p["end"] - p["first"]).cast("int")))
    return pages.select("offset", "rows", F.flatten(repeated).alias("data"))
