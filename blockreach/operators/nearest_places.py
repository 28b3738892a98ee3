"""The nearest shapes of each point, however far, as a distributed join.

A distance join needs a greatest distance, and a nearest-neighbour search has
none.  It is found from counts: shapes are counted in square cells of doubling
width.  Where the three by three cells around a point's cell hold ``k`` shapes, the
``k`` nearest lie within that square's diagonal.  The finest such level gives
each point its own search radius, small downtown and large in the outskirts.

Points and shapes then meet in cells about as wide as the search radius.  A
shape too large for such cells gets larger ones, and points look there as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockreach.operators.spatial import refine_pairs
from blockreach.session import written

_FINER = 3  # levels below one shape a cell, for towns that are denser than the mean


def _levels_up(own: Column, others: list[int]) -> Column:
    """(level, home): a row's own level, then the other side's coarser ones."""
    place = lambda level, home: F.struct(level.cast("int").alias("m"), F.lit(home).alias("home"))
    up = F.transform(F.filter(F.array(*map(F.lit, others)), lambda m: m > own), lambda m: place(m, False))
    return F.concat(F.array(place(own, True)), up)


def _in_cells(df: DataFrame, p: str, width: float, x0: float, y0: float) -> DataFrame:
    """One row for each cell of level ``m`` that the row's box covers."""
    size = F.lit(width) * F.pow(F.lit(2.0), F.col("m"))
    for axis, origin, name in (("x", x0, "cx"), ("y", y0, "cy")):
        low, high = (F.floor((F.col(f"{p}{axis}{end}") - origin) / size) for end in ("min", "max"))
        df = df.select("*", F.explode(F.sequence(low, high)).alias(name))
    return df


def nearest_shapes(points: DataFrame, shapes: DataFrame, k: int, key: str, by: str = "layer", shape_key: str = "objectid") -> DataFrame:
    """The ``k`` nearest shapes of each value of ``by`` for every point: (key, by, rank, shape_key, distance).

    Both come from ``spatial.shape_columns``: points with prefix ``l_`` and a unique
    ``key``, shapes with prefix ``r_``, ``by`` and ``shape_key``.  The distance is planar
    and 0 inside an area; equal distances go by ``shape_key``.  A point gets fewer
    rows only where ``by`` has fewer than ``k`` shapes.
    """
    points, shapes = written(points, "points"), written(shapes, "places")
    ends = [F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")]
    boxes = [df.select(*(F.col(p + side).alias(side) for side in ("xmin", "ymin", "xmax", "ymax"))) for df, p in ((points, "l_"), (shapes, "r_"))]
    x0, y0, x1, y1 = boxes[0].union(boxes[1]).agg(*ends).first()
    n = shapes.count()
    if x0 is None or not n:
        return points.join(shapes, F.lit(False)).select(F.col(f"l_{key}").alias(key), F.col(f"r_{by}").alias(by), F.lit(0).alias("rank"), F.col(f"r_{shape_key}").alias(shape_key), F.lit(0.0).alias("distance"))
    top = math.ceil(math.log2(math.sqrt(n) + 1)) + _FINER
    extent = max(x1 - x0, y1 - y0) + 1  # at level ``top`` everything lies in one cell
    width = extent / 2**top

    cell = lambda x, y: (F.floor((x - x0) / width).alias("fx"), F.floor((y - y0) / width).alias("fy"))
    at = lambda level: (F.expr(f"shiftright(fx, {level})").alias("cx"), F.expr(f"shiftright(fy, {level})").alias("cy"))
    every_level = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    vertex = F.element_at("r_probes", 1)
    held = shapes.groupBy(F.col(f"r_{by}").alias(by), *cell(vertex["x"], vertex["y"])).count()
    held = held.select(by, "fx", "fy", "count", every_level).groupBy(by, "level", *at("level")).agg(F.sum("count").alias("n"))
    for axis in ("cx", "cy"):
        held = held.withColumn(axis, F.explode(F.array(*(F.col(axis) + d for d in (-1, 0, 1)))))
    enough = held.groupBy(by, "level", "cx", "cy").agg(F.sum("n").alias("n")).where((F.col("n") >= k) | (F.col("level") == top))
    home = points.select("*", *cell(F.col("l_xmin"), F.col("l_ymin")))
    asked = home.select("fx", "fy").distinct().select("fx", "fy", every_level).select("fx", "fy", "level", *at("level"))
    rings = written(asked.join(enough, ["level", "cx", "cy"]).groupBy(by, "fx", "fy").agg(F.min("level").alias("level")), "search-rings")

    # Two levels up, a cell is wider than the radius.
    search, own = F.col("level") + 2, F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.col("r_xmax") - F.col("r_xmin"), F.col("r_ymax") - F.col("r_ymin"), F.lit(width)) / (2 * width)))).cast("int")
    searched = [r[0] for r in rings.select(search.alias("m")).distinct().collect()]
    owned = [r[0] for r in shapes.select(own.alias("m")).distinct().collect()]
    radius = F.lit(width * math.sqrt(8) * (1 + 1e-9)) * F.pow(F.lit(2.0), F.col("level"))
    left = home.join(rings, ["fx", "fy"]).withColumns({"px": F.col("l_xmin"), "py": F.col("l_ymin")})
    left = left.withColumns({f"l_{a}{end}": F.col(f"p{a}") + sign * radius for a in "xy" for end, sign in (("min", -1), ("max", 1))})
    left = left.select("*", F.inline(_levels_up(search, owned))).withColumnRenamed("home", "l_home").drop("fx", "fy", "level")
    right = shapes.select("*", F.inline(_levels_up(own, searched))).withColumnRenamed("home", "r_home").withColumn(by, F.col(f"r_{by}"))
    keys = [by, "m", "cx", "cy"]
    pairs = _in_cells(left, "l_", width, x0, y0).join(_in_cells(right, "r_", width, x0, y0), keys).where("l_home or r_home")
    size = F.lit(width) * F.pow(F.lit(2.0), F.col("m"))
    for axis, origin, c in (("x", x0, "cx"), ("y", y0, "cy")):
        low, high = F.greatest(f"l_{axis}min", f"r_{axis}min"), F.least(f"l_{axis}max", f"r_{axis}max")
        # Once for each pair: in the cell with the lower left corner of what the boxes share.
        pairs = pairs.where((low <= high) & (F.floor((low - origin) / size) == F.col(c)))
    pairs = pairs.withColumns({f"l_{a}{end}": F.col(f"p{a}") for a in "xy" for end in ("min", "max")}).drop("m", "cx", "cy", "l_home", "r_home", "px", "py", f"r_{by}")

    order = Window.partitionBy(f"l_{key}", by).orderBy("distance", f"r_{shape_key}")
    ranked = refine_pairs(pairs).withColumn("distance", F.sqrt("d2")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col(f"l_{key}").alias(key), by, "rank", F.col(f"r_{shape_key}").alias(shape_key), "distance")
