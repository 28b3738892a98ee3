"""Distributed spatial joins on planar geometry.

Spark has no spatial index, and a bare distance condition plans as a nested
loop over both tables.  These joins are a partition-based spatial merge join
(Patel and DeWitt, SIGMOD 1996) written with DataFrame operators:

1. Each side gets its bounding box; the right box is grown by the radius.
   The right side should hold the smaller shapes, as it is copied more often.
2. Boxes are exploded to the square grid cells they cover, and the two sides
   are equi-joined on the cell, so the join shuffles on cell keys and is
   spread over every executor.  A shape too large for a few cells gets larger
   ones; shapes of different sizes meet in the cells of the larger.
3. A pair is kept only in the cell holding the lower-left corner of the
   overlap of the two boxes (reference-point duplicate avoidance, Dittrich and
   Seeger, ICDE 2000), so every pair appears once without a ``distinct`` and
   features that share a location still count separately.
4. Cheap box tests reject far pairs and accept pairs whose whole box is in
   reach; only the rest run the exact test.
5. The exact test measures the planar distance between the regions: 0 when
   one holds a probe vertex of the other (even-odd rule) or their boundaries
   cross, else the least segment-to-segment distance.  It runs in a NumPy
   kernel over Arrow batches (``distance_kernel``), because Spark evaluates
   higher-order array functions interpreted, at milliseconds per polygon
   pair; everything before it is built-in column arithmetic.

A cell with very many right shapes is split into parts that are joined in
separate tasks; small sides are broadcast by adaptive execution only when their
runtime size is below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.functions import geometry as G
from blockreach.operators import cell_pairs, distance_kernel
from blockreach.session import ship_package, written

_SPAN = 4  # cells, about, that a shape may cover along each axis
_COARSER = 8  # how many times wider cells get from one level to the next
_GUEST_PARTS = 64  # tasks that share the small shapes of a large shape's cell

# ---------------------------------------------------------------- join plan

def shape_columns(df: DataFrame, prefix: str, keep: list[str], geometry: str = "geometry") -> DataFrame:
    """Prefixed id columns plus what the joins need: box, segments, probes.

    A layer's own box columns (xmin, ymin, xmax, ymax) are used if it has all four.
    """
    g = F.col(geometry)
    sides = ("xmin", "ymin", "xmax", "ymax")
    box = {k: F.col(k) for k in sides} if {*sides} <= {*df.columns} else G.bbox_columns(g)
    cols = [F.col(c).alias(f"{prefix}{c}") for c in keep]
    cols += [box[k].alias(f"{prefix}{k}") for k in sides]
    cols += [
        G.segments(g).alias(f"{prefix}segs"),
        G.probes(g).alias(f"{prefix}probes"),
        (g["kind"] == "polygon").alias(f"{prefix}area"),
        (g["kind"] == "point").alias(f"{prefix}point"),
    ]
    return df.where(g.isNotNull()).select(*cols)


def _width(level: Column, cell: float) -> Column:
    return F.pow(F.lit(float(_COARSER)), level) * F.lit(cell)


def _with_level(side: DataFrame, p: str, grown: float, cell: float) -> DataFrame:
    """``own_level``, the finest level at which the shape's grown box covers few cells."""
    extent = F.greatest(F.col(f"{p}xmax") - F.col(f"{p}xmin"), F.col(f"{p}ymax") - F.col(f"{p}ymin")) + 2 * grown
    level = F.ceil(F.log(float(_COARSER), F.greatest(extent, F.lit(cell)) / (_SPAN * cell)))
    return side.withColumn("own_level", F.greatest(level, F.lit(0)).cast("int"))


def _with_cells(side: DataFrame, p: str, grown: float, cell: float) -> DataFrame:
    """One row for each cell of the row's ``level`` that the shape's grown box covers."""
    for axis, name in (("x", "cx"), ("y", "cy")):
        low, high = ((F.col(f"{p}{axis}{end}") + sign * grown) / _width(F.col("level"), cell) for end, sign in (("min", -1), ("max", 1)))
        side = side.select("*", F.explode(F.sequence(F.floor(low), F.floor(high))).alias(name))
    return side


def _with_meetings(side: DataFrame, left: bool, own: list[int], others: list[int], salt: Column) -> DataFrame:
    """One row for each (level, guest, part) at which the shape may meet shapes of the other side.

    Shapes of one level meet there (guest 0).  A finer shape is a guest at the
    other side's coarser levels: guests are spread over parts, their few hosts
    are copied to each part.  So a pair meets at one level, in one role.
    """
    level = F.col("own_level")
    guest, host = (1, 2) if left else (2, 1)
    meeting = lambda level, role, part: F.struct(level.cast("int").alias("level"), F.lit(role).alias("guest"), part.cast("int").alias("part"))
    places = [F.array(meeting(level, 0, F.lit(0)))]
    places += [F.when(level < n, F.array(meeting(F.lit(n), guest, F.pmod(salt, F.lit(_GUEST_PARTS))))) for n in others if n > min(own)]
    if max(own) > min(others):
        hosted = F.transform(F.sequence(F.lit(0), F.lit(_GUEST_PARTS - 1)), lambda part: meeting(level, host, part))
        places.append(F.when(level > min(others), hosted))
    every = F.flatten(F.filter(F.array(*places), lambda x: x.isNotNull()))
    return side.select("*", F.explode(every).alias("meeting")).select("*", "meeting.*").drop("meeting")


def _by_cell(left: DataFrame, right: DataFrame, r: float, c: float, crowd: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with one row for each cell in which a shape may meet others, and the columns that name the cell.

    The right side is written first, and the sizes of both are read; a cell with more
    than ``crowd`` shapes of a side is split.
    """
    salt = {p: F.xxhash64(*[x for x in side.columns if x[2:] not in SHAPE_SUFFIXES]) for p, side in (("l_", left), ("r_", right))}
    left, right = _with_level(left, "l_", 0.0, c), written(_with_level(right, "r_", r, c), "shapes")

    keys = ["level", "cx", "cy"]
    boxes = [side.select("own_level", F.col("own_level").alias("level"), *(f"{p}{a}{end}" for a in "xy" for end in ("min", "max"))) for p, side in (("l_", left), ("r_", right))]
    held = _with_cells(boxes[0], "l_", 0.0, c).select(*keys, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        _with_cells(boxes[1], "r_", r, c).select(*keys, F.lit(0).alias("l"), F.lit(1).alias("r")))
    held = written(held.groupBy(*keys).agg(F.sum("l").alias("l"), F.sum("r").alias("r")), "cell-sizes")
    sizes = held.groupBy("level").agg(F.max("l").alias("l"), F.max("r").alias("r")).collect()
    own, others = ([x["level"] for x in sizes if x[side]] or [0] for side in "lr")

    if {*own, *others} == {0}:
        left, right = left.withColumn("level", F.lit(0)), right.withColumn("level", F.lit(0))
    else:
        left = _with_meetings(left, True, own, others, salt["l_"])
        right = _with_meetings(right, False, others, own, salt["r_"])
        keys = [*keys, "guest", "part"]
    left, right = _with_cells(left, "l_", 0.0, c), _with_cells(right, "r_", r, c)
    if any(max(x["l"], x["r"]) > crowd for x in sizes):
        # Each share of one side meets each share of the other once.
        shares = [F.greatest(F.ceil(F.col(side) / crowd), F.lit(1)).cast("int").alias(f"{side}_shares") for side in "lr"]
        crowded = written(held.where(F.greatest("l", "r") > crowd).select("level", "cx", "cy", *shares), "crowded-cells")
        sides = []
        for side, mine, other in ((left, "l", "r"), (right, "r", "l")):
            of = {x: F.coalesce(f"{x}_shares", F.lit(1)) for x in "lr"}
            side = side.join(crowded, ["level", "cx", "cy"], "left").withColumn(f"{mine}_share", F.pmod(salt[f"{mine}_"], of[mine]).cast("int"))
            sides.append(side.withColumn(f"{other}_share", F.explode(F.sequence(F.lit(0), of[other] - 1))).drop("l_shares", "r_shares"))
        left, right = sides
        keys = [*keys, "l_share", "r_share"]
    return left.drop("own_level"), right.drop("own_level"), keys


def candidate_pairs(left: DataFrame, right: DataFrame, radius: float, cell: float | None = None,
                    crowd: int = 20_000) -> DataFrame:
    """Pairs of ``l_``/``r_`` shape rows whose boxes lie within ``radius``.

    Both inputs come from :func:`shape_columns` with prefixes ``l_`` and
    ``r_``.  Each pair appears exactly once.
    """
    r = float(radius)
    c = float(cell) if cell else max(r, 200.0)
    left, right, keys = _by_cell(left, right, r, c, crowd)
    joined = left.join(right, keys)
    width = _width(F.col("level"), c)
    ref_x = F.floor(F.greatest(F.col("l_xmin"), F.col("r_xmin") - r) / width)
    ref_y = F.floor(F.greatest(F.col("l_ymin"), F.col("r_ymin") - r) / width)
    gap_x = F.greatest(F.col("l_xmin") - F.col("r_xmax"), F.col("r_xmin") - F.col("l_xmax"), F.lit(0.0))
    gap_y = F.greatest(F.col("l_ymin") - F.col("r_ymax"), F.col("r_ymin") - F.col("l_ymax"), F.lit(0.0))
    return joined.where(
        (ref_x == F.col("cx")) & (ref_y == F.col("cy"))
        & (gap_x * gap_x + gap_y * gap_y <= F.lit(r * r))
    ).drop(*keys)


def whole_box_in_reach(radius: float) -> Column:
    """Every point of the left box is within ``radius`` of the right probe."""
    p = F.element_at("r_probes", 1)
    fx = F.greatest(p["x"] - F.col("l_xmin"), F.col("l_xmax") - p["x"])
    fy = F.greatest(p["y"] - F.col("l_ymin"), F.col("l_ymax") - p["y"])
    return fx * fx + fy * fy <= F.lit(radius * radius)


SHAPE_SUFFIXES = ("xmin", "ymin", "xmax", "ymax", "segs", "probes", "area", "point")
_KERNEL_INPUTS = ("l_segs", "r_segs", "l_probes", "r_probes", "l_area", "r_area",
                  "l_xmin", "l_ymin", "l_xmax", "l_ymax", "r_xmin", "r_ymin", "r_xmax", "r_ymax")


def refine_pairs(pairs: DataFrame, settled: Column | None = None,
                 bound: float | None = None) -> DataFrame:
    """Exact squared distance ``d2`` for candidate pairs, shape columns dropped.

    Rows where ``settled`` holds skip the geometry test (their shapes are
    nulled in the JVM before the batch is shipped) and get ``d2 = 0``.  With
    ``bound``, ``d2`` is exact only where it exceeds ``bound``; below it, an
    upper bound may stand in, which is all a ``d2 <= bound`` test needs.
    """
    ship_package(pairs.sparkSession)
    shape = {f"{p}{c}" for p in ("l_", "r_") for c in SHAPE_SUFFIXES}
    passthrough = [c for c in pairs.columns if c not in shape]
    def shipped(name):
        col = F.col(name)
        if settled is None or name not in ("l_segs", "r_segs", "l_probes", "r_probes"):
            return col.alias(name)
        return F.when(settled, F.lit(None)).otherwise(col).alias(name)

    prepared = pairs.select(*passthrough, *[shipped(c) for c in _KERNEL_INPUTS])
    schema = T.StructType(
        [prepared.schema[c] for c in passthrough] + [T.StructField("d2", T.DoubleType())]
    )
    names = list(passthrough)
    return prepared.mapInArrow(lambda it: distance_kernel.refine(it, names, bound), schema)


def tested_pairs(left: DataFrame, right: DataFrame, radius: float, test: Callable, schema: T.StructType,
                 cell: float | None = None, crowd: int = 4_000) -> DataFrame:
    """What ``test`` makes of the pairs whose boxes lie within ``radius`` (see ``cell_pairs``), as rows of ``schema``.

    Shapes travel once for each cell that they cover, not once for each pair.
    """
    spark = left.sparkSession
    ship_package(spark)
    r = float(radius)
    c = float(cell) if cell else max(r, 200.0)
    left, right, keys = _by_cell(left, right, r, c, crowd)
    both = left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)), allowMissingColumns=True)
    # Measuring is much work on few bytes, so the number of tasks doesn't follow the bytes.
    parallel = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cells = both.repartition(parallel, *keys).sortWithinPartitions(*keys, "is_left")
    return cells.mapInArrow(lambda batches: test(cell_pairs.candidates(batches, keys, r, c)), schema)


def within_distance(left: DataFrame, right: DataFrame, radius: float, *,
                    with_distance: bool = False, cell: float | None = None) -> DataFrame:
    """Pairs at planar distance ``<= radius`` (inclusive), shape columns dropped.

    With ``with_distance`` every pair carries its exact ``distance``; without
    it, pairs whose whole left box is in reach are settled by their boxes and only
    the uncertain band is measured exactly, which is what makes counting
    cheap.
    """
    r = float(radius)
    kept = [side.schema[c] for side in (left, right) for c in side.columns if c[2:] not in SHAPE_SUFFIXES]
    names = [field.name for field in kept]
    schema = T.StructType(kept + [T.StructField("distance", T.DoubleType())] * with_distance)
    return tested_pairs(left, right, r, lambda pairs: cell_pairs.within(pairs, names, r, with_distance), schema, cell)


def counts_within(left: DataFrame, right: DataFrame, radii: list[int], cell: float | None = None) -> DataFrame:
    """How many right shapes lie at planar distance ``<= radius`` of the left ones, for each of ``radii``.

    Gives the left side's own columns and a column ``within_<radius>`` for each radius.
    Shapes are counted where their cells are read, so no pair is ever a row.  A shape
    may have several rows, whose counts add up; one with nothing in reach may have none.
    """
    radii = sorted(radii)
    kept = [left.schema[c] for c in left.columns if c[2:] not in SHAPE_SUFFIXES]
    names, columns = [field.name for field in kept], [f"within_{r}" for r in radii]
    schema = T.StructType(kept + [T.StructField(c, T.LongType()) for c in columns])
    return tested_pairs(left, right, radii[-1], lambda pairs: cell_pairs.counted(pairs, names, radii, columns), schema, cell)
