"""Places where points gather: points linked over short distances, by grid cells instead of pairs.

Any two points of a cell lie within reach of each other, so a cell is a location
or part of one, however many points it holds.  Whether two cells are linked is
settled by ever finer cells inside them: most pairs soon hold two small cells that
are surely near enough, or none that could be.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km, unit_vector_km
from fleetlake.operators.graph import connected_components
from fleetlake.session import cut_lineage

#: Each finer grid splits the edge of a cell into this many.
SPLIT = 4
#: Grids to settle links by; only cells of the last one that may or may not be in reach compare their points.
GRIDS = 4
#: Room for rounding, far above it and far below any distance that matters.
SLACK = 1e-9
#: Neighbours that may be in reach, one of each opposite pair.
NEIGHBOURS = [o for o in itertools.product(range(-2, 3), repeat=3) if o > (0, 0, 0)]


def _cell(edge: float) -> Column:
    """The number of a point's cell along each axis through the Earth."""
    return F.array(*[F.floor(x / F.lit(edge)) for x in unit_vector_km(F.col("latitude"), F.col("longitude"))])


def _apart(edge: float, far: int) -> Column:
    """Distance of the nearest (``far`` -1) or farthest (1) points that cells ``a`` and ``b`` can hold."""
    steps = [F.greatest(F.abs(F.col("a")[i] - F.col("b")[i]) + far, F.lit(0)) for i in range(3)]
    return F.sqrt(sum(s * s for s in steps)) * F.lit(edge)


def linked_cells(points: DataFrame, reach_km: float) -> DataFrame:
    """Pairs of cells (``left``, ``right``) with a point each that lie at most ``reach_km`` apart.

    ``points`` have a ``latitude``, a ``longitude`` and their coarse ``cell``.
    """
    edge = reach_km / math.sqrt(3) * (1 - SLACK)
    offsets = F.explode(F.array(*[F.array(*[F.lit(v).cast("long") for v in o]) for o in NEIGHBOURS]))
    cells = points.select("cell").distinct()
    beside = cells.select(F.col("cell").alias("left"), offsets.alias("o")).withColumn("right", F.zip_with("left", "o", lambda a, b: a + b))
    pairs = beside.join(cells.select(F.col("cell").alias("right")), "right").select("left", "right", F.col("left").alias("a"), F.col("right").alias("b"))
    links, inner = None, F.col("cell")
    for _ in range(GRIDS):
        near = cut_lineage(pairs.where(_apart(edge, -1) <= F.lit(reach_km * (1 + SLACK))))
        sure = near.where(_apart(edge, 1) <= F.lit(reach_km * (1 - SLACK))).select("left", "right").distinct()
        links = sure if links is None else links.unionByName(sure)
        still_open = near.join(sure, ["left", "right"], "left_anti")
        outer, edge = inner, edge / SPLIT
        inner = _cell(edge)
        finer = points.select("cell", outer.alias("outer"), inner.alias("inner")).distinct()
        a = finer.select(F.col("cell").alias("left"), F.col("outer").alias("a"), F.col("inner").alias("a_inner"))
        b = finer.select(F.col("cell").alias("right"), F.col("outer").alias("b"), F.col("inner").alias("b_inner"))
        pairs = still_open.join(a, ["left", "a"]).join(b, ["right", "b"]).select("left", "right", F.col("a_inner").alias("a"), F.col("b_inner").alias("b"))
    at = points.select("cell", inner.alias("inner"), "latitude", "longitude").distinct()
    a = at.select(F.col("cell").alias("left"), F.col("inner").alias("a"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = at.select(F.col("cell").alias("right"), F.col("inner").alias("b"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    near = pairs.where(_apart(edge, -1) <= F.lit(reach_km * (1 + SLACK))).join(a, ["left", "a"]).join(b, ["right", "b"])
    exact = near.where(haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(reach_km))
    return links.unionByName(exact.select("left", "right")).distinct()


def with_location(points: DataFrame, reach_km: float) -> DataFrame:
    """``points`` with a ``location`` that those linked by steps of at most ``reach_km`` share."""
    edge = reach_km / math.sqrt(3) * (1 - SLACK)
    held = cut_lineage(points.withColumn("cell", _cell(edge)))
    found = connected_components(linked_cells(held, reach_km), "left", "right").select(F.col("vertex").alias("cell"), "component")
    return held.join(found, "cell", "left").withColumn("location", F.coalesce("component", "cell")).drop("cell", "component")
