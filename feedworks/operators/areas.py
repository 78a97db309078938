"""Find the areas that hold a point, with an index over map cells.

Areas are GeoJSON polygons in plain degrees. The index lists, for every cell of the map, the
areas that hold it as a whole and those whose border runs through it, the latter with the border's edges
at that latitude. So a point in most cells needs no geometry at all, and the others test a few edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.session import scratch_folder

#: Edge of a cell in degrees.
CELL = 0.25
#: Points this close to a border, in degrees, are on it and count as inside.
TOLERANCE = 1e-9


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL)


def _edges(shapes: DataFrame) -> DataFrame:
    """One row for each edge: area, polygon, ring (0 is the outline, others are holes), x1, y1, x2, y2."""
    kind = F.get_json_object("shape", "$.type")
    points = F.get_json_object("shape", "$.coordinates")
    polygons = F.when(kind == "MultiPolygon", F.from_json(points, "array<array<array<array<double>>>>")).when(
        kind == "Polygon", F.array(F.from_json(points, "array<array<array<double>>>"))
    )
    corner = lambda place, axis: F.element_at(F.element_at("points", place), axis)
    following = F.col("i") % F.size("points") + 1
    return (
        shapes.select("area", "shape").distinct().select("area", "shape", F.posexplode(polygons).alias("part", "rings"))
        .select("area", F.xxhash64("area", "shape", "part").alias("polygon"), F.posexplode("rings").alias("ring", "points"))
        .select("*", F.explode(F.sequence(F.lit(1), F.size("points"))).alias("i"))
        .select("area", "polygon", "ring", corner(F.col("i"), 1).alias("x1"), corner(F.col("i"), 2).alias("y1"),
                corner(following, 1).alias("x2"), corner(following, 2).alias("y2"))
    )


def _crosses(edge: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the east crosses the edge."""
    side = (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (x - edge["x1"]) * (edge["y2"] - edge["y1"])
    return ((edge["y1"] > y) != (edge["y2"] > y)) & ((side > 0) == (edge["y2"] > edge["y1"]))


def _touches(edge: Column, x: Column, y: Column) -> Column:
    """Whether the point is within the tolerance of the edge."""
    dx, dy = edge["x2"] - edge["x1"], edge["y2"] - edge["y1"]
    along = F.try_divide((x - edge["x1"]) * dx + (y - edge["y1"]) * dy, dx * dx + dy * dy)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    off_x, off_y = x - edge["x1"] - along * dx, y - edge["y1"] - along * dy
    return off_x * off_x + off_y * off_y <= TOLERANCE * TOLERANCE


def _holds(rings: Column, x: Column, y: Column) -> Column:
    """Whether a polygon holds the point: on a border, or in the outline and in no hole."""
    within = lambda ring: F.size(F.filter(ring["edges"], lambda e: _crosses(e, x, y))) % 2 == 1
    on_border = F.exists(rings, lambda ring: F.exists(ring["edges"], lambda e: _touches(e, x, y)))
    outline = F.exists(rings, lambda ring: (ring["ring"] == 0) & within(ring))
    hole = F.exists(rings, lambda ring: (ring["ring"] > 0) & within(ring))
    return on_border | (outline & ~hole)


def area_index(shapes: DataFrame) -> DataFrame:
    """Index of `shapes` (area: name, shape: GeoJSON Polygon or MultiPolygon) by map cell.

    NULL and unreadable shapes hold nothing. The index is written to the cluster's checkpoint
    folder, so that Spark knows its size when it joins it.
    """
    spread = lambda low, high: F.explode(F.sequence(
        _cell(F.least(low, high) - 2 * TOLERANCE), _cell(F.greatest(low, high) + 2 * TOLERANCE)))
    edges = _edges(shapes).select("*", spread("y1", "y2").alias("row")).select(
        "*", F.struct("x1", "y1", "x2", "y2").alias("edge"))
    bands = (
        edges.groupBy("area", "polygon", "row", "ring").agg(
            F.collect_list("edge").alias("edges"), F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"))
        .groupBy("area", "polygon", "row").agg(
            F.collect_list(F.struct("ring", "edges")).alias("rings"), F.min("west").alias("west"), F.max("east").alias("east"))
        .select("area", "polygon", "row", "rings", spread("west", "east").alias("column"))
    )
    border = edges.select("polygon", "row", spread("x1", "x2").alias("column")).distinct().withColumn("border", F.lit(True))
    middle = lambda cell: (F.col(cell) + 0.5) * CELL
    cells = (
        bands.join(border, ["polygon", "row", "column"], "left")
        .where(F.col("border") | _holds(F.col("rings"), middle("column"), middle("row")))
        .groupBy("row", "column")
        .agg(F.collect_list(F.struct("area", F.when(F.col("border"), F.col("rings")).alias("rings"))).alias("areas"))
    )
    path = scratch_folder(shapes.sparkSession, "area-index")
    cells.write.parquet(path)
    return shapes.sparkSession.read.schema(cells.schema).parquet(path)


def with_areas(points: DataFrame, index: DataFrame, lat: str, lon: str, name: str) -> DataFrame:
    """Add the sorted names of the areas that hold each point as an array column.

    It is empty outside of all areas and NULL if a coordinate is.
    """
    x, y = F.col(lon), F.col(lat)
    here = F.filter("areas", lambda a: a["rings"].isNull() | _holds(a["rings"], x, y))
    names = F.array_sort(F.array_distinct(F.transform(here, lambda a: a["area"])))
    cells = index.withColumnsRenamed({"row": "_row", "column": "_column"})
    return (
        points.join(cells, (_cell(y) == F.col("_row")) & (_cell(x) == F.col("_column")), "left")
        .select(*[F.col(f"`{c}`") for c in points.columns],
                F.when(x.isNotNull() & y.isNotNull(), F.coalesce(names, F.array().cast("array<string>"))).alias(name))
    )
