"""Spatial join of points to the circles that contain them.

Implemented as an equi-join on the cells of a multi-level grid. Cell height halves at each level,
and each circle uses the level that suits its radius. Grid rows have fewer cells towards the poles,
which keeps cells roughly square. A circle of any size or location therefore covers a few dozen
cells, whose total area is not much larger than the circle itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pi,
    pmod,
    sequence,
    shiftleft,
    sin,
    sort_array,
)

from pawtally.functions.geo import (
    great_circle_miles,
    is_valid_coordinate,
    max_latitude_delta,
    max_longitude_delta,
)

MAX_BROADCAST_CELLS = 500_000

# Cells are about twenty metres wide at this level.
_FINEST_LEVEL = 20

# Bounding box padding, in degrees, so that rounding never drops a point on a circle's boundary.
_MARGIN = 1e-6


def join_within_radius(
    points: DataFrame, circles: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to containing circles with the same ``on`` key, and add ``distance_miles``.

    Points have ``lat`` and ``lon``; circles have ``centre_lat``, ``centre_lon`` and ``miles``.
    Invalid coordinates never match. Each point is looked up once per grid level used by any circle.
    The circles' cells are counted, and broadcast only up to `MAX_BROADCAST_CELLS`.
    """
    circle_cells = explode_to_cells(circles)
    cell_count, levels = circle_cells.agg(
        count("*"), sort_array(collect_set("level"))
    ).first()
    circle_cells = circle_cells.drop("level").hint(
        "broadcast" if cell_count <= MAX_BROADCAST_CELLS else "merge"
    )

    lat, lon = col("lat"), col("lon")
    point_cells = (
        points.filter(is_valid_coordinate(lat, lon))
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .withColumn("grid_row", _grid_row(lat))
        .withColumn("row_cells", _cells_in_row())
        .select(*points.columns, _cell_id(_grid_column(lon)).alias("cell"))
    )
    distance = great_circle_miles(col("centre_lat"), col("centre_lon"), lat, lon)
    return (
        point_cells.join(circle_cells, ["cell", *on])
        .withColumn("distance_miles", distance)
        .filter(col("distance_miles") <= col("miles"))
        .drop("cell")
    )


def explode_to_cells(circles: DataFrame) -> DataFrame:
    """Explode each circle into one row per ``cell`` of its bounding box, at its own ``level``."""
    lat = col("centre_lat")
    lon = col("centre_lon")
    miles = col("miles")
    lat_delta = least(max_latitude_delta(miles) + _MARGIN, lit(180.0))
    lon_delta = max_longitude_delta(lat, miles) + _MARGIN
    level = least(ceil(log2(180 / lat_delta)), lit(_FINEST_LEVEL)).cast("int")
    south = greatest(lat - lat_delta, lit(-90.0))
    north = least(lat + lat_delta, lit(90.0))
    west = _grid_column(lon - lon_delta)
    east = least(_grid_column(lon + lon_delta), west + col("row_cells") - 1)
    return (
        circles.filter(is_valid_coordinate(lat, lon) & (miles >= 0))
        .withColumn("level", level)
        .withColumn("grid_row", explode(sequence(_grid_row(south), _grid_row(north))))
        .withColumn("row_cells", _cells_in_row())
        .withColumn("grid_column", explode(sequence(west, east)))
        .select(*circles.columns, "level", _cell_id(col("grid_column")).alias("cell"))
    )


def _grid_row_count() -> Column:
    return F.pow(2, "level")


def _grid_row(lat: Column) -> Column:
    return floor((lat + 90) / 180 * _grid_row_count())


def _cells_in_row() -> Column:
    circumference = 2 * sin((col("grid_row") + 0.5) / _grid_row_count() * pi())
    return greatest(floor(circumference * _grid_row_count()), lit(1))


def _grid_column(lon: Column) -> Column:
    return floor((lon + 180) / 360 * col("row_cells"))


def _cell_id(grid_column: Column) -> Column:
    """Encode the grid level, row and column as a single ID. Columns wrap at the antimeridian."""
    bits = _FINEST_LEVEL + 2
    level_and_row = shiftleft(col("level").cast("long"), bits) + col("grid_row")
    return shiftleft(level_and_row, bits) + pmod(grid_column, "row_cells")
