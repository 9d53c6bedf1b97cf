"""Radius counts and k-th nearest neighbour distances for each site, without a cross join.

Points are aggregated into a hierarchical grid in which dense cells are recursively split four by
four. Each cell stores its point count and a bounding radius around its centre, which bounds the
distance from any site to its points. Sites traverse the grid with one join per level, expanding
only the cells that these bounds cannot resolve. A dense city well inside the radius therefore costs
one row regardless of its point count, and an isolated site still finds very distant neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from pawtally.functions.geo import great_circle_miles, is_valid_coordinate
from pawtally.operators.columns import union_by_name, with_column_evaluated_once
from pawtally.operators.skew import get_shuffle_partitions
from pawtally.workspace import materialize

MAX_BROADCAST_NODES = 500_000

# Cells are 90 degrees wide at level 1 and about 15 centimetres wide at the finest level.
_LEVELS = 14

# Safety margin, well above the floating-point error of a distance calculation.
_MARGIN_MILES = 1e-3


class PointPyramid:
    """Hierarchical spatial index on ``lat`` and ``lon``, built separately for each ``on`` key.

    Points with invalid coordinates are dropped. A cell is dense, and gets split, if it has more
    than ``split_threshold`` distinct positions. Query sites must be distinct rows with valid
    ``lat`` and ``lon`` and the ``on`` columns; all their columns are preserved.
    """

    def __init__(
        self, points: DataFrame, on: Sequence[str] = (), split_threshold: int = 4
    ) -> None:
        self._on = list(on)
        valid_points = points.filter(is_valid_coordinate(col("lat"), col("lon")))
        positions = valid_points.groupBy(*on, "lat", "lon").agg(
            count("*").alias("weight")
        )
        self._nodes = materialize(
            self._build(
                materialize(positions.select("*", _finest_cell())), split_threshold
            )
        )
        self._level_sizes = sorted(self._nodes.groupBy("level").count().collect())

    def count_within(self, sites: DataFrame) -> DataFrame:
        """Add ``within``, the number of points at most ``miles`` away from each site."""

        def prune(frontier: DataFrame) -> DataFrame:
            in_range = frontier.filter(_min_distance() <= col("miles"))
            return in_range.withColumn(
                "cell", when(_max_distance() > col("miles"), col("cell"))
            )

        contributions = union_by_name([sites, self._descend(sites, prune)])
        return contributions.groupBy(sites.columns).agg(
            zeroifnull(F.sum("weight")).alias("within")
        )

    def distance_to(self, sites: DataFrame, k: int) -> DataFrame:
        """Add ``miles``, the distance to the ``k``-th nearest point, or null if there is none."""
        if k < 1:
            raise ValueError(f"the nearest point is number 1, not {k}")
        site_window = Window.partitionBy(sites.columns)
        has_k_points = F.sum("weight").over(site_window.orderBy(_max_distance())) >= k

        def prune(frontier: DataFrame) -> DataFrame:
            upper_bounds = frontier.withColumn(
                "miles", when(has_k_points, _max_distance())
            )
            bounded = upper_bounds.withColumn("miles", F.min("miles").over(site_window))
            return bounded.filter(
                col("miles").isNull() | (_min_distance() <= col("miles"))
            )

        nearest = self._descend(sites, prune)
        return nearest.groupBy(sites.columns).agg(F.min("miles").alias("miles"))

    def _descend(
        self, sites: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """At each level, expand every unresolved ``cell`` into its children and apply ``prune``."""
        null_distance = lit(None).cast("double")
        root_columns = {
            "cell": lit(1),
            "weight": lit(0),
            "distance": null_distance,
            "reach": null_distance,
        }
        frontier = sites.repartition(
            get_shuffle_partitions(sites), *sites.columns
        ).withColumns(root_columns)
        node = col("node")
        distance = great_circle_miles(col("lat"), col("lon"), node.lat, node.lon)
        for level, node_count in self._level_sizes or [(0, 0)]:
            children = self._nodes.filter(col("level") == level).drop("level")
            children = children.hint(
                "broadcast" if node_count <= MAX_BROADCAST_NODES else "merge"
            )
            expanded = frontier.join(children, [*self._on, "cell"], "left")
            with_distance = with_column_evaluated_once(
                expanded, "distance", coalesce(distance, "distance")
            )
            node_columns = (
                coalesce(node[name], name).alias(name) for name in ("weight", "reach")
            )
            frontier = prune(
                with_distance.select(
                    *sites.columns, node.cell.alias("cell"), "distance", *node_columns
                )
            )
        return frontier

    def _build(self, positions: DataFrame, split_threshold: int) -> DataFrame:
        """Build a ``node`` per dense cell and position, keyed by its deepest dense ancestor ``cell``."""
        cell_key = [*self._on, "level", "cell"]
        is_root = col("level") == 0
        ancestors = (
            shiftright("finest", 4 * (_LEVELS - n)) for n in range(_LEVELS + 1)
        )
        paths = positions.select(
            "*", posexplode(array(*ancestors)).alias("level", "cell")
        )
        dense_cells = materialize(
            paths.groupBy(cell_key)
            .agg(
                count("*").alias("positions"),
                F.sum("weight").alias("weight"),
                *(
                    array(F.min(axis), F.max(axis)).alias(f"{axis}s")
                    for axis in ("lat", "lon")
                ),
            )
            .filter((col("positions") > split_threshold) | is_root)
        )

        lats, lons = col("lats"), col("lons")
        lat = (lats[0] + lats[1]) / 2
        lon = (lons[0] + lons[1]) / 2
        # In a bounding box of up to 90 degrees, the farthest point from the centre is a corner.
        corner_distances = (
            great_circle_miles(lat, lon, lats[side], lons[0]) for side in (0, 1)
        )
        internal_nodes = dense_cells.filter(~is_root).select(
            *self._on,
            col("level") - 1,
            shiftright("cell", 4),
            _node_struct(
                col("cell"), lat, lon, greatest(*corner_distances) + _MARGIN_MILES
            ),
        )
        null_cell = lit(None).cast("long")
        leaf_nodes = (
            paths.join(dense_cells, cell_key, "left_semi")
            .groupBy(*self._on, "lat", "lon", "weight")
            .agg(F.max("level").alias("level"), F.max("cell").alias("cell"))
            .select(
                *cell_key, _node_struct(null_cell, col("lat"), col("lon"), lit(0.0))
            )
        )
        return leaf_nodes.union(internal_nodes)


def _finest_cell() -> Column:
    """Return a position's finest-level cell ID: a leading 1, followed by four bits per level."""
    grid_size = 4**_LEVELS
    row = floor((col("lat") + 90) / 360 * grid_size)
    column = least(floor((col("lon") + 180) / 360 * grid_size), lit(grid_size - 1))
    # Formatting in base 4 and parsing as base 16 spaces the digits four bits apart for interleaving.
    row, column = (conv(conv(n.cast("string"), 10, 4), 16, 10) for n in (row, column))
    return (16**_LEVELS + 4 * row.cast("long") + column.cast("long")).alias("finest")


def _node_struct(cell: Column, lat: Column, lon: Column, reach: Column) -> Column:
    fields = {"cell": cell, "lat": lat, "lon": lon, "reach": reach}
    return struct(
        *(value.alias(name) for name, value in fields.items()), "weight"
    ).alias("node")


def _min_distance() -> Column:
    return col("distance") - col("reach")


def _max_distance() -> Column:
    return col("distance") + col("reach")
