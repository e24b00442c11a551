"""Geospatial radius counts and nearest-neighbour search.

Positions are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no
special handling. They are indexed in a grid of cubic cells as wide as the search radius, and each
centre searches only its own and adjacent cells. A cell is counted in aggregate if it lies entirely
within the radius and cannot contain the nearest neighbour. Of the remaining cells, dense ones are
subdivided and only sparse ones need pairwise distances. The result is exact and avoids an all-pairs
comparison in dense clusters.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.functions.geo import EARTH_RADIUS_KM, great_circle_km

SPARSE_CELL_THRESHOLD = 64

_POSITION_COLUMNS = ["longitude", "latitude"]
_CENTRE_COLUMNS = ["centre_longitude", "centre_latitude"]
_AXES = "xyz"
_CELL_COLUMNS = [f"cube_{axis}" for axis in _AXES]

# Each level splits a cell into four along each axis. The finest cells are a few millimetres wide.
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 12

# Points are scaled so that the radius is just under 1. This margin absorbs floating-point error.
_EPSILON = 1e-9


def find_neighbours_within_radius(
    centres: DataFrame,
    places: DataFrame,
    radius_km: float,
    sparse_threshold: int = SPARSE_CELL_THRESHOLD,
) -> DataFrame:
    """Add the `neighbours` count, `nearest_ident` and `nearest_km` to each centre.

    Both DataFrames need a unique `ident`, a `longitude` and a `latitude`, and `centres` must be a
    subset of `places`. A centre's neighbours are the other places at most `radius_km` away. Ties
    for the nearest neighbour are broken by the smallest `ident`.
    """
    coordinates = _cartesian_columns(radius_km)
    positions = scratch.materialize(
        places.groupBy(*_POSITION_COLUMNS)
        .agg(F.count("*").alias("places"), F.min("ident").alias("least_ident"))
        .withColumns(coordinates)
    )
    query_points = (
        centres.select(*_POSITION_COLUMNS).distinct().withColumns(coordinates)
    )
    query_points = query_points.toDF(
        *(f"centre_{name}" for name in query_points.columns)
    )
    neighbour_stats = (
        _search_grid(query_points, positions, radius_km, sparse_threshold)
        .groupBy(
            *(
                F.col(centre_col).alias(name)
                for centre_col, name in zip(_CENTRE_COLUMNS, _POSITION_COLUMNS)
            )
        )
        .agg(F.sum("places").alias("places"), F.min("nearest").alias("elsewhere"))
    )

    colocated_ident = F.get(
        F.filter("first_two", lambda ident: ident != F.col("ident")), 0
    )
    colocated_neighbour = F.when(
        colocated_ident.isNotNull(),
        F.struct(F.lit(0.0).alias("km"), colocated_ident.alias("ident")),
    )
    nearest = F.least(colocated_neighbour, F.col("elsewhere"))
    return (
        centres.join(neighbour_stats, _POSITION_COLUMNS)
        .join(
            _two_smallest_idents(places.join(centres, _POSITION_COLUMNS, "left_semi")),
            _POSITION_COLUMNS,
        )
        .select(
            *centres.columns,
            (F.col("places") - 1).alias("neighbours"),
            nearest["ident"].alias("nearest_ident"),
            nearest["km"].alias("nearest_km"),
        )
    )


def _search_grid(
    query_points: DataFrame,
    positions: DataFrame,
    radius_km: float,
    sparse_threshold: int,
) -> DataFrame:
    """Return partial counts of `places` within the radius and `nearest` candidates per centre."""
    frontier = query_points
    for axis in _AXES:
        centre_cell = F.floor(f"centre_{axis}")
        frontier = frontier.withColumn(
            f"cube_{axis}", F.explode(F.sequence(centre_cell - 1, centre_cell + 1))
        )

    partial_results = []
    for level in range(_MAX_LEVEL + 1):
        indexed_positions = positions.withColumns(
            {
                f"cube_{axis}": F.floor(F.col(axis) * _SPLITS_PER_AXIS**level)
                for axis in _AXES
            }
        )
        cells = _aggregate_cells(indexed_positions)
        if level > 0:
            frontier = _expand_frontier(frontier, cells)
        else:
            frontier = frontier.join(cells, _CELL_COLUMNS)
        classified_cells = scratch.materialize(
            _prune_cells(frontier, query_points.columns)
        )
        partial_results.append(
            classified_cells.filter("settled").select(*_CENTRE_COLUMNS, "places")
        )

        pending_cells = classified_cells.filter("NOT settled")
        is_dense = (F.col("positions") > sparse_threshold) & F.lit(level < _MAX_LEVEL)
        sparse_cells = pending_cells.filter(~is_dense).select(
            *_CENTRE_COLUMNS, *_CELL_COLUMNS
        )
        partial_results.append(
            _filter_pairs_by_distance(
                sparse_cells.join(indexed_positions, _CELL_COLUMNS), radius_km
            )
        )
        frontier = pending_cells.filter(is_dense).select(
            *query_points.columns, *_CELL_COLUMNS
        )
        if frontier.isEmpty():
            break
    return union_all(partial_results)


def _cartesian_columns(radius_km: float) -> dict[str, Column]:
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    scale = (1 - _EPSILON) / chord
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * scale,
        "y": F.cos(latitude) * F.sin(longitude) * scale,
        "z": F.sin(latitude) * scale,
    }


def _aggregate_cells(indexed_positions: DataFrame) -> DataFrame:
    """Compute each cell's position and place counts, an `example` point and a bounding box."""
    return indexed_positions.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("positions"),
        F.sum("places").alias("places"),
        F.min(F.struct(*_AXES)).alias("example"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _expand_frontier(frontier: DataFrame, child_cells: DataFrame) -> DataFrame:
    """Replace each frontier cell with its non-empty child cells."""
    parent_cols = {
        f"parent_{axis}": F.floor(F.col(f"cube_{axis}") / _SPLITS_PER_AXIS)
        for axis in _AXES
    }
    frontier = frontier.withColumnsRenamed(dict(zip(_CELL_COLUMNS, parent_cols)))
    return frontier.join(child_cells.withColumns(parent_cols), list(parent_cols))


def _prune_cells(frontier: DataFrame, centre_cols: list[str]) -> DataFrame:
    """Drop cells outside a centre's radius and mark those countable in aggregate as `settled`."""

    def euclidean_norm(axis_template: str) -> Column:
        return F.expr(
            f"sqrt({' + '.join(f'pow({axis_template.format(a=axis)}, 2)' for axis in _AXES)})"
        )

    cell_distances = frontier.select(
        *centre_cols,
        *_CELL_COLUMNS,
        "positions",
        "places",
        euclidean_norm(
            "greatest(low_{a} - centre_{a}, centre_{a} - high_{a}, 0)"
        ).alias("near"),
        euclidean_norm("greatest(centre_{a} - low_{a}, high_{a} - centre_{a})").alias(
            "far"
        ),
        euclidean_norm("example.{a} - centre_{a}").alias("to_example"),
    )
    # Any example point other than the centre itself bounds the nearest-neighbour distance.
    upper_bound = F.expr("min(nullif(to_example, 0))").over(
        Window.partitionBy(*_CENTRE_COLUMNS)
    )
    is_settled = (F.col("far") < 1 - 2 * _EPSILON) & (
        F.col("near") > upper_bound + _EPSILON
    )
    classified_cells = cell_distances.filter("near <= 1").withColumn(
        "settled", F.coalesce(is_settled, F.lit(False))
    )
    return classified_cells.drop("near", "far", "to_example")


def _filter_pairs_by_distance(pairs: DataFrame, radius_km: float) -> DataFrame:
    distance_km = great_circle_km(*map(F.col, _CENTRE_COLUMNS + _POSITION_COLUMNS))
    is_different_position = F.expr(
        "longitude <> centre_longitude OR latitude <> centre_latitude"
    )
    nearest = F.when(
        is_different_position, F.struct("km", F.col("least_ident").alias("ident"))
    )
    pairs_in_radius = pairs.withColumn("km", distance_km).filter(
        F.col("km") <= radius_km
    )
    return pairs_in_radius.select(*_CENTRE_COLUMNS, "places", nearest.alias("nearest"))


def _two_smallest_idents(places: DataFrame) -> DataFrame:
    """Return the two smallest idents per position, enough to find a co-located neighbour."""
    row_number = F.row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS).orderBy("ident")
    )
    first_two = places.withColumn("order", row_number).filter("order <= 2")
    return first_two.groupBy(*_POSITION_COLUMNS).agg(
        F.array(F.min("ident"), F.max("ident")).alias("first_two")
    )
