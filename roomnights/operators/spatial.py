"""Exact radius and nearest-neighbour searches, implemented as equi-joins on a 3D grid.

Each centre is assigned to one cell (``cube``), and each point is replicated to at most eight cells within range.
All matches for a centre are therefore produced in one task and can be aggregated there, before any shuffle.

To avoid all-pairs comparisons in dense areas, points at the same position are pre-aggregated, and
cells that are still dense are matched as a whole or searched with a smaller radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from roomnights.functions.geo import to_cartesian, chord_length_m, haversine_m
from roomnights.operators.keyed import join_dimension, top_n_per_group
from roomnights.session import checkpointed

POSITION_COLUMNS = ["latitude", "longitude"]

# A cell with more distinct point positions than this is dense and is not searched pairwise.
DENSE_CELL_THRESHOLD = 1024

# Points with more value columns than this use larger cells: more comparisons, but 2.4 copies per point instead of 8.
_MANY_VALUES = 16
_COARSE_CELL_SCALE = 3

# Each task aggregates about 64 MB of results; _KEY_VALUES accounts for the key overhead of each result.
_VALUES_PER_TASK = 8_000_000
_KEY_VALUES = 8
_MAX_TASKS = 20_000

_AXES = ("x", "y", "z")
_CORNERS = tuple(itertools.product((0, 1), repeat=len(_AXES)))
_MILLIMETRE = 0.001


class _GridCells(NamedTuple):
    """Search centres and point positions, each with the grid cell ID ``cube`` as the join key."""

    centres: DataFrame
    positions: DataFrame

    def union(self, other: _GridCells | None) -> _GridCells:
        return (
            self
            if other is None
            else _GridCells(*map(DataFrame.unionByName, self, other))
        )

    def without_boxes(self) -> _GridCells:
        return _GridCells(*(df.drop("low", "high") for df in self))


def aggregate_within(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    kind: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each distinct position in ``centres``, aggregate the points at most ``radius_m`` away.

    ``agg_funcs`` maps point columns to aggregate functions that can be reapplied to partial results,
    such as ``F.sum`` or ``F.min``. ``by`` lists additional grouping columns, and ``kind`` lists columns
    that must be equal between a point and a centre. Rows with a null position or ``kind`` value are ignored.
    """
    group_cols = [*POSITION_COLUMNS, *kind, *by]
    sparse_matches, dense_matches = _find_matches(
        centres, points, radius_m, agg_funcs, by, kind, crowd
    )
    # Each centre has one cell, so adding it to the grouping key reuses the partitioning and avoids a shuffle.
    totals = _merge_by_key(sparse_matches, ["cube", *group_cols], agg_funcs).drop(
        "cube"
    )
    return (
        totals
        if dense_matches is None
        else totals.unionByName(_merge_by_key(dense_matches, group_cols, agg_funcs))
    )


def matches_within(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    kind: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the partial aggregates used by ``aggregate_within``: one row per centre position and point group.

    Each point within the radius is in exactly one of the centre's groups, and the points of a group
    are within the radius of each other. In sparse cells, a group contains the points at one position.
    """
    sparse_matches, dense_matches = _find_matches(
        centres, points, radius_m, agg_funcs, by, kind, crowd
    )
    return (
        sparse_matches.drop("cube")
        if dense_matches is None
        else sparse_matches.drop("cube").unionByName(dense_matches)
    )


def find_nearest(
    centres: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    k: int,
    tie_break: str,
    kind: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find the ``k`` nearest candidates of the same ``kind`` within ``radius_m`` of each distinct centre position.

    The result has the centre's position and ``kind`` columns, the candidate's other columns, and ``distance_m``
    rounded to the millimetre. Ties are ordered by ascending ``tie_break``. If any cell is dense, the
    search starts with a smaller radius and expands only for centres with fewer than ``k`` matches.
    """
    location_key = [*POSITION_COLUMNS, *kind]
    # Prune early: a search can only return the first k candidates at any one position.
    candidates = checkpointed(
        top_n_per_group(candidates, location_key, [tie_break], k).drop("position")
    )

    def search(query_centres: DataFrame, search_radius_m: float) -> DataFrame:
        max_chord_m = chord_length_m(search_radius_m)
        pairs = _join_within_radius(
            _assign_centre_cells(query_centres, max_chord_m, kind),
            _explode_to_nearby_cells(candidates, max_chord_m, kind),
            max_chord_m,
            kind,
        )
        distance = haversine_m(
            *map(col, ("centre_latitude", "centre_longitude", *POSITION_COLUMNS))
        )
        distances_df = pairs.select(
            *(col(f"centre_{name}").alias(name) for name in location_key),
            *(name for name in candidates.columns if name not in location_key),
            F.round(distance, 3).alias("distance_m"),
        )
        return top_n_per_group(distances_df, location_key, ["distance_m", tie_break], k)

    radii = [radius_m]
    while radii[-1] > 10 * _MILLIMETRE:
        if _find_dense_cells(
            _explode_to_nearby_cells(candidates, chord_length_m(radii[-1]), kind), crowd
        ).isEmpty():
            break
        radii.append(radii[-1] / 4)

    results = []
    for inner_radius_m in reversed(radii[1:]):
        # Exclude the boundary: after rounding, a candidate just inside the radius could tie with one just outside.
        neighbours = checkpointed(
            search(centres, inner_radius_m).filter(
                col("distance_m") < inner_radius_m - _MILLIMETRE
            )
        )
        completed_centres = neighbours.filter(col("position") == k).select(
            *location_key
        )
        results.append(neighbours.join(completed_centres, location_key, "left_semi"))
        centres = checkpointed(
            centres.select(*location_key)
            .distinct()
            .join(completed_centres, location_key, "left_anti")
        )
    return reduce(DataFrame.unionByName, results, search(centres, radius_m)).drop(
        "position"
    )


def _find_matches(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    by: Sequence[str],
    kind: Sequence[str],
    crowd: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return sparse-cell matches, partitioned by ``cube``, and dense-cell matches (``None`` if no cell is dense)."""
    max_chord_m = chord_length_m(radius_m)
    location_key = [*POSITION_COLUMNS, *kind]
    aggregated_points = checkpointed(
        _merge_by_key(points, [*location_key, *by], agg_funcs)
    )
    centre_cols = [col(f"centre_{name}").alias(name) for name in location_key]
    output_cols = [*centre_cols, *by, *agg_funcs]

    # Spark would size partitions by their input, but each centre can produce a result for every group of points.
    n_results = centres.count() * (
        aggregated_points.select(*by).distinct().count() if by else 1
    )
    n_partitions = min(
        n_results * (len(agg_funcs) + _KEY_VALUES) // _VALUES_PER_TASK, _MAX_TASKS
    )
    n_partitions = max(
        n_partitions, centres.sparkSession.sparkContext.defaultParallelism
    )
    scale = _COARSE_CELL_SCALE if len(agg_funcs) > _MANY_VALUES else 1

    def search(query_centres: DataFrame, candidates: DataFrame) -> DataFrame:
        join_inputs = _assign_centre_cells(
            query_centres, max_chord_m, kind, scale
        ), _explode_to_nearby_cells(candidates, max_chord_m, kind, scale)
        return _join_within_radius(
            *(df.repartition(n_partitions, "cube") for df in join_inputs),
            max_chord_m,
            kind,
        ).select("cube", *output_cols)

    grid = _GridCells(
        _assign_centre_cells(centres, max_chord_m, kind),
        _explode_to_nearby_cells(
            aggregated_points.select(location_key).distinct(), max_chord_m, kind
        ),
    )
    dense_cell_ids = _find_dense_cells(grid.positions, crowd).select("cube")
    if dense_cell_ids.isEmpty():
        return search(centres, aggregated_points), None
    dense_cell_ids = checkpointed(dense_cell_ids)
    sparse_cells, dense_cells = (
        _GridCells(*(df.join(dense_cell_ids, "cube", how) for df in grid))
        for how in ("left_anti", "left_semi")
    )

    sparse_subcells, contained_cells = _split_dense_cells(
        dense_cells, max_chord_m, crowd
    )
    pairwise_matches = _join_within_radius(
        sparse_subcells.centres,
        sparse_subcells.positions.join(aggregated_points, location_key),
        max_chord_m,
        kind,
    )
    cell_totals = _merge_by_key(
        contained_cells.positions.join(aggregated_points, location_key),
        ["cube", *kind, *by],
        agg_funcs,
    )
    contained_matches = join_dimension(
        contained_cells.centres, cell_totals, "cube", "inner"
    ).filter(_kind_join_condition(kind))
    sparse_matches = search(
        sparse_cells.centres.select(centre_cols),
        aggregated_points.join(sparse_cells.positions, location_key, "left_semi"),
    )
    return sparse_matches, pairwise_matches.select(output_cols).unionByName(
        contained_matches.select(output_cols)
    )


def _split_dense_cells(
    cells: _GridCells, max_chord_m: float, crowd: int
) -> tuple[_GridCells, _GridCells | None]:
    """Split cells into sparse ones to search pairwise and dense ones fully contained in a centre's radius.

    A centre matches a whole dense cell if the cell's bounding box is within the radius and its diagonal
    is no longer than the radius. Otherwise the box is recursively subdivided into octants.
    """
    dense_boxes = _find_dense_cells(cells.positions, crowd)
    if dense_boxes.isEmpty():
        return cells, None
    dense_boxes = checkpointed(dense_boxes)
    centres = checkpointed(
        cells.centres.join(dense_boxes, "cube").filter(
            _min_distance_to_box() <= max_chord_m
        )
    )
    positions = checkpointed(cells.positions.join(dense_boxes, "cube"))

    is_contained = (_max_distance_to_box() <= max_chord_m) & (
        _box_diagonal() <= max_chord_m
    )
    unresolved_centres = centres.filter(~is_contained)
    unresolved_positions = join_dimension(
        positions, unresolved_centres.select("cube").distinct(), "cube", "left_semi"
    )
    all_octant_ids = array(
        *(xxhash64("cube", *map(lit, corner)) for corner in _CORNERS)
    )
    octant_id = xxhash64("cube", *map(_box_half, _AXES))
    subcells = _GridCells(
        unresolved_centres.withColumn("cube", explode(all_octant_ids)),
        unresolved_positions.withColumn("cube", octant_id),
    )

    sparse_cells = _GridCells(
        *(df.join(dense_boxes, "cube", "left_anti") for df in cells)
    )
    contained_cells = _GridCells(centres.filter(is_contained), positions)
    sparse_subcells, contained_subcells = _split_dense_cells(
        subcells.without_boxes(), max_chord_m, crowd
    )
    return sparse_cells.union(sparse_subcells), contained_cells.union(
        contained_subcells
    )


def _merge_by_key(
    df: DataFrame, key: Sequence[str], agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    return df.groupBy(*key).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _with_cartesian_coordinates(df: DataFrame, kind: Sequence[str]) -> DataFrame:
    return df.dropna(subset=[*POSITION_COLUMNS, *kind]).withColumns(
        to_cartesian(*map(col, POSITION_COLUMNS))
    )


def _to_grid_units(axis: str, max_chord_m: float, scale: int) -> Column:
    """Divide by the cell size, just over ``scale`` search diameters, so a search spans at most two cells per axis."""
    return col(axis) / (scale * (2 * max_chord_m + _MILLIMETRE))


def _assign_centre_cells(
    centres: DataFrame, max_chord_m: float, kind: Sequence[str], scale: int = 1
) -> DataFrame:
    cartesian_df = _with_cartesian_coordinates(
        centres.select(*POSITION_COLUMNS, *kind).distinct(), kind
    )
    cell_id = xxhash64(
        *kind, *(floor(_to_grid_units(axis, max_chord_m, scale)) for axis in _AXES)
    )
    return cartesian_df.select(
        *(col(name).alias(f"centre_{name}") for name in cartesian_df.columns),
        cell_id.alias("cube"),
    )


def _explode_to_nearby_cells(
    points: DataFrame, max_chord_m: float, kind: Sequence[str], scale: int = 1
) -> DataFrame:
    def get_cell_range(axis: str) -> tuple[Column, Column]:
        grid_coord = _to_grid_units(axis, max_chord_m, scale)
        grid_radius = 0.5 / scale
        first_cell = floor(grid_coord - grid_radius)
        return first_cell, (
            first_cell + 1 if scale == 1 else floor(grid_coord + grid_radius)
        )

    cell_ids = array(
        *(
            xxhash64(*kind, *cell_index)
            for cell_index in itertools.product(*map(get_cell_range, _AXES))
        )
    )
    return _with_cartesian_coordinates(points, kind).withColumn(
        "cube", explode(cell_ids if scale == 1 else array_distinct(cell_ids))
    )


def _join_within_radius(
    centres: DataFrame, points: DataFrame, max_chord_m: float, kind: Sequence[str]
) -> DataFrame:
    """Sort-merge join centres to points in range; broadcasting centres would scatter their matches across tasks."""
    distance = _length([col(f"centre_{axis}") - col(axis) for axis in _AXES])
    return centres.join(points.hint("merge"), "cube").filter(
        (distance <= max_chord_m) & _kind_join_condition(kind)
    )


def _kind_join_condition(kind: Sequence[str]) -> Column:
    """Require equal ``kind`` columns. The cell ID already hashes them, so this guards against hash collisions."""
    return reduce(
        lambda acc, name: acc & (col(f"centre_{name}") == col(name)), kind, lit(True)
    )


def _find_dense_cells(points: DataFrame, crowd: int) -> DataFrame:
    """Return cells with more than ``crowd`` points, with the ``low`` and ``high`` corners of their bounding box."""
    low = struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low")
    high = struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high")
    cell_stats = points.groupBy("cube").agg(count("*").alias("size"), low, high)
    return cell_stats.filter(col("size") > crowd).drop("size")


def _box_half(axis: str) -> Column:
    """Return which half (0 or 1) of its bounding box a point is in. Distinct extremes are always separated."""
    return (col(axis) - col("low")[axis] > col("high")[axis] - col(axis)).cast("int")


def _box_offsets(axis: str) -> tuple[Column, Column]:
    """Return the signed bounding box offsets ``low - centre`` and ``centre - high`` along ``axis``."""
    return (
        col("low")[axis] - col(f"centre_{axis}"),
        col(f"centre_{axis}") - col("high")[axis],
    )


def _min_distance_to_box() -> Column:
    return _length([greatest(*_box_offsets(axis), lit(0.0)) for axis in _AXES])


def _max_distance_to_box() -> Column:
    return _length([least(*_box_offsets(axis)) for axis in _AXES])


def _box_diagonal() -> Column:
    return _length([col("high")[axis] - col("low")[axis] for axis in _AXES])


def _length(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)
