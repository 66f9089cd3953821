"""Low-dimensional nearest-neighbour search using equi-joins on a multi-resolution grid.

Cell size doubles at each level. Per-cell counts give each target a search radius guaranteed to
contain enough candidates. The target then probes only the cells overlapping that radius, at the
level whose cell size roughly matches it. Dense regions are searched at fine levels and sparse ones
at coarse levels, so the candidate pairs per target stay roughly constant as the data grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.operators.joins import salted_join
from gridweather.runtime import materialize, get_parallelism


def nearest_neighbours(
    targets_df: DataFrame,
    candidates_df: DataFrame,
    axes: Sequence[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Return (target, rank, candidate, distance) for the ``k`` candidates nearest to each target.

    ``target`` and ``candidate`` are structs of the columns not in ``axes``, which must uniquely
    identify each row. Each distance is within ``tolerance`` of that of the exact neighbour of the
    same rank: candidates closer together than that are treated as interchangeable, so duplicate
    points contribute at most ``k`` candidates.
    """
    grid = _Grid(
        targets_df.select(*axes).union(candidates_df.select(*axes)), axes, tolerance
    )
    cell_window = Window.partitionBy(
        *(grid.cell(F.col(axis), axis, F.lit(0)) for axis in axes)
    )
    candidates_df = materialize(
        _pack_non_axis_columns(candidates_df, axes, "candidate")
        .withColumn("_copy", F.row_number().over(cell_window.orderBy("candidate")))
        .filter(F.col("_copy") <= k)
        .drop("_copy")
    )
    radii_df = materialize(
        _with_search_radius(
            _pack_non_axis_columns(targets_df, axes, "target"), candidates_df, grid, k
        )
    )
    levels = radii_df.agg(F.collect_set("level")).first()[0]

    probes_df = radii_df.repartition(get_parallelism(targets_df.sparkSession))
    for axis, cell_col in zip(axes, grid.cell_names):
        bounds = (F.col(axis) - F.col("radius"), F.col(axis) + F.col("radius"))
        cell_range = F.sequence(
            *(grid.cell(bound, axis, F.col("level")) for bound in bounds)
        )
        probes_df = probes_df.withColumn(cell_col, F.explode(cell_range))
    indexed_df = grid.on_levels(candidates_df, levels).withColumnsRenamed(
        {a: f"_to_{a}" for a in axes}
    )

    rank_window = Window.partitionBy("target").orderBy("distance", "candidate")
    return (
        # Force a sort-merge join: Spark badly underestimates both sides, so broadcasting is unsafe.
        probes_df.join(indexed_df.hint("merge"), grid.key)
        .withColumn(
            "distance", _euclidean_norm([F.col(a) - F.col(f"_to_{a}") for a in axes])
        )
        .filter(F.col("distance") <= F.col("radius"))
        .select(
            "target",
            F.row_number().over(rank_window).alias("rank"),
            "candidate",
            "distance",
        )
        .filter(F.col("rank") <= k)
    )


class _Grid:
    """Multi-level cubic grid. Level 0 cells have the given diagonal; the top level is one cell."""

    def __init__(self, points_df: DataFrame, axes: Sequence[str], diagonal: float):
        extent = points_df.agg(
            *(F.struct(F.min(axis), F.max(axis)) for axis in axes)
        ).first()
        self.axes = axes
        self.unit = diagonal / math.sqrt(len(axes))
        self.origin = {axis: low or 0.0 for axis, (low, _) in zip(axes, extent)}
        max_span = max((high or 0.0) - (low or 0.0) for low, high in extent)
        self.top_level = int(max_span / self.unit).bit_length()
        self.cell_names = [f"_cell_{axis}" for axis in axes]
        self.key = ["level", *self.cell_names]

    def cell(self, coordinate: Column, axis: str, level: Column) -> Column:
        base_index = F.floor((coordinate - self.origin[axis]) / self.unit)
        return F.call_function("shiftright", base_index, level)

    def on_levels(self, points_df: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Explode each point into one row per level, with its cell indices at that level."""
        cell_indices = [
            self.cell(F.col(axis), axis, F.col("level")) for axis in self.axes
        ]
        exploded_df = points_df.withColumn(
            "level", F.explode(F.lit(list(levels)).cast("array<int>"))
        )
        return exploded_df.withColumns(dict(zip(self.cell_names, cell_indices)))


def _with_search_radius(
    targets_df: DataFrame, candidates_df: DataFrame, grid: _Grid, k: int
) -> DataFrame:
    """Add a ``radius`` covering at least ``k`` candidates (all, if fewer) and a search ``level``.

    For each sufficiently populated cell containing the target, take the distance to the farthest
    corner of its candidates' bounding box. The radius is the smallest of these distances.
    """
    levels = range(grid.top_level + 1)
    bounding_boxes_df = (
        grid.on_levels(candidates_df, levels)
        .groupBy(*grid.key)
        .agg(
            F.count("*").alias("_points"),
            *(F.min(axis).alias(f"_low_{axis}") for axis in grid.axes),
            *(F.max(axis).alias(f"_high_{axis}") for axis in grid.axes),
        )
        .filter((F.col("_points") >= k) | (F.col("level") == grid.top_level))
    )
    bound_offsets = [
        (F.col(a) - F.col(f"_low_{a}"), F.col(f"_high_{a}") - F.col(a))
        for a in grid.axes
    ]
    max_distance = _euclidean_norm([F.greatest(*offsets) for offsets in bound_offsets])
    level = F.ceil(F.log2(F.greatest(F.col("radius") / grid.unit, F.lit(1.0))))
    return (
        # Salt the join: at coarse levels, nearly all targets fall into a few cells.
        salted_join(
            grid.on_levels(targets_df, levels),
            bounding_boxes_df.hint("merge"),
            grid.key,
        )
        .groupBy("target", *grid.axes)
        # Add an epsilon so floating-point error cannot exclude a candidate exactly on the corner.
        .agg((F.min(max_distance) + 1e-9).alias("radius"))
        .withColumn("level", level.cast("int"))
    )


def _pack_non_axis_columns(
    df: DataFrame, axes: Sequence[str], output_col: str
) -> DataFrame:
    return df.select(
        F.struct(*(c for c in df.columns if c not in axes)).alias(output_col), *axes
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
