"""Cluster stations whose deviations from their zone's mean temperature are correlated.

Each pair of stations is correlated over its own overlapping days, so no index or sketch can prune
pairs exactly. To avoid materializing the pairs as rows, a zone's stations are hashed into blocks of
bounded size. Each pair of blocks forms a tile that is computed with matrix products and returns one
row per linked station. This splits a large zone into many small tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.analysis.sensor_faults import collect_deviation_series
from gridweather.operators.components import connected_components
from gridweather.operators.joins import salted_join
from gridweather.runtime import materialize, get_parallelism

# Variance below this (in degrees squared) is floating-point noise; treat the series as constant.
_MIN_VARIANCE = 1e-12
# Multiply in chunks of days so that a tile's memory use does not grow with history length.
_DAYS_PER_CHUNK = 366


def cluster_similar_stations(
    weather: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = 60,
    block_size: int = 1_000,
) -> DataFrame:
    """Return each station's link count and cluster, labelled by the cluster's lowest station id."""
    star_edges = materialize(
        _find_linked_stations(weather, min_correlation, min_days, block_size)
    )
    components = connected_components(star_edges.select("estacion_id", "hub")).toDF(
        "estacion_id", "group"
    )
    link_counts = star_edges.groupBy("estacion_id").agg(F.sum("links").alias("links"))
    component_sizes = components.groupBy(F.col("group").alias("group_id")).agg(
        F.count("*").alias("filas")
    )
    stations = (
        weather.select("estacion_id")
        .distinct()
        .join(link_counts, "estacion_id", "left")
        .join(components, "estacion_id", "left")
        .withColumn("group_id", F.coalesce("group", "estacion_id"))
    )
    return (
        salted_join(stations, component_sizes, ["group_id"], "left", component_sizes)
        .fillna(0, ["filas", "links"])
        .select(
            "estacion_id", "group_id", (F.col("filas") + 1).alias("group_size"), "links"
        )
    )


def _find_linked_stations(
    weather: DataFrame, min_correlation: float, min_days: int, block_size: int
) -> DataFrame:
    """Return each linked station's link count and component root (``hub``) per tile."""
    reading_count = F.sum(F.array_size("days")).over(Window.partitionBy("estacion_id"))
    series = materialize(
        collect_deviation_series(weather, "estacion_id", "zone_id")
        .withColumn("readings", reading_count)
        .where(F.col("readings") >= min_days)
        .drop("readings")
    )
    station_zones = series.select("estacion_id", F.col("zone_id").alias("tile_zone"))
    zone_sizes = station_zones.groupBy("tile_zone").agg(F.count("*").alias("filas"))
    # If a station changed zones, replicate its full history to the tiles of each zone.
    tiles = (
        salted_join(station_zones, zone_sizes, ["tile_zone"], sizes=zone_sizes)
        .withColumn("blocks", F.ceil(F.col("filas") / block_size))
        .join(series, "estacion_id")
        .withColumn("block", F.pmod(F.xxhash64("estacion_id"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
    )

    def process_tile(tile_key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return _link_stations_in_tile(*tile_key, tile, min_correlation, min_days)

    tile_key = ["tile_zone", "left", "right"]
    return (
        tiles.repartition(get_parallelism(weather.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(process_tile, "estacion_id string, hub string, links bigint")
    )


def _link_stations_in_tile(
    tile_zone: str,
    left_block: int,
    right_block: int,
    tile: pd.DataFrame,
    min_correlation: float,
    min_days: int,
) -> pd.DataFrame:
    left_series = tile[tile["block"] == left_block]
    right_series = tile[tile["block"] == right_block]
    left_indices, left_ids = pd.factorize(left_series["estacion_id"])
    right_indices, right_ids = pd.factorize(right_series["estacion_id"])

    moments = np.zeros((6, len(left_ids), len(right_ids)))
    owned_by_tile = np.ones(moments.shape[1:], dtype=bool)
    for shared_zone in sorted(
        set(left_series["zone_id"]) & set(right_series["zone_id"])
    ):
        left_mask = left_series["zone_id"] == shared_zone
        right_mask = right_series["zone_id"] == shared_zone
        pair_indices = np.ix_(left_indices[left_mask], right_indices[right_mask])
        for total, zone_moment in zip(
            moments,
            _compute_pair_moments(left_series[left_mask], right_series[right_mask]),
        ):
            total[pair_indices] += zone_moment
        # Assign a pair that shares several zones to the lowest zone id to avoid double counting.
        owned_by_tile[pair_indices] &= shared_zone >= tile_zone

    adjacency = (
        owned_by_tile
        & (moments[0] >= min_days)
        & (_correlations_from_moments(*moments).round(6) >= min_correlation)
    )
    if left_block == right_block:
        ids = left_ids
        edges = np.nonzero(np.triu(adjacency, 1))
    else:
        src, dst = np.nonzero(adjacency)
        ids = left_ids.append(right_ids)
        edges = (src, dst + len(left_ids))
    link_counts = np.bincount(np.concatenate(edges), minlength=len(ids))
    star_edges = pd.DataFrame(
        {
            "estacion_id": ids,
            "hub": ids[_find_component_roots(len(ids), *edges)],
            "links": link_counts,
        }
    )
    return star_edges[link_counts > 0]


def _compute_pair_moments(
    left_series: pd.DataFrame, right_series: pd.DataFrame
) -> np.ndarray:
    """Compute the count and sums of x, y, x^2, y^2 and xy over each pair's overlapping days."""
    days = np.unique(np.concatenate([*left_series["days"], *right_series["days"]]))
    moments = np.zeros((6, len(left_series), len(right_series)))
    for start in range(0, len(days), _DAYS_PER_CHUNK):
        chunk_days = days[start : start + _DAYS_PER_CHUNK]
        (x, has_x), (y, has_y) = _to_dense_matrices(
            left_series, chunk_days
        ), _to_dense_matrices(right_series, chunk_days)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (a, b) in zip(moments, factors):
            total += a @ b.T
    return moments


def _to_dense_matrices(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Build two station-by-day matrices: the deviations and a mask that is 1 where one exists."""
    matrices = np.zeros((2, len(series), len(days)))
    for row, (station_days, values) in enumerate(zip(series["days"], series["values"])):
        day_slice = slice(*station_days.searchsorted([days[0], days[-1] + 1]))
        day_indices = days.searchsorted(station_days[day_slice])
        matrices[0, row, day_indices], matrices[1, row, day_indices] = (
            values[day_slice],
            1.0,
        )
    return matrices


def _correlations_from_moments(n, sum_x, sum_y, sum_xx, sum_yy, sum_xy) -> np.ndarray:
    """Compute Pearson correlations from :func:`_compute_pair_moments`; NaN for constant series."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ss_x = sum_xx - sum_x * sum_x / n
        ss_y = sum_yy - sum_y * sum_y / n
        has_variance = np.minimum(ss_x, ss_y) > _MIN_VARIANCE * n
        return np.where(
            has_variance, (sum_xy - sum_x * sum_y / n) / np.sqrt(ss_x * ss_y), np.nan
        )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots
