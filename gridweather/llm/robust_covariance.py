"""Minimum covariance determinant (MCD) estimation for groups of any size, without subsampling.

The estimate is the mean and covariance of the *support*: the half of a group with the smallest
covariance determinant. Fitting follows nested FAST-MCD (Rousseeuw and Van Driessen, 1999): each
bounded-size block tries several initial estimates, the blocks' best supports are pooled, and
concentration steps (C-steps) run over the whole group until the determinant converges. In a C-step,
blocks emit only partial sums per narrow distance band, so a large group is never collected in one task.

Covariances are regularised by adding the identity (following Boudt et al., 2020), since a feature may
be constant in most rows. Features must therefore be scaled so that their noise level is 1.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.frames import broadcast_if_small, ceil_div, materialise

BLOCK_POINTS = 2**14

_RANDOM_STARTS = 10
_BANDS_PER_DOUBLING = 32
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class Estimate:
    """A centre and a whitening matrix that maps deviations to uncorrelated, unit-variance components."""

    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray, consistency: float) -> "Estimate":
        """Build an estimate from the summed outer products of the augmented rows (1, *point)."""
        centre = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        scatter = consistency * covariance + np.eye(len(centre))
        return cls(centre, np.linalg.inv(np.linalg.cholesky(scatter)))

    @property
    def log_determinant(self) -> float:
        return -2 * np.log(np.diag(self.whitening)).sum()

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.centre) @ self.whitening.T).sum(axis=1)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the regularised incomplete gamma function."""
    x = value / 2
    shapes = dof / 2 + np.arange(int(value) + 100)
    return sum(
        math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(n_features: int) -> float:
    """Return the factor that scales the covariance of the central half of normal data to the full covariance."""
    return 0.5 / chi_square_cdf(chi_square_quantile(0.5, n_features), n_features + 2)


def fit_groups(
    df: DataFrame, n_features: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Fit MCD to (group string, point) rows and return (group, centre, whitening, log_determinant)."""
    consistency = consistency_factor(n_features)
    blocks_df = materialise(_split_into_blocks(df, block_points))

    def band_by_support(
        block: dict, points: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        support = _find_best_support(points, weights, consistency)
        yield from enumerate(
            [
                _compute_weighted_moments(points, support),
                _compute_weighted_moments(points, weights - support),
            ]
        )

    def band_by_distance(
        block: dict, points: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        estimate = Estimate(np.array(block["centre"]), np.array(block["whitening"]))
        bands = np.floor(
            np.log2(estimate.squared_distances(points) + 1e-6) * _BANDS_PER_DOUBLING
        )
        order = np.argsort(bands, kind="stable")
        band_ids, band_starts = np.unique(bands[order], return_index=True)
        for band_id, indices in zip(band_ids, np.split(order, band_starts[1:])):
            yield int(band_id), _compute_weighted_moments(
                points[indices], weights[indices]
            )

    def run_step(blocks_df: DataFrame, band_func: Callable) -> DataFrame:
        return materialise(
            _refit_on_nearest_halves(
                _compute_band_moments(blocks_df, band_func), n_features, consistency
            )
        )

    active_df = run_step(
        blocks_df.withColumn("log_determinant", F.lit(math.inf)), band_by_support
    )
    converged_dfs = []
    while n_active := active_df.count():
        estimates_df = broadcast_if_small(
            active_df.drop("improved"), n_active * (n_features + 2) ** 2
        )
        updated_df = run_step(blocks_df.join(estimates_df, "group"), band_by_distance)
        converged_dfs.append(updated_df.filter("NOT improved"))
        active_df = updated_df.filter("improved")
    return reduce(DataFrame.union, converged_dfs, active_df).drop("improved")


def mahalanobis(point: Column, centre: Column, whitening: Column) -> Column:
    """Compute a point's Mahalanobis distance using an estimate from :func:`fit_groups`."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    deviation = F.zip_with(point, centre, lambda a, b: a - b)
    whitened = F.transform(
        whitening, lambda row: sum_array(F.zip_with(row, deviation, lambda a, b: a * b))
    )
    return F.sqrt(sum_array(F.transform(whitened, lambda value: value * value)))


def _split_into_blocks(df: DataFrame, block_points: int) -> DataFrame:
    """Hash-partition each group's distinct points and their weights into blocks, one row per block."""
    points_df = df.groupBy("group", "point").agg(F.count("*").alias("weight"))
    block_counts_df = df.groupBy("group").agg(
        ceil_div(F.count("*"), block_points).alias("blocks")
    )
    large_groups_df = materialise(block_counts_df.filter("blocks > 1"))
    block_id = F.pmod(F.xxhash64("point"), F.coalesce("blocks", F.lit(1)))
    members = F.sort_array(F.collect_list(F.struct("point", "weight")))
    return (
        points_df.join(
            broadcast_if_small(large_groups_df, large_groups_df.count() * 8),
            "group",
            "left",
        )
        .groupBy("group", block_id)
        .agg(members.alias("members"))
        .select("group", F.flatten("members.point").alias("points"), "members.weight")
    )


def _compute_band_moments(blocks_df: DataFrame, band_func: Callable) -> DataFrame:
    """Reduce each block to the (band, moments) pairs that ``band_func`` yields for it."""

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_metadata = batch.drop_columns(["points", "weight"]).to_pylist()
            for block, points, weights in zip(
                block_metadata, batch["points"], batch["weight"]
            ):
                weights = weights.values.to_numpy()
                points = points.values.to_numpy().reshape(len(weights), -1)
                bands, moments = zip(*band_func(block, points, weights))
                columns = {
                    name: [block[name]] * len(bands)
                    for name in ("group", "log_determinant")
                }
                yield pa.record_batch(
                    columns | {"band": bands, "moments": [m.ravel() for m in moments]}
                )

    schema = "group string, log_determinant double, band long, moments array<double>"
    return blocks_df.mapInArrow(summarise_blocks, schema)


def _refit_on_nearest_halves(
    bands_df: DataFrame, n_features: int, consistency: float
) -> DataFrame:
    """Refit each group on its lowest bands, setting ``improved`` if the determinant decreased enough."""
    matrix_dim = n_features + 1

    def refit_group(group: pa.Table) -> pa.Table:
        moments = group.sort_by("band")["moments"].combine_chunks().flatten().to_numpy()
        moments = moments.reshape(-1, matrix_dim, matrix_dim)
        weights = moments[:, 0, 0]
        band_fractions = _trim_weights_to_half(weights, n_features) / np.maximum(
            weights, 1
        )
        estimate = Estimate.of(np.tensordot(band_fractions, moments, 1), consistency)
        improvement = group["log_determinant"][0].as_py() - estimate.log_determinant
        row = {
            "group": group["group"][0].as_py(),
            "centre": estimate.centre.tolist(),
            "whitening": estimate.whitening.tolist(),
            "log_determinant": estimate.log_determinant,
            "improved": improvement > _MIN_IMPROVEMENT,
        }
        return pa.Table.from_pylist([row])

    summed_moments = F.array(
        *(F.sum(F.col("moments")[index]) for index in range(matrix_dim**2))
    )
    schema = (
        "group string, centre array<double>, whitening array<array<double>>,"
        " log_determinant double, improved boolean"
    )
    totals_df = bands_df.groupBy("group", "log_determinant", "band").agg(
        summed_moments.alias("moments")
    )
    return totals_df.groupBy("group").applyInArrow(refit_group, schema)


def _compute_weighted_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T * weights @ augmented


def _trim_weights_to_half(weights: np.ndarray, n_features: int) -> np.ndarray:
    """Clip the weights, in order, so their cumulative sum is at most (n + n_features + 1) // 2."""
    support_size = (weights.sum() + n_features + 1) // 2
    return np.clip(support_size - (np.cumsum(weights) - weights), 0, weights)


def _find_best_support(
    points: np.ndarray, weights: np.ndarray, consistency: float
) -> np.ndarray:
    """Return a block's support weights: run two C-steps per start, then iterate the best to convergence."""
    n_features = points.shape[1]
    rng = np.random.RandomState(0)

    def select_support(estimate: Estimate) -> np.ndarray:
        order = np.argsort(estimate.squared_distances(points), kind="stable")
        support = np.empty_like(weights)
        support[order] = _trim_weights_to_half(weights[order], n_features)
        return support

    def run_c_step(estimate: Estimate) -> Estimate:
        return Estimate.of(
            _compute_weighted_moments(points, select_support(estimate)), consistency
        )

    subsets = rng.choice(
        len(points), (_RANDOM_STARTS, n_features + 1), p=weights / weights.sum()
    )
    starts = [
        Estimate.of(
            _compute_weighted_moments(points[subset], np.ones(len(subset))), 1.0
        )
        for subset in subsets
    ]
    starts.append(Estimate(np.median(points, axis=0), np.eye(n_features)))
    candidates = (run_c_step(run_c_step(start)) for start in starts)
    best = min(candidates, key=lambda estimate: estimate.log_determinant)
    while (refined := run_c_step(best)).log_determinant < best.log_determinant:
        best = refined
    return select_support(best)
