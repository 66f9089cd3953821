"""Daily mean temperature adjusted for stations that open, close or stop reporting.

Each reading is modelled as a daily level plus a station offset, fitted by least squares. Given the
levels, an offset is just the station's mean residual, so the offsets can be eliminated, leaving one
linear equation per day. The solver is matrix-free: each iteration makes one pass over the stations
and collects only one sum per day to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.runtime import materialize

_RELATIVE_TOLERANCE = 1e-11


def compute_adjusted_temperature(weather: DataFrame) -> DataFrame:
    """Return each day's reading count, unadjusted mean and fitted level (``adjusted_mean_c``).

    Offsets have zero mean within each set of stations connected through shared days.
    """
    spark = weather.sparkSession
    temperature = F.col("temperatura_media_c")
    station_series = materialize(
        weather.where(temperature.isNotNull())
        .select("estacion_id", F.unix_date("fecha").alias("day"), temperature)
        .groupBy("estacion_id")
        .agg(
            F.collect_list(F.struct("day", temperature)).alias("series"),
            F.avg(temperature).alias("station_mean"),
            (1 / F.count("*")).alias("share"),
        )
    )
    daily_stats = (
        station_series.select("station_mean", "share", F.inline("series"))
        .groupBy("day")
        .agg(
            F.count("*").alias("readings"),
            F.avg(temperature).alias("plain_mean_c"),
            F.sum(temperature - F.col("station_mean")).alias("excess"),
            F.sum("share").alias("weight"),
            (F.sum(temperature * F.col("share")) / F.sum("share")).alias(
                "adjusted_mean_c"
            ),
        )
        .toPandas()
        .sort_values("day")
    )
    if len(daily_stats):
        reported_days = materialize(station_series.select("series.day"))
        matvec = partial(
            _apply_normal_matrix,
            reported_days,
            *daily_stats[["day", "readings"]].to_numpy().T
        )
        solver_args = (
            daily_stats[name].to_numpy()
            for name in ("excess", "weight", "adjusted_mean_c")
        )
        daily_stats["adjusted_mean_c"] = _solve_conjugate_gradient(matvec, *solver_args)

    output_columns = ["readings", "plain_mean_c", "adjusted_mean_c"]
    return spark.createDataFrame(
        daily_stats[["day", *output_columns]],
        "day int, readings bigint, plain_mean_c double, adjusted_mean_c double",
    ).select(F.date_from_unix_date("day").alias("fecha"), *output_columns)


def _apply_normal_matrix(
    reported: DataFrame, days: np.ndarray, readings: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Multiply the normal-equation matrix by ``levels``.

    Each entry sums, over that day's reporting stations, the day's level minus the station's mean level.
    """

    def sum_station_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(days))
        for batch in batches:
            station_indices = batch["day"].value_parent_indices().to_numpy()
            day_indices = days.searchsorted(batch["day"].flatten().to_numpy())
            station_means = np.bincount(
                station_indices, levels[day_indices]
            ) / np.bincount(station_indices)
            sums += np.bincount(day_indices, station_means[station_indices], len(days))
        yield pa.record_batch({"day": days, "part": sums})

    partial_sums = reported.mapInArrow(sum_station_means, "day bigint, part double")
    sums = (
        partial_sums.groupBy("day")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("day")
    )
    return readings * levels - sums["sum"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    weights: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(levels) = rhs`` by preconditioned conjugate gradient, starting at ``levels``.

    The initial guess, each day's weighted mean, gives zero-mean offsets in every connected set of
    stations. Preconditioning with the same ``weights`` preserves this at every iteration.
    """
    residual = rhs - matvec(levels)
    direction = residual / weights
    rho = residual @ direction
    for _ in range(10 * len(levels)):
        if rho <= _RELATIVE_TOLERANCE**2 * (1 + rhs @ (rhs / weights)):
            return levels
        product = matvec(direction)
        step_size = rho / (direction @ product)
        levels = levels + step_size * direction
        residual = residual - step_size * product
        rho, previous_rho = residual @ (residual / weights), rho
        direction = residual / weights + rho / previous_rho * direction
    raise ArithmeticError("the daily levels did not converge")
