"""Detect faulty temperature sensors by comparing each station with the rest of its zone."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.functions.paths import extract_zone_id
from gridweather.layers.gold import ZONE_DAY_KEY
from gridweather.operators.joins import salted_join
from gridweather.operators.sequences import compute_group_medians
from gridweather.runtime import materialize

TEMPERATURE_COLUMN = "temperatura_media_c"


def select_zone_temperatures(weather: DataFrame) -> DataFrame:
    """Return non-null mean temperatures with their zone, date and station."""
    readings = weather.where(F.col(TEMPERATURE_COLUMN).isNotNull())
    return readings.select(
        extract_zone_id(), "fecha", "estacion_id", TEMPERATURE_COLUMN
    )


def compute_zone_deviations(weather: DataFrame) -> DataFrame:
    """Return each reading's deviation (``departure``) from its zone mean on that epoch ``day``.

    The means are aggregated and joined back because a window would put a whole zone-day in one task.
    """
    readings = select_zone_temperatures(weather)
    aggregations = F.avg(TEMPERATURE_COLUMN).alias("zone_mean"), F.count("*").alias(
        "filas"
    )
    zone_means = materialize(readings.groupBy(*ZONE_DAY_KEY).agg(*aggregations))
    return salted_join(readings, zone_means, ZONE_DAY_KEY, sizes=zone_means).select(
        "zone_id",
        "estacion_id",
        F.unix_date("fecha").alias("day"),
        (F.col(TEMPERATURE_COLUMN) - F.col("zone_mean")).alias("departure"),
    )


def collect_deviation_series(weather: DataFrame, *group_columns: str) -> DataFrame:
    """Collect deviations into date-ordered arrays with at most one entry per calendar day."""
    series = F.sort_array(F.collect_list(F.struct("day", "departure")))
    return (
        compute_zone_deviations(weather)
        .repartition("estacion_id")
        .groupBy(*group_columns)
        .agg(series.alias("series"))
        .select(
            *group_columns,
            F.col("series.day").alias("days"),
            F.col("series.departure").alias("values")
        )
    )


def detect_temperature_spikes(
    weather: DataFrame, threshold_c: float = 10.0, min_stations: int = 3
) -> DataFrame:
    """Find readings more than ``threshold_c`` from the zone median plus the median station offset."""
    readings = select_zone_temperatures(weather)
    zone_medians = materialize(
        compute_group_medians(readings, ZONE_DAY_KEY, TEMPERATURE_COLUMN)
        .where(F.col("filas") >= min_stations)
        .withColumnRenamed("median", "zone_median_c")
    )
    deviation = F.col(TEMPERATURE_COLUMN) - F.col("zone_median_c")
    return (
        salted_join(readings, zone_medians, ZONE_DAY_KEY, sizes=zone_medians)
        # A station has one reading per day, so the date range bounds the window partition size.
        .withColumn(
            "offset", F.median(deviation).over(Window.partitionBy("estacion_id"))
        )
        .select(
            "fecha",
            "estacion_id",
            "zone_id",
            TEMPERATURE_COLUMN,
            "zone_median_c",
            F.round("offset", 6).alias("station_offset_c"),
            F.round(deviation - F.col("offset"), 6).alias("residual_c"),
        )
        .where(F.abs("residual_c") > threshold_c)
    )


def detect_level_shifts(
    weather: DataFrame, min_shift_c: float = 1.5, min_readings: int = 30
) -> DataFrame:
    """Detect persistent level shifts in each station's deviations using binary segmentation."""

    def detect_shifts_in_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shifts = [
                (station_id, days[split], shift, split - start, end - split)
                for station_id, days, values in batch.itertuples(index=False)
                for start, split, end, shift in _find_change_points(
                    values, min_shift_c, min_readings
                )
            ]
            if shifts:
                yield pd.DataFrame(shifts)

    output_schema = (
        "estacion_id string, shift_date int, shift_c double,"
        " readings_before bigint, readings_after bigint"
    )
    return (
        collect_deviation_series(weather, "estacion_id")
        .mapInPandas(detect_shifts_in_batches, output_schema)
        .withColumn("shift_date", F.date_from_unix_date("shift_date"))
    )


def _find_change_points(
    values: np.ndarray, min_shift: float, min_size: int
) -> Iterator[tuple]:
    """Yield (start, split, end, shift) for each optimal split whose mean shift meets ``min_shift``."""
    segments = [(0, len(values))]
    while segments:
        start, end = segments.pop()
        size = end - start
        if size < 2 * min_size:
            continue
        centred = values[start:end] - values[start:end].mean()
        left_sizes = np.arange(min_size, size - min_size + 1)
        prefix_sums = np.cumsum(centred)[left_sizes - 1]
        shifts = -prefix_sums * size / (left_sizes * (size - left_sizes))
        squared_errors = np.square(centred).sum() + prefix_sums * shifts
        best_index = np.argmin(squared_errors.round(6))
        if abs(shifts[best_index].round(6)) >= min_shift:
            split = start + left_sizes[best_index]
            yield start, split, end, shifts[best_index]
            segments += [(start, split), (split, end)]
