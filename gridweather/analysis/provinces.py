"""Weather per province. Unknown stations and those without a province are grouped under null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.functions.times import month_start
from gridweather.operators.reshape import explode_records

# Maps each monthly mean column to its source column.
_MEAN_COLUMNS = {
    "temperatura_media_c": "temperatura_media_c",
    "precipitacion_media_mm": "precipitacion_mm",
    "velocidad_media_viento": "velocidad_media_viento",
    "horas_sol_media": "horas_sol",
}
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def aggregate_monthly_climate(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each province's monthly means and hottest station-day (earliest date breaks ties).

    Pre-aggregating by station and month cuts the input to the join and station count about 30-fold.
    """
    max_temperature = F.col("temperatura_maxima_c")
    hottest_sort_key = F.struct(
        (-max_temperature).alias("rank"), "fecha", "estacion_id", max_temperature
    )
    station_months = weather.groupBy("estacion_id", month_start("fecha")).agg(
        F.count("*").alias("filas"),
        *(F.sum(measure).alias(f"sum_{measure}") for measure in _MEAN_COLUMNS.values()),
        *(
            F.count(measure).alias(f"count_{measure}")
            for measure in _MEAN_COLUMNS.values()
        ),
        F.min(F.when(max_temperature.isNotNull(), hottest_sort_key)).alias("hottest"),
    )
    hottest = F.min("hottest")
    return (
        _with_province(station_months, stations)
        .groupBy("provincia", "month_start")
        .agg(
            F.sum("filas").alias("filas"),
            F.count("estacion_id").alias("num_estaciones"),
            *(
                F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}")).alias(
                    mean_column
                )
                for mean_column, measure in _MEAN_COLUMNS.items()
            ),
            hottest["temperatura_maxima_c"].alias("hottest_c"),
            hottest["fecha"].alias("hottest_date"),
            hottest["estacion_id"].alias("hottest_station"),
        )
    )


def estimate_weather_quantiles(
    weather: DataFrame, stations: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quantiles of each province's readings, with relative rank error 1 / ``accuracy``.

    Only fixed-size sketches are shuffled, so large provinces do not cause skew.
    """
    probabilities = list(_QUANTILES.values())
    province_quantiles = (
        _with_province(weather, stations)
        .groupBy("provincia")
        .agg(
            *(
                F.count(measure).alias(f"count_{measure}")
                for measure in _MEAN_COLUMNS.values()
            ),
            *(
                F.percentile_approx(c, probabilities, accuracy).alias(c)
                for c in _MEAN_COLUMNS.values()
            ),
        )
    )
    measures = explode_records(
        {
            "measure_name": F.lit(measure),
            "readings": F.col(f"count_{measure}"),
            **{name: F.col(measure)[index] for index, name in enumerate(_QUANTILES)},
        }
        for measure in _MEAN_COLUMNS.values()
    )
    return province_quantiles.select("provincia", measures).filter(
        F.col("readings") > 0
    )


def _with_province(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(stations.select("estacion_id", "provincia"), "estacion_id", "left")
