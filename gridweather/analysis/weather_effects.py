"""Effects of weather on generation: correlations, response curves and degree days."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.functions.paths import extract_zone_id
from gridweather.functions.stats import pearson
from gridweather.functions.times import month_start
from gridweather.layers.gold import ZONE_DAY_KEY, aggregate_zone_energy
from gridweather.layers.silver import SilverTables
from gridweather.operators.reshape import explode_records


class GenerationWeatherPair(NamedTuple):
    """A generation column of the zone mart and its explanatory weather column."""

    output: str
    weather: str


GENERATION_WEATHER_PAIRS = {
    "eolica_viento": GenerationWeatherPair(
        "generacion_eolica_mwh", "velocidad_media_viento"
    ),
    "solar_sol": GenerationWeatherPair(
        "generacion_solar_fotovoltaica_mwh", "horas_sol_media"
    ),
    "generacion_temperatura": GenerationWeatherPair(
        "generacion_pura_mwh", "temperatura_media_c"
    ),
}


def compute_weather_correlations(daily_mart: DataFrame) -> DataFrame:
    """Compute the correlation of each generation-weather pair over the whole daily mart."""
    renamed_mart = daily_mart.withColumnRenamed(
        "temperatura_media_espana_c", "temperatura_media_c"
    )
    return renamed_mart.agg(
        *(
            pearson(*map(F.col, pair)).alias(f"corr_{name}")
            for name, pair in GENERATION_WEATHER_PAIRS.items()
        )
    )


def select_generation_series(daily_mart: DataFrame) -> DataFrame:
    """Return renewable share, wind and solar output and related weather columns, ordered by date."""
    return daily_mart.select(
        "fecha",
        "porcentaje_renovable",
        *GENERATION_WEATHER_PAIRS["eolica_viento"],
        *GENERATION_WEATHER_PAIRS["solar_sol"],
        "temperatura_media_espana_c",
    ).orderBy("fecha")


def compute_lagged_correlations(
    zone_mart: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Correlate each zone's generation with its weather at lags from 0 to ``max_lag_days``.

    ``anomaly_correlation`` first subtracts the monthly means to remove the seasonality that both
    series share. The whole computation needs only one shuffle, by zone.
    """
    month_window = Window.partitionBy("zone_id", F.trunc("fecha", "month"))
    with_anomalies = zone_mart.repartition("zone_id").select(
        "zone_id",
        F.unix_date("fecha").alias("day"),
        *(
            F.struct(
                F.col(c).alias("value"),
                (F.col(c) - F.avg(c).over(month_window)).alias("anomaly"),
            ).alias(c)
            for pair in GENERATION_WEATHER_PAIRS.values()
            for c in pair
        ),
    )
    lookback_window = (
        Window.partitionBy("zone_id").orderBy("day").rangeBetween(-max_lag_days, 0)
    )
    weather_struct = F.struct(
        *(pair.weather for pair in GENERATION_WEATHER_PAIRS.values())
    )
    lagged_pairs = (
        with_anomalies.withColumn(
            "recent",
            F.map_from_entries(
                F.collect_list(F.struct("day", weather_struct)).over(lookback_window)
            ),
        )
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumn(
            "then", F.try_element_at("recent", F.col("day") - F.col("lag_days"))
        )
        .select(
            "zone_id",
            "lag_days",
            explode_records(
                {
                    "pair_name": F.lit(name),
                    "x": F.col(f"then.{p.weather}"),
                    "y": F.col(p.output),
                }
                for name, p in GENERATION_WEATHER_PAIRS.items()
            ),
        )
    )
    x, y = F.col("x.value"), F.col("y.value")
    anomalies = F.col("x.anomaly"), F.col("y.anomaly")
    return lagged_pairs.groupBy("zone_id", "pair_name", "lag_days").agg(
        F.count_if(x.isNotNull() & y.isNotNull()).alias("dias"),
        pearson(x, y, min_pairs=3).alias("correlation"),
        pearson(*anomalies, min_pairs=3, magnitudes=(x, y)).alias(
            "anomaly_correlation"
        ),
    )


def unpivot_weather_pairs(
    zone_mart: DataFrame, pair_names: tuple[str, ...] = tuple(GENERATION_WEATHER_PAIRS)
) -> DataFrame:
    """Return one (zone_id, fecha, pair_name, weather, output) row per zone-day and pair."""
    pairs = explode_records(
        {
            "pair_name": F.lit(name),
            "weather": F.col(GENERATION_WEATHER_PAIRS[name].weather),
            "output": F.col(GENERATION_WEATHER_PAIRS[name].output),
        }
        for name in pair_names
    )
    return zone_mart.select(*ZONE_DAY_KEY, pairs)


def compute_response_curves(zone_mart: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of each zone's output per unit-width weather bin."""
    # Round to six decimals so floating-point error cannot put a mean of exactly 5 in bin 4.
    bin_start = F.floor(F.round("weather", 6)).try_cast("int").alias("bin_start")
    percentiles = F.percentile("output", [0.1, 0.5, 0.9])
    return (
        unpivot_weather_pairs(zone_mart)
        .dropna(subset=["weather", "output"])
        .groupBy("zone_id", F.col("pair_name").alias("curve"), bin_start)
        .agg(
            F.count("*").alias("dias"),
            F.avg("output").alias("mean_mwh"),
            percentiles[0].alias("p10_mwh"),
            percentiles[1].alias("median_mwh"),
            percentiles[2].alias("p90_mwh"),
        )
    )


def compute_degree_days(silver: SilverTables, base_c: float = 18.0) -> DataFrame:
    """Sum each zone's heating and cooling degree days and its generation per month.

    Degree days are computed per station before averaging, so a day can have both kinds.
    """
    delta_c = F.col("temperatura_media_c") - base_c
    degree_days = (
        silver.weather.filter(delta_c.isNotNull())
        .groupBy(extract_zone_id(), "fecha")
        .agg(
            F.avg(F.when(delta_c < 0, -delta_c).otherwise(0.0)).alias("heating"),
            F.avg(F.when(delta_c > 0, delta_c).otherwise(0.0)).alias("cooling"),
        )
    )
    return (
        aggregate_zone_energy(silver.generation, silver.technologies)
        .filter(F.col("generacion_pura_mwh").isNotNull())
        .join(degree_days, list(ZONE_DAY_KEY))
        .groupBy("zone_id", month_start("fecha"))
        .agg(
            F.count("*").cast("int").alias("dias"),
            F.sum("heating").alias("heating_degree_days"),
            F.sum("cooling").alias("cooling_degree_days"),
            F.sum("generacion_pura_mwh").alias("generacion_pura_mwh"),
        )
    )
