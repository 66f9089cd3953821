"""Generation over time: mix, trends, peaks and renewable droughts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridweather.functions.paths import extract_zone_id
from gridweather.functions.times import month_start
from gridweather.layers.gold import (
    ZONE_DAY_KEY,
    enrich_generation,
    aggregate_zone_weather,
)
from gridweather.layers.silver import NON_RENEWABLE, RENEWABLE, SilverTables
from gridweather.operators.joins import salted_join
from gridweather.operators.runs import summarise_consecutive_runs
from gridweather.runtime import materialize


def aggregate_monthly_generation(
    generation: DataFrame, technologies: DataFrame
) -> DataFrame:
    """Aggregate ``mwh`` and ``days`` per technology and month, then join the dimension."""
    monthly_generation = (
        generation.filter(F.col("generacion_mwh").isNotNull())
        .groupBy("tecnologia_id", month_start("fecha"))
        .agg(F.sum("generacion_mwh").alias("mwh"), F.count("*").alias("days"))
    )
    return enrich_generation(monthly_generation, technologies)


def compute_generation_mix(generation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Roll up generation from technology name to group, month and total, with monthly shares."""
    monthly_generation = aggregate_monthly_generation(generation, technologies).filter(
        F.col("grupo_energia_id").isin(RENEWABLE, NON_RENEWABLE)
    )
    rollup_columns = ["month_start", "grupo_energia_id", "tecnologia_nombre"]
    grain = (
        F.when(F.grouping("month_start") == 1, "total")
        .when(F.grouping("grupo_energia_id") == 1, "month")
        .when(F.grouping("tecnologia_nombre") == 1, "group")
        .otherwise("technology")
    )
    sums = F.sum("mwh").alias("generacion_mwh"), F.sum("days").alias("filas")
    mix = materialize(
        monthly_generation.rollup(*rollup_columns).agg(grain.alias("grain"), *sums)
    )
    monthly_totals = mix.filter(F.col("grain") == "month").select(
        "month_start", F.col("generacion_mwh").alias("month_mwh")
    )
    share = F.try_divide("generacion_mwh", "month_mwh").alias("share_of_month")
    return mix.join(monthly_totals, "month_start", "left").select(
        "grain", *rollup_columns, "generacion_mwh", "filas", share
    )


def compare_year_over_year(generation: DataFrame, technologies: DataFrame) -> DataFrame:
    """Compare each technology's mean daily output per month with the same month a year earlier."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("tecnologia_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_mean = F.col("prior_mean_mwh")
    return (
        aggregate_monthly_generation(generation, technologies)
        .select(
            "tecnologia_id",
            "month_start",
            "tecnologia_nombre",
            F.col("days").cast("int").alias("dias"),
            (F.col("mwh") / F.col("days")).alias("mean_mwh"),
        )
        .withColumns(
            {
                f"prior_{c}": F.max(c).over(prior_year_window)
                for c in ("dias", "mean_mwh")
            }
        )
        .withColumn(
            "ratio_to_prior",
            F.when(F.round(prior_mean, 6) != 0, F.try_divide("mean_mwh", prior_mean)),
        )
    )


def find_peak_days(silver: SilverTables, top_n: int = 3) -> DataFrame:
    """Return each renewable technology's ``top_n`` days by output per year, with zone weather."""
    renewables = silver.technologies.filter("es_renovable")
    rank_window = Window.partitionBy("tecnologia_id", "anio").orderBy(
        F.desc("generacion_mwh"), "fecha"
    )
    peaks = materialize(
        silver.generation.filter(F.col("generacion_mwh").isNotNull())
        .select("tecnologia_id", "fecha", "generacion_mwh", extract_zone_id())
        .withColumn("anio", F.year("fecha"))
        .join(renewables.select("tecnologia_id", "tecnologia_nombre"), "tecnologia_id")
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
    )
    return salted_join(
        peaks, aggregate_zone_weather(silver.weather), ZONE_DAY_KEY, "left"
    ).select(
        "tecnologia_id",
        "anio",
        "peak_rank",
        "tecnologia_nombre",
        "fecha",
        "generacion_mwh",
        "velocidad_media_viento",
        "horas_sol_media",
        "temperatura_media_c",
    )


def compute_rolling_renewable_share(
    zone_mart: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each zone's renewable share over the trailing calendar days and the year to date."""
    renewable = F.col("generacion_renovable_mwh")
    total = F.col("generacion_pura_mwh")
    is_complete = renewable.isNotNull() & total.isNotNull()

    def build_share_columns(
        window: WindowSpec, suffix: object
    ) -> tuple[Column, Column]:
        sums = [
            F.sum(F.when(is_complete, mwh)).over(window) for mwh in (renewable, total)
        ]
        return (
            F.count_if(is_complete).over(window).cast("int").alias(f"days_{suffix}"),
            F.try_divide(*sums).alias(f"share_{suffix}"),
        )

    rolling_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("fecha"))
        .rangeBetween(1 - window_days, 0)
    )
    ytd_window = Window.partitionBy("zone_id", F.year("fecha")).orderBy("fecha")
    return zone_mart.select(
        *ZONE_DAY_KEY,
        *build_share_columns(rolling_window, window_days),
        *build_share_columns(ytd_window, "ytd"),
    )


def find_renewable_droughts(
    zone_mart: DataFrame, threshold_ratio: float = 0.6, min_days: int = 3
) -> DataFrame:
    """Find consecutive days with wind plus solar output below ``threshold_ratio`` of the zone mean."""
    zone_window = Window.partitionBy("zone_id")
    wind_solar_mwh = F.col("generacion_eolica_mwh") + F.col(
        "generacion_solar_fotovoltaica_mwh"
    )
    with_baseline = zone_mart.withColumn(
        "normal", F.avg(wind_solar_mwh).over(zone_window)
    )
    return summarise_consecutive_runs(
        with_baseline.filter(wind_solar_mwh < threshold_ratio * F.col("normal")),
        "zone_id",
        F.sum(F.col("normal") - wind_solar_mwh).alias("shortfall_mwh"),
        F.avg("velocidad_media_viento").alias("mean_wind"),
        F.avg("horas_sol_media").alias("mean_sun"),
        min_days=min_days,
    )
