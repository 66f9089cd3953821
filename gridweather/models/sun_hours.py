"""Sun hours imputation for the many stations that do not measure them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.audits.silver import MAX_SUN_HOURS
from gridweather.functions.paths import extract_zone_id
from gridweather.functions.stats import clip
from gridweather.layers.gold import ZONE_DAY_KEY
from gridweather.models.features import season
from gridweather.models.scoring import BacktestResult, evaluate, mean_absolute_error
from gridweather.operators.joins import salted_join
from gridweather.operators.least_squares import fit_line, predict
from gridweather.operators.reshape import alias_columns
from gridweather.periods import parse_date
from gridweather.runtime import materialize

_MAX_DAILY_RANGE_C = 35


def impute_sun_hours(weather_df: DataFrame, split_day: date | str) -> BacktestResult:
    """Impute sun hours from seasonality and station- and zone-level proxies for cloud cover.

    Cloud narrows the daily temperature range, raises humidity and brings rain. The model is trained
    on valid sun readings before ``split_day``. All other rows are returned, labelled 'test' if they
    have a valid reading and 'imputed' otherwise. The baseline predicts the training mean.
    """
    sun_hours = F.col("horas_sol")
    precipitation = F.col("precipitacion_mm")
    humidity = F.col("humedad_media_pct")
    daily_range = F.col("temperatura_maxima_c") - F.col("temperatura_minima_c")
    cloud_features = {
        "daily_range": F.when(daily_range.between(0, _MAX_DAILY_RANGE_C), daily_range),
        "humidity": F.when(humidity.between(0, 100), humidity),
        "rained": F.when(precipitation >= 0, F.signum(precipitation)),
    }
    is_before_split = F.col("fecha") < parse_date(split_day, "split day")
    split_label = F.when(
        sun_hours.between(0, MAX_SUN_HOURS),
        F.when(is_before_split, "training").otherwise("test"),
    )
    row_role = split_label.otherwise("imputed").alias("row_role")
    df = weather_df.select(
        extract_zone_id(),
        "fecha",
        "estacion_id",
        row_role,
        sun_hours,
        *alias_columns(cloud_features),
    )
    is_training = F.col("row_role") == "training"

    zone_daily_df = materialize(
        df.groupBy(*ZONE_DAY_KEY).agg(
            *(F.avg(name).alias(f"zone_{name}") for name in cloud_features),
            F.sum(F.when(is_training, sun_hours)).alias("training_sun"),
            F.count_if(is_training).alias("training_rows"),
            F.count("*").alias("filas"),
        )
    )
    mean_sun = F.try_divide(F.sum("training_sun"), F.sum("training_rows")).alias("sun")
    feature_means = [F.avg(f"zone_{name}").alias(name) for name in cloud_features]
    global_means = zone_daily_df.agg(mean_sun, *feature_means).fillna(0.0).first()

    # Missing station features fall back to the zone's daily mean, then to the global mean.
    zone_features = [
        F.coalesce(f"zone_{name}", F.lit(global_means[name])) for name in cloud_features
    ]
    station_features = [
        F.coalesce(name, fallback)
        for name, fallback in zip(cloud_features, zone_features)
    ]
    winter, spring = season()
    # Include seasonal interaction terms: clear skies add more sun hours on long days.
    features = [
        winter,
        spring,
        *zone_features,
        *station_features,
        zone_features[0] * winter,
        zone_features[1] * winter,
    ]

    df = salted_join(df, zone_daily_df, ZONE_DAY_KEY, sizes=zone_daily_df)
    fit = fit_line(df.filter(is_training), sun_hours, features, ridge=1.0)
    estimate = F.round(clip(predict(fit, features), 0.0, float(MAX_SUN_HOURS)), 4)
    predictions_df = df.filter(~is_training).select(
        "fecha", "estacion_id", "row_role", sun_hours, estimate.alias("estimated_sol")
    )
    metrics = {
        "mae": mean_absolute_error(sun_hours, F.col("estimated_sol")),
        "baseline_mae": mean_absolute_error(sun_hours, global_means["sun"]),
    }
    return BacktestResult(
        predictions_df,
        evaluate(predictions_df.filter(F.col("row_role") == "test"), metrics),
    )
