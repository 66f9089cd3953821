"""Zone generation models, trained on days before ``split_day`` and evaluated on the rest."""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.analysis.weather_effects import GENERATION_WEATHER_PAIRS
from gridweather.functions.stats import clip
from gridweather.layers.gold import ZONE_DAY_KEY
from gridweather.models.features import WEATHER_AXES, season, sun_curve, wind_curve
from gridweather.models.scoring import (
    BacktestResult,
    area_under_roc,
    evaluate,
    mean_absolute_error,
    mean_squared_error,
)
from gridweather.models.sensitivity import MIN_DAYS
from gridweather.operators.least_squares import (
    fit_line,
    fit_lines,
    fit_lines_without_outliers,
    predict,
)
from gridweather.periods import parse_date
from gridweather.runtime import run_concurrently, materialize

# A logistic curve with this slope approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702
# Shrinkage prior: a per-zone correction gets half weight at this many training days.
_PRIOR_DAYS = 5
# Ridge penalty: with fewer training days, the forecast stays close to the previous day's value.
_FORECAST_PRIOR_DAYS = 30


def backtest_wind_and_solar_model(
    zone_mart: DataFrame, split_day: date | str
) -> BacktestResult:
    """Backtest per-zone response curves that predict wind and solar output from the weather.

    Solar output tracks sunshine so closely that outliers are treated as bad data and excluded
    from training. The baseline is a per-zone linear regression of output on weather.
    """
    model_specs = {
        "eolica": (GENERATION_WEATHER_PAIRS["eolica_viento"], wind_curve, fit_lines),
        "solar": (
            GENERATION_WEATHER_PAIRS["solar_sol"],
            sun_curve,
            fit_lines_without_outliers,
        ),
    }
    pairs = [pair for pair, _, _ in model_specs.values()]
    daily_df = materialize(zone_mart.select(*ZONE_DAY_KEY, *chain(*pairs)).dropna())
    train_df, scored_df = _train_test_split(daily_df, split_day)

    metrics = {}
    for source, (pair, curve, fit_fn) in model_specs.items():
        output = F.col(pair.output)
        weather = F.col(pair.weather)
        curve_fits_df = fit_fn(train_df, ["zone_id"], output, curve(weather))
        slope = F.coalesce(F.regr_slope(output, weather), F.lit(0.0))
        baseline_fits_df = train_df.groupBy("zone_id").agg(
            F.count("*").alias("training_days"),
            slope.alias("slope"),
            (F.avg(output) - slope * F.avg(weather)).alias("intercept"),
        )
        prediction_col = f"predicted_{source}_mwh"
        baseline_col = f"baseline_{source}_mwh"
        estimate = F.greatest(predict(F.col("fit"), curve(weather)), F.lit(0.0))
        scored_df = (
            scored_df.join(curve_fits_df.join(baseline_fits_df, "zone_id"), "zone_id")
            .filter(F.col("training_days") >= MIN_DAYS)
            .withColumn(prediction_col, F.round(estimate, 4))
            .withColumn(baseline_col, F.col("intercept") + F.col("slope") * weather)
            .drop("fit", "training_days", "slope", "intercept")
        )
        metrics[f"{source}_mae"] = mean_absolute_error(output, F.col(prediction_col))
        metrics[f"{source}_baseline_mae"] = mean_absolute_error(
            output, F.col(baseline_col)
        )

    scored_df = materialize(scored_df)
    output_cols = [pair.output for pair in pairs]
    predictions_df = scored_df.select(
        *ZONE_DAY_KEY,
        *output_cols,
        *(f"predicted_{source}_mwh" for source in model_specs),
    )
    return BacktestResult(predictions_df, evaluate(scored_df, metrics))


def backtest_next_day_share(
    zone_mart: DataFrame, split_day: date | str
) -> BacktestResult:
    """Backtest a day-ahead forecast of each zone's renewable share.

    A single model for all zones learns how far the share reverts from the previous day's value
    towards its recent and long-run means. The recent mean captures seasonality; explicit seasonal
    terms would be unstable with only a few months of history. The baseline is a persistence
    forecast (the previous day's value).
    """
    share = F.col("porcentaje_renovable")
    zone_window = Window.partitionBy("zone_id").orderBy(F.unix_date("fecha"))

    def trailing_mean(value: Column, start: int, end: int = -1) -> Column:
        return F.avg(value).over(zone_window.rangeBetween(start, end))

    def mean_reversion(value: Column, start: int, end: int = -1) -> Column:
        return F.coalesce(
            trailing_mean(value, start, end) - trailing_mean(value, -1), F.lit(0.0)
        )

    reversion_features = {
        "to_day_before": mean_reversion(share, -2, -2),
        "to_month": mean_reversion(share, -30),
        "to_long_run": mean_reversion(share, Window.unboundedPreceding),
        **{
            f"{axis}_to_month": mean_reversion(F.col(axis), -30)
            for axis in WEATHER_AXES
        },
    }
    daily_df = materialize(
        zone_mart.filter(share.between(0, 1))
        .withColumns(
            {
                "actual_share": share,
                "previous_share": trailing_mean(share, -1),
                **reversion_features,
            }
        )
        .filter(F.col("previous_share").isNotNull())
        .select(*ZONE_DAY_KEY, "actual_share", "previous_share", *reversion_features)
    )
    train_df, test_df = _train_test_split(daily_df, split_day)
    actual = F.col("actual_share")
    previous = F.col("previous_share")
    features = [F.col(name) for name in reversion_features]
    fit = fit_line(train_df, actual - previous, features, ridge=_FORECAST_PRIOR_DAYS)
    predicted_change = predict(fit, features)
    forecast = F.round(clip(previous + predicted_change, 0.0, 1.0), 8)
    predictions_df = test_df.select(
        *ZONE_DAY_KEY, actual, previous, forecast.alias("forecast_share")
    )
    metrics = {
        "mse": mean_squared_error(actual, F.col("forecast_share")),
        "baseline_mse": mean_squared_error(actual, previous),
    }
    return BacktestResult(predictions_df, evaluate(predictions_df, metrics))


def backtest_low_share_classifier(
    zone_mart: DataFrame, split_day: date | str, threshold: float = 0.5
) -> BacktestResult:
    """Backtest a weather-based classifier for zone days with a renewable share below ``threshold``.

    The share is predicted by a global model plus a per-zone correction. Its distance from the
    threshold, in residual standard deviations, gives the probability. Unseen zones have no
    correction and use the larger global residual variance.
    The AUC baseline ranks days by low wind alone; the MSE baseline predicts the training base rate.
    """
    share = F.col("porcentaje_renovable")
    temperature, wind, sun = map(F.col, WEATHER_AXES)
    daily_df = materialize(
        zone_mart.filter(share.between(0, 1) & wind.isNotNull()).select(
            *ZONE_DAY_KEY,
            share,
            *WEATHER_AXES,
            (F.round(share, 6) < threshold).alias("is_low"),
        )
    )
    train_df, test_df = _train_test_split(daily_df, split_day)
    is_low = F.col("is_low").cast("double")
    means_df = train_df.agg(*map(F.avg, (temperature, sun, is_low))).fillna(0.0)
    mean_temperature, mean_sun, base_rate = means_df.first()

    sun_features = sun_curve(F.coalesce(sun, F.lit(mean_sun)))
    imputed_temperature = F.coalesce(temperature, F.lit(mean_temperature))
    is_weekend = (F.weekday("fecha") >= 5).cast("int")
    global_features = [
        *wind_curve(wind),
        *sun_features,
        imputed_temperature,
        *season(),
        is_weekend,
    ]
    global_fit = fit_line(train_df, share, global_features, ridge=0.1)
    global_prediction = predict(global_fit, global_features)

    zone_features = [global_prediction, sun_features[0]]
    corrections_df = fit_lines(
        train_df,
        ["zone_id"],
        share - global_prediction,
        zone_features,
        ridge=_PRIOR_DAYS,
    )
    zone_weight = F.col("fit.n") / (F.col("fit.n") + _PRIOR_DAYS)
    predicted_share = global_prediction + F.coalesce(
        zone_weight * predict(F.col("fit"), zone_features), F.lit(0.0)
    )
    global_var = global_fit["residual_variance"]
    variance = F.coalesce(
        global_var + zone_weight * (F.col("fit.residual_variance") - global_var),
        global_var,
    )
    z_score = F.try_divide(predicted_share - threshold, F.sqrt(variance))
    probability = F.coalesce(
        1 / (1 + F.exp(_LOGISTIC_SLOPE * z_score)), F.lit(base_rate)
    )

    scored_df = materialize(
        test_df.join(corrections_df, "zone_id", "left").select(
            *ZONE_DAY_KEY,
            "is_low",
            F.round(probability, 9).alias("low_probability"),
            wind,
        )
    )
    metrics = {
        "mse": mean_squared_error(is_low, F.col("low_probability")),
        "baseline_mse": mean_squared_error(is_low, base_rate),
    }
    scores, auc, baseline_auc = run_concurrently(
        daily_df.sparkSession,
        lambda: evaluate(scored_df, metrics),
        lambda: area_under_roc(scored_df, is_low, F.col("low_probability")),
        lambda: area_under_roc(scored_df, is_low, -wind),
    )
    return BacktestResult(
        scored_df.drop(wind), {**scores, "auc": auc, "baseline_auc": baseline_auc}
    )


def _train_test_split(
    df: DataFrame, split_day: date | str
) -> tuple[DataFrame, DataFrame]:
    is_before_split = F.col("fecha") < parse_date(split_day, "split day")
    return df.filter(is_before_split), df.filter(~is_before_split)
