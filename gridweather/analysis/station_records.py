"""Station attribute history, outage detection and gap filling.

Windows are partitioned by station with one row per day, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.layers import silver
from gridweather.operators.dedupe import dedupe
from gridweather.operators.runs import build_scd2_history


def build_station_history(climate: DataFrame) -> DataFrame:
    """Build an SCD2 history of station name, province and altitude; ``valid_to`` is exclusive."""
    attributes = list(silver.STATION_ATTRIBUTES)
    staged = silver.stage_climate_records(climate).dropna(subset=silver.STATION_DAY_KEY)
    deduplicated = dedupe(staged, silver.STATION_DAY_KEY, silver.DEDUP_ORDER)
    station_days = silver.cast_numeric_columns(
        deduplicated.select(*silver.STATION_DAY_KEY, *attributes)
    )
    return build_scd2_history(station_days, "estacion_id", attributes)


def find_outages(weather: DataFrame) -> DataFrame:
    """Find runs of consecutive missing days between each station's first and last row.

    ``feed_days`` counts the days of an outage on which no station reported at all.
    """
    feed_dates = weather.select("fecha", F.lit(True).alias("feed_was_up")).distinct()
    return (
        _explode_missing_days(weather.select("estacion_id", "fecha"))
        # Safe to broadcast: there is one row per date, regardless of data volume.
        .join(F.broadcast(feed_dates), "fecha", "left")
        .groupBy("estacion_id", F.date_add("previous.fecha", 1).alias("outage_start"))
        .agg(
            F.max("fecha").alias("outage_end"),
            F.count("*").cast("int").alias("missing_days"),
            F.count_if(F.col("feed_was_up").isNull()).cast("int").alias("feed_days"),
        )
    )


def fill_temperature_gaps(weather: DataFrame) -> DataFrame:
    """Linearly interpolate each station's mean temperature for missing days between readings."""
    temperature_column = "temperatura_media_c"
    join_keys = ["estacion_id", "fecha"]
    readings = weather.filter(F.col(temperature_column).isNotNull()).select(
        *join_keys, temperature_column
    )
    null_readings = weather.filter(F.col(temperature_column).isNull()).select(
        *join_keys, F.lit(True).alias("blank")
    )

    previous_value = F.col(f"previous.{temperature_column}")
    next_value = F.col(f"next.{temperature_column}")
    gap_fraction = F.date_diff("fecha", "previous.fecha") / F.date_diff(
        "next.fecha", "previous.fecha"
    )
    return (
        _explode_missing_days(readings)
        .join(null_readings, join_keys, "left")
        .select(
            *join_keys,
            F.col("previous.fecha").alias("previous_date"),
            F.col("next.fecha").alias("next_date"),
            F.round(
                previous_value + (next_value - previous_value) * gap_fraction, 9
            ).alias(temperature_column),
            F.col("blank").isNotNull().alias("had_row"),
        )
    )


def _explode_missing_days(df: DataFrame) -> DataFrame:
    """Return one row per missing station-day, with the ``previous`` and ``next`` rows as structs."""
    current_row = F.struct(*(name for name in df.columns if name != "estacion_id"))
    next_row = F.lead(current_row).over(
        Window.partitionBy("estacion_id").orderBy("fecha")
    )
    missing_dates = F.sequence(
        F.date_add("previous.fecha", 1), F.date_sub("next.fecha", 1)
    )
    return (
        df.select("estacion_id", current_row.alias("previous"), next_row.alias("next"))
        .filter(F.date_diff("next.fecha", "previous.fecha") > 1)
        .withColumn("fecha", F.explode(missing_dates))
    )
