"""Zone days that resemble each other in temperature, wind and sun."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.layers.gold import ZONE_DAY_KEY
from gridweather.models.features import WEATHER_AXES, standardised_weather
from gridweather.operators.neighbours import nearest_neighbours
from gridweather.periods import parse_date
from gridweather.runtime import materialize


def find_analog_days(
    zone_mart: DataFrame,
    split_day: date | str,
    analogs: int = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """For each zone day from ``split_day`` on, find the earlier ones of any zone most like it.

    Distances are in standard deviations, and within ``tolerance`` of the best possible.
    """
    days = _build_weather_features(zone_mart)
    is_past = F.col("fecha") < parse_date(split_day, "split day")
    targets = days.filter(~is_past).select(*ZONE_DAY_KEY, *WEATHER_AXES)
    nearest = nearest_neighbours(
        targets, days.filter(is_past), WEATHER_AXES, analogs, tolerance
    )
    return nearest.select(
        "target.*",
        F.col("rank").alias("analog_rank"),
        F.col("candidate.zone_id").alias("analog_zone_id"),
        F.col("candidate.fecha").alias("analog_date"),
        "distance",
        F.col("candidate.porcentaje_renovable").alias("analog_share"),
    )


def cluster_weather_regimes(
    zone_mart: DataFrame, regimes: int = 6, partitions: int = 32
) -> DataFrame:
    """Cluster zone days by k-means, numbering regimes from the coldest, with their mean shares.

    k-means draws its first centres per partition. A fixed number of hash ``partitions``, and points
    free of summation noise, make it find the same regimes on any cluster.
    """
    point = array_to_vector(F.array(*(F.round(axis, 6) for axis in WEATHER_AXES)))
    points = materialize(
        _build_weather_features(zone_mart)
        .repartition(partitions, *ZONE_DAY_KEY)
        .sortWithinPartitions(*ZONE_DAY_KEY)
        .select(*ZONE_DAY_KEY, "porcentaje_renovable", point.alias("features"))
    )
    if not points.isEmpty():
        model = KMeans(
            k=regimes, seed=1, initSteps=regimes - 1, tol=0.01, maxIter=50
        ).fit(points)
        centres = [tuple(centre) for centre in model.clusterCenters()]
        numbers = F.lit([sorted(centres).index(centre) for centre in centres])
        labelled = model.transform(points).withColumn(
            "regime", numbers[F.col("prediction")]
        )
    else:
        labelled = points.withColumn("regime", F.lit(0))
    shares = labelled.groupBy("regime").agg(
        F.avg("porcentaje_renovable").alias("regime_share")
    )
    return labelled.join(F.broadcast(shares), "regime").select(
        *ZONE_DAY_KEY, "regime", "porcentaje_renovable", "regime_share"
    )


def _build_weather_features(zone_mart: DataFrame) -> DataFrame:
    """The zone days that have all three readings, standardised, with their renewable share."""
    days = zone_mart.select(*ZONE_DAY_KEY, "porcentaje_renovable", *WEATHER_AXES)
    return standardised_weather(materialize(days.dropna(subset=list(WEATHER_AXES))))
