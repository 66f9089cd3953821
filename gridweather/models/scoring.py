"""Evaluation metrics for predictions on held-out data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.operators.reshape import alias_columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """A model's predictions, with evaluation scores for the model and its baselines."""

    predictions: DataFrame
    scores: dict[str, float | None]

    def __post_init__(self):
        logger.info("held-out scores: %s", self.scores)


def evaluate(
    predictions_df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, float | None]:
    """Compute aggregate metrics in a single pass. Values are None if the input is empty."""
    return predictions_df.agg(*alias_columns(metrics)).first().asDict()


def mean_absolute_error(actual: Column, predicted: Column | float) -> Column:
    return F.avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column | float) -> Column:
    return F.avg(F.pow(actual - predicted, 2))


def area_under_roc(df: DataFrame, label: Column, score: Column) -> float:
    """Return the exact area under the ROC curve, without binning."""
    scored_df = df.select(
        label.cast("double").alias("label"), score.alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored_df)
