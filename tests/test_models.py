"""Tests that fitted models match reference solutions and outperform baselines on holdout days."""

import numpy as np
import pandas as pd
import pytest

from gridweather import schemas
from gridweather.models import generation
from gridweather.models.sun_hours import impute_sun_hours
from gridweather.queries import sql
from tests.building import day, make_df, make_weather_row
from tests.comparing import collect_sorted_rows

KEY_COLUMNS = ["zone_id", "fecha"]
OUTPUT_COLUMNS = [
    "generacion_renovable_mwh",
    "generacion_eolica_mwh",
    "generacion_solar_fotovoltaica_mwh",
    "porcentaje_renovable",
]


def keys(pdf):
    return sorted(zip(pdf["zone_id"], pdf["fecha"]))


def area_under_roc(is_positive, score):
    pairwise_signs = np.sign(
        score[is_positive].to_numpy()[:, None] - score[~is_positive].to_numpy()
    )
    return (pairwise_signs.mean() + 1) / 2


def test_imputes_sun_hours_when_other_readings_are_missing(spark):
    rows = [
        make_weather_row("A", 1, horas_sol=6.0),
        make_weather_row("B", 9, horas_sol=99.9, source="z2"),
    ]

    result = impute_sun_hours(make_df(spark, schemas.WEATHER, rows), day(5))

    assert collect_sorted_rows(result.predictions) == [
        (day(9), "B", "imputed", 99.9, 6.0)
    ]
