"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_archive_object, at, make_df, make_observation
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.models import climates, descriptions, forecast
from vanewatch.operators.observations import parse_archive_readings
from vanewatch.plans.dated_archive import forecast_next_hour, predict_descriptions
from vanewatch.plans.flat_archive import cluster_city_climates

HOUR, DAY = 60, 1_440


def make_readings_df(spark, objects):
    return parse_archive_readings(make_df(spark, schemas.ARCHIVE_OBJECTS, objects))


def generate_daily_cycles(hours: int) -> list[tuple]:
    """Generate hourly archive objects for cities with different peak hours, plus an outlier and invalid rows."""
    objects = [
        make_archive_object(
            at(hour * HOUR), city, 10 + 6 * math.cos((hour - peak_hour) * math.pi / 12)
        )
        for city, peak_hour in [("East", 3), ("West", 20)]
        for hour in range(hours)
    ]
    return [
        *objects,
        make_archive_object(at(90), "East", 55),
        make_archive_object(at(100), "West", -999),
        make_archive_object(at(), None, 1),
    ]


def relative_mae(forecasts_df) -> float:
    """Return the forecast's mean absolute error relative to the persistence (no-change) baseline."""
    errors = [
        F.avg(F.abs(F.col("actual_c") - F.col(column)))
        for column in ("predicted_c", "previous_c")
    ]
    return forecasts_df.agg(errors[0] / errors[1]).first()[0]


def assert_good_clusters(cities: list[tuple]) -> None:
    features = np.array([row[1:4] for row in cities])
    labels = np.array([row[4] for row in cities])
    non_constant = features[:, features.std(axis=0) > 1e-9]
    scaled = non_constant / non_constant.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= (
        (scaled - scaled.mean(axis=0)) ** 2
    ).sum() / 2


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    assert relative_mae(forecast_next_hour(spark, sample_dir)) <= 0.9


def test_forecast_learns_daily_cycle_per_city(spark):
    forecasts_df = forecast.backtest(
        make_readings_df(spark, generate_daily_cycles(5 * 24))
    )
    assert forecasts_df.count() == 2 * 24 and relative_mae(forecasts_df) < 0.2


def test_forecast_does_not_train_on_test_day(spark):
    def predict_deltas(objects) -> list[tuple]:
        forecasts_df = forecast.backtest(make_readings_df(spark, objects))
        return rows_of(
            forecasts_df.select(
                "city", "hour_start", F.col("predicted_c") - F.col("previous_c")
            )
        )

    test_day_outliers = [
        make_archive_object(at(2 * DAY + hour * HOUR + 1), "East", 40)
        for hour in (0, 7, 23)
    ]
    assert_same_rows(
        predict_deltas(generate_daily_cycles(72) + test_day_outliers),
        predict_deltas(generate_daily_cycles(72)),
    )


def test_forecast_falls_back_to_previous_value_for_unseen_city(spark):
    forecasts_df = forecast.backtest(
        make_readings_df(
            spark,
            [
                make_archive_object(at(), "New", 4),
                make_archive_object(at(HOUR), "New", 9),
            ],
        )
    )
    assert rows_of(forecasts_df) == [("New", at(HOUR), 9.0, 4.0, 4.0)]


def test_description_model_beats_majority_class_baseline(spark, sample_dir):
    test_rows = rows_of(
        predict_descriptions(spark, sample_dir)
        .where("role = 'test'")
        .select("actual", "predicted")
    )
    majority_class_count = max(Counter(actual for actual, _ in test_rows).values())
    assert sum(
        actual == predicted for actual, predicted in test_rows
    ) >= majority_class_count + 0.2 * len(test_rows)


def test_description_model_fits_on_training_days_only(spark, either_plan):
    def make_example(minute: int, humidity, description) -> tuple:
        return make_archive_object(
            at(minute),
            "A",
            5,
            humidity=humidity,
            wind_speed=1,
            weather_description=description,
        )

    training = [
        make_example(minute, *([95, " Rain"] if minute < 6 else [20, "sun"]))
        for minute in range(10)
    ]
    non_training = [
        (DAY + 7, 95, "hail"),
        (DAY + 8, 20, "SUN"),
        (DAY + 9, 60, "fog"),
        (-1, 21, " "),
        (-2, 101, None),
    ]
    predictions_df = descriptions.impute_and_evaluate(
        make_readings_df(
            spark, training + [make_example(*args) for args in non_training]
        )
    )
    assert_same_rows(
        rows_of(predictions_df.drop("object_key")),
        [
            ("test", "hail", "rain"),
            ("test", "sun", "sun"),
            ("test", "fog", "rain"),
            ("missing", None, "sun"),
        ],
    )


def test_prediction_is_null_without_training_data(spark):
    test_day_objects = [
        make_archive_object(
            at(), "A", 5, humidity=5, wind_speed=1e300, weather_description="gale"
        )
    ]
    predictions_df = descriptions.impute_and_evaluate(
        make_readings_df(spark, test_day_objects)
    )
    assert rows_of(predictions_df.drop("object_key")) == [("test", "gale", None)]


def test_climate_clusters_are_compact(spark, sample_dir):
    assert_good_clusters(rows_of(cluster_city_climates(spark, sample_dir)))


def test_recovers_synthetic_clusters_despite_constant_feature(spark):
    rng = Random(6)
    centres = [(0, 20), (0, 90), (30, 20), (30, 90)]
    rows = [
        make_observation(f"{label} {i}", temperature + rng.uniform(-2, 2), humidity + i)
        for label, (temperature, humidity) in enumerate(centres)
        for i in range(5)
    ]
    invalid_rows = [
        make_observation(None, 1.0),
        make_observation("Kelvin", 293.0),
        make_observation("No wind", 1.0, wind=None),
    ]
    archive_df = make_df(
        spark,
        schemas.OBSERVATIONS,
        (rows + invalid_rows) * 10 + [make_observation("Rare", 1.0)] * 9,
    )
    cities = rows_of(climates.cluster_climates(archive_df))
    assert (
        len(cities) == 20
        and len({(city[0], cluster) for city, *_, cluster in cities}) == 4
    )
    assert_good_clusters(cities)


@pytest.mark.parametrize("cities", [1, 2])
def test_each_city_gets_own_cluster_when_fewer_cities_than_clusters(spark, cities):
    archive_df = make_df(
        spark,
        schemas.OBSERVATIONS,
        [make_observation(str(i), float(i)) for i in range(cities)] * 10,
    )
    assert sorted(
        row.cluster for row in climates.cluster_climates(archive_df).collect()
    ) == list(range(cities))
