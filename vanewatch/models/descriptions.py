"""Predict the weather description from temperature, humidity and wind speed.

The model is a set of nested grids over the three metrics. Each cell predicts its most frequent description, and a
reading uses the finest cell with enough training examples. Training only requires counts, so it uses every example
and supports any number of distinct labels, which matters because descriptions are free text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import DAY, add_seconds
from vanewatch.functions.weather import has_valid_metrics, normalise_description
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import materialize_to_temp_table

# Cell sizes, finest grid first. Omitted metrics are ignored, so the last grid is a single cell.
GRIDS = (
    {"temperature_c": 4, "humidity": 2, "wind_speed": 1},
    {"temperature_c": 16, "humidity": 4, "wind_speed": 2},
    {"temperature_c": 64, "humidity": 8, "wind_speed": 4},
    {"humidity": 16},
    {},
)


def fit(examples: DataFrame, min_examples: int = 4) -> DataFrame:
    """Train on examples with the three metrics and an `actual` label, returning `(cell, answer)` rows."""
    label_counts = (
        examples.select(F.explode(F.array(*_cells())).alias("cell"), "actual")
        .groupBy("cell", "actual")
        .agg(F.count("*").alias("votes"))
    )
    top_labels = label_counts.groupBy("cell").agg(
        F.min(F.struct(-F.col("votes"), "actual"))["actual"].alias("answer"),
        F.sum("votes").alias("examples"),
    )
    return top_labels.where(
        (F.col("examples") >= min_examples) | (F.col("cell") == _cells()[-1])
    ).drop("examples")


def predict(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a `predicted` column to archived readings. It is null only if the model is empty."""
    label_lookup = LookupTable(model)
    predictions = readings.withColumn("predicted", F.lit(None).cast("string"))
    for cell in _cells():
        joined = label_lookup.attach(
            predictions.withColumn("cell", cell),
            ["cell"],
            spread_by="object_key",
            how="left",
        )
        predictions = joined.select(
            *readings.columns, F.coalesce("predicted", "answer").alias("predicted")
        )
    return predictions


def impute_and_evaluate(readings: DataFrame, test_seconds: int = DAY) -> DataFrame:
    """Predict descriptions for unlabelled readings (role `missing`) and a holdout of the latest ones (role `test`)."""
    valid_readings = materialize_to_temp_table(
        readings.where(has_valid_metrics()).select(
            "object_key",
            "event_time",
            "temperature_c",
            "humidity",
            "wind_speed",
            normalise_description().alias("actual"),
        )
    )
    is_labelled = F.col("actual").isNotNull()
    in_train_period = F.col("event_time") <= add_seconds(
        valid_readings.agg(F.max("event_time")).scalar(), -test_seconds
    )
    predictions = predict(
        fit(valid_readings.where(is_labelled & in_train_period)),
        valid_readings.where(~(is_labelled & in_train_period)),
    )
    role = F.when(is_labelled, "test").otherwise("missing")
    return predictions.select("object_key", role.alias("role"), "actual", "predicted")


def _cells() -> list[Column]:
    """Return one column per grid, holding the 64-bit key of the reading's cell."""
    return [
        F.xxhash64(
            F.lit(level),
            *[F.floor(F.col(metric) / size) for metric, size in grid.items()]
        )
        for level, grid in enumerate(GRIDS)
    ]
