"""Temperature chart data: a gap-filled grid of minutes and cities, in long or wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.columns import array_literal
from vanewatch.operators.numbering import explode_range, add_row_numbers
from vanewatch.operators.series import CITY_MINUTE_TIMELINE, get_valid_points
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import checkpoint_eagerly

OBSERVED = "observed"
FORWARD_FILL = "forward"
BACKWARD_FILL = "backward"

# Size of one calendar row: a timestamp, its minute number and the row header.
_CALENDAR_ROW_BYTES = 24


def fill_grid(temps: DataFrame) -> DataFrame:
    """Return one value for every combination of the minutes and cities that have at least one valid point.

    `origin` indicates whether a value is `observed`, filled `forward` from the city's previous point, or filled
    `backward` from its first. To avoid a cross join, the minutes are numbered and each point is exploded over the
    range it covers, so the cost is proportional to the output size.
    """
    points = get_valid_points(temps)
    minutes, minute_count = add_row_numbers(
        points.select("window_start").distinct(), "window_start"
    )
    calendar = LookupTable(
        minutes.withColumnRenamed("position", "minute_no"),
        most_bytes=minute_count * _CALENDAR_ROW_BYTES,
    )
    lagged = CITY_MINUTE_TIMELINE.with_previous(
        calendar.attach(points, ["window_start"], spread_by="city")
    )

    minute_no = F.col("minute_no")
    value = F.col("avg_temp_c")
    previous = F.col("previous")
    gap_before = F.when(
        previous.isNull(),
        _fill_range_struct(F.lit(1), minute_no - 1, value, BACKWARD_FILL),
    ).otherwise(
        _fill_range_struct(
            previous["minute_no"] + 1,
            minute_no - 1,
            previous["avg_temp_c"],
            FORWARD_FILL,
        )
    )
    gap_after = F.when(
        F.col("is_last"),
        _fill_range_struct(minute_no + 1, F.lit(minute_count), value, FORWARD_FILL),
    )
    ranges = lagged.select(
        "city",
        F.inline(
            F.array(
                gap_before,
                _fill_range_struct(minute_no, minute_no, value, OBSERVED),
                gap_after,
            )
        ),
    )

    cells = explode_range(ranges, "minute_no", F.col("first"), F.col("last"))
    grid = calendar.attach(cells, ["minute_no"], spread_by="city")
    return grid.select("window_start", "city", "avg_temp_c", "origin")


def fill_recent(recent: DataFrame) -> DataFrame:
    """Return the same grid as `fill_grid` for the limited set of rows that a dashboard loads.

    That input is already in a single partition, so each point can filter the full list of minutes for those it
    covers, and the chart takes a single Spark job.
    """
    minute = F.col("window_start")
    point_minute = F.col("own_minute")
    city_window = Window.partitionBy("city").orderBy(point_minute)
    ranges = (
        get_valid_points(recent)
        .withColumnRenamed("window_start", "own_minute")
        .withColumn("minutes", F.collect_set(point_minute).over(Window.partitionBy()))
        .withColumns(
            {
                "is_first": F.row_number().over(city_window) == 1,
                "next_minute": F.lead(point_minute).over(city_window),
            }
        )
    )

    def is_covered(time: Column) -> Column:
        return (F.col("is_first") | (time >= point_minute)) & F.coalesce(
            time < F.col("next_minute"), F.lit(True)
        )

    origin = (
        F.when(minute == point_minute, OBSERVED)
        .when(minute > point_minute, FORWARD_FILL)
        .otherwise(BACKWARD_FILL)
    )
    cells = ranges.withColumn(
        "window_start", F.explode(F.filter("minutes", is_covered))
    )
    return cells.select(minute, "city", "avg_temp_c", origin.alias("origin"))


def pivot_cities(temps: DataFrame, city_columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per minute with data, in time order. `city_columns` maps selected cities to column names."""
    selected = temps.where(
        F.col("city").isin(list(city_columns)) & F.col("avg_temp_c").isNotNull()
    )
    if not city_columns:
        return selected.select("window_start")
    # Pivot on an index so that dots and backticks in city names do not break Spark's column resolution.
    indexed = selected.withColumn(
        "column_no",
        F.array_position(array_literal(city_columns, "string"), F.col("city")),
    )
    pivoted = (
        indexed.groupBy("window_start")
        .pivot("column_no", list(range(1, len(city_columns) + 1)))
        .max("avg_temp_c")
    )
    return pivoted.orderBy("window_start").toDF("window_start", *city_columns.values())


def wide_chart(grid: DataFrame, most_cities: int) -> DataFrame:
    """Pivot a grid to one column per city. Raises `ValueError` if it has more than `most_cities` cities."""
    grid = checkpoint_eagerly(grid)
    cities = [
        row.city
        for row in grid.select("city").distinct().orderBy("city").take(most_cities + 1)
    ]
    if len(cities) > most_cities:
        raise ValueError(
            f"more than {most_cities} cities do not fit a wide chart; use the long form"
        )
    return pivot_cities(grid, _build_unique_column_names(cities))


def _build_unique_column_names(cities: Sequence[str]) -> dict[str, str]:
    """Map cities to column names, adding a numeric suffix where names would collide, since Spark ignores case."""
    names, used_names = {}, {"window_start"}
    for city in cities:
        name, suffix = city or "(unnamed)", 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{city} ({suffix})"
        used_names.add(name.casefold())
        names[city] = name
    return names


def _fill_range_struct(
    first: Column, last: Column, value: Column, origin: str
) -> Column:
    bounds = first.cast("long").alias("first"), last.cast("long").alias("last")
    return F.struct(*bounds, value.alias("avg_temp_c"), F.lit(origin).alias("origin"))
