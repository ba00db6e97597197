"""Dashboard panels computed from the count series and the temperature series.

Serving tables can contain duplicates and nulls. Every sort here is a total order with nulls last, so refreshing over
the same tables is deterministic.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.operators.chart import fill_recent, wide_chart
from vanewatch.operators.extracts import Extract, newest_rows
from vanewatch.operators.numbering import get_top_rows, add_row_numbers
from vanewatch.operators.series import get_latest_value_per_city
from vanewatch.operators.skew import LookupTable

DEFAULT_ROWS = 300
MIN_ROWS = 50
MAX_ROWS = 2_000
HOTTEST_CITIES_LIMIT = 10

_HEADLINE_METRICS = ("events_total", "avg_total", "latest_events")


def get_city_options(temps: DataFrame) -> DataFrame:
    """Return the distinct cities, numbered in name order."""
    return _with_position(temps.select("city").distinct(), F.asc_nulls_last("city"))


def rank_cities_by_temperature(temps: DataFrame) -> DataFrame:
    """Rank all cities by their latest temperature, hottest first."""
    return _with_position(
        get_latest_value_per_city(temps).drop("window_start"), *_hottest_first_order()
    )


def hottest_cities(
    temps: DataFrame, limit: int = HOTTEST_CITIES_LIMIT, decimals: int | None = None
) -> DataFrame:
    """Return the top `limit` rows of `rank_cities_by_temperature`, plus `window_start`, without a global sort.

    If `decimals` is set, temperatures are compared after rounding to that precision. Ties are broken by city name.
    """
    return get_top_rows(
        get_latest_value_per_city(temps), limit, _hottest_first_order(decimals)
    )


def get_recent_counts(counts: DataFrame, limit: int = DEFAULT_ROWS) -> DataFrame:
    """Return the latest `limit` count rows, numbered chronologically."""
    newest_first = [F.desc("window_start"), F.desc("events"), F.asc("window_end")]
    oldest_first = [F.asc("window_start"), F.asc("events"), F.asc("window_end")]
    return get_top_rows(counts, limit, newest_first, shown_in=oldest_first)


def get_recent_temperatures(temps: DataFrame, limit: int = DEFAULT_ROWS) -> DataFrame:
    """Return the latest `limit` temperature rows across all cities, numbered chronologically."""
    start = F.col("window_start")
    tiebreakers = [
        F.asc_nulls_last("city"),
        F.desc_nulls_last("avg_temp_c"),
        F.asc("window_end"),
    ]
    return get_top_rows(
        newest_rows(temps, limit),
        limit,
        [start.desc(), *tiebreakers],
        shown_in=[start.asc(), *tiebreakers],
    )


def compute_headline_metrics(counts: DataFrame, temps: DataFrame) -> DataFrame:
    """Return one row with each series' row count and the latest window's event count. Empty tables yield zeros."""
    return _aggregate_headline_metrics(Extract.of(counts), Extract.of(temps))


def rank_cities_per_refresh(
    refreshes: DataFrame, key: str, decimals: int | None = None
) -> DataFrame:
    """Rank cities hottest first within each refresh, identified by `key`, and attach its headline metrics."""
    latest = refreshes.where(F.col("panel") == "latest").select(
        key, "city", F.col("value").alias("avg_temp_c")
    )
    ranked, _ = add_row_numbers(latest, key, *_hottest_first_order(decimals))
    metrics = [
        F.max(F.when(F.col("panel") == name, F.col("value"))).cast("long").alias(name)
        for name in _HEADLINE_METRICS
    ]
    first_positions = ranked.groupBy(key).agg(F.min("position").alias("first_position"))
    joined = LookupTable(
        first_positions.join(refreshes.groupBy(key).agg(*metrics), key)
    ).attach(ranked, [key], spread_by="city")
    position = (
        (F.col("position") - F.col("first_position") + 1).cast("int").alias("position")
    )
    return joined.select(key, "city", position, "avg_temp_c", *_HEADLINE_METRICS)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard queries for a given row limit and city filter.

    The city filter is applied after each temperature panel's limit. It only filters the rows already displayed, so
    selecting a city outside the top ten leaves that panel empty.
    """

    limit: int = DEFAULT_ROWS
    city: str | None = None

    def __post_init__(self):
        if not MIN_ROWS <= self.limit <= MAX_ROWS:
            raise ValueError(
                f"the row limit must be from {MIN_ROWS} to {MAX_ROWS}, not {self.limit}"
            )

    def refresh(self, counts: DataFrame, temps: DataFrame) -> DataFrame:
        """Compute all eight panels in one query plan, as rows of `(panel, window_start, city, value)`."""
        return self.refresh_from(Extract.of(counts), Extract.of(temps))

    def refresh_from(self, counts: Extract, temps: Extract) -> DataFrame:
        """Compute the same result as `refresh` from extracts, without needing the full history of either series."""
        metrics = _aggregate_headline_metrics(counts, temps)
        recent_events = get_recent_counts(counts.newest, self.limit).select(
            "window_start", F.col("events").alias("value")
        )
        panels = _union_panels(
            metrics.unpivot([], metrics.columns, "panel", "value"),
            _with_panel_name("recent_events", recent_events),
            _with_city_options(self._panels_of_all_cities(temps)).where(
                (F.col("panel") == "cities") | self._is_shown
            ),
        )
        return panels.select("panel", "window_start", "city", "value")

    def temperature_panels(self, temps: DataFrame) -> DataFrame:
        """Return the three city-filtered panels as rows of `(panel, window_start, city, avg_temp_c)`."""
        return self._panels_of_all_cities(Extract.of(temps)).where(self._is_shown)

    def chart(self, temps: DataFrame) -> DataFrame:
        """Return recent temperatures as a gap-filled minute-by-city grid. Older rows are never used to fill gaps."""
        return fill_recent(
            get_recent_temperatures(temps, self.limit).where(self._is_shown)
        )

    def wide_chart(self, temps: DataFrame) -> DataFrame:
        """Pivot `chart` to one column per city. There are at most `limit` cities."""
        return wide_chart(self.chart(temps), most_cities=self.limit)

    @property
    def _is_shown(self) -> Column:
        return F.lit(True) if self.city is None else F.col("city") == self.city

    def _panels_of_all_cities(self, temps: Extract) -> DataFrame:
        recent = get_recent_temperatures(temps.newest, self.limit)
        return _union_panels(
            _with_panel_name(
                "recent_temps", recent.select("window_start", "city", "avg_temp_c")
            ),
            _with_panel_name(
                "latest",
                get_latest_value_per_city(temps.latest).select("city", "avg_temp_c"),
            ),
            _with_panel_name(
                "top_ten", hottest_cities(temps.latest).select("city", "avg_temp_c")
            ),
        )


def _aggregate_headline_metrics(counts: Extract, temps: Extract) -> DataFrame:
    latest_events = counts.newest.agg(
        F.max(F.struct("window_start", "events"))["events"]
    )
    metric_dfs = (
        df.toDF(name)
        for df, name in zip(
            (counts.size, temps.size, latest_events), _HEADLINE_METRICS, strict=True
        )
    )
    return _union_panels(*metric_dfs).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _HEADLINE_METRICS]
    )


def _with_city_options(panels: DataFrame) -> DataFrame:
    """Derive the `cities` panel from `latest`, which has one row per city, to avoid another scan of the series."""
    panel = F.col("panel")
    target_panels = F.when(
        panel == "latest", F.array(panel, F.lit("cities"))
    ).otherwise(F.array(panel))
    value = F.when(panel != "cities", F.col("avg_temp_c"))
    return panels.withColumn("panel", F.explode(target_panels)).select(
        panel, "window_start", "city", value.alias("value")
    )


def _hottest_first_order(decimals: int | None = None) -> list[Column]:
    temperature = (
        F.col("avg_temp_c") if decimals is None else F.round("avg_temp_c", decimals)
    )
    return [temperature.desc_nulls_last(), F.asc_nulls_last("city")]


def _with_position(df: DataFrame, *order_by: Column) -> DataFrame:
    ranked, _ = add_row_numbers(df, *order_by)
    return ranked.select(F.col("position").cast("int"), *df.columns)


def _with_panel_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), "*")


def _union_panels(*panels: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels)
