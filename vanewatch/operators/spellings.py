"""Map variant spellings of a city to its canonical name in the roster."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import MINUTE, add_seconds
from vanewatch.operators.skew import LookupTable


def merge_spellings(temps: DataFrame, roster: DataFrame) -> DataFrame:
    """Canonicalise city names and return one row per minute and city, keeping the maximum value of merged rows.

    Names in the roster are unchanged. Any other name maps to the first roster name, in sort order, that differs only
    in case, surrounding spaces or Unicode form, if there is one. Only distinct names are normalised, not every row.
    """
    roster_names = roster.select("city").dropna().distinct()
    canonical_names = roster_names.groupBy(_normalize_name("city")).agg(
        F.min("city").alias("target")
    )
    unmatched_names = (
        temps.select("city").dropna().distinct().join(roster_names, "city", "left_anti")
    )
    variants = LookupTable(canonical_names).attach(
        unmatched_names.select("city", _normalize_name("city")),
        ["plain"],
        spread_by="city",
    )
    name_lookup = LookupTable(
        roster_names.withColumn("target", F.col("city")).union(
            variants.select("city", "target")
        )
    )

    canonical_name = F.col("target")
    return (
        name_lookup.attach(temps, ["city"], spread_by="window_start", how="left")
        .withColumn("window_end", add_seconds("window_start", MINUTE))
        .groupBy(
            "window_start",
            "window_end",
            F.coalesce(canonical_name, "city").alias("city"),
        )
        .agg(
            F.max("avg_temp_c").alias("avg_temp_c"),
            F.count("*").alias("stored_rows"),
            F.count_if(canonical_name != F.col("city")).alias("renamed_rows"),
            F.bool_or(canonical_name.isNotNull()).alias("listed"),
        )
    )


def _normalize_name(name_col: str) -> Column:
    # Spark has no Unicode normalisation. Two strings are equal under NFC if and only if they are equal under NFD.
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.arrow_udf(normalize_nfd, "string")(F.lower(F.trim(name_col))).alias(
        "plain"
    )
