"""Strict JSON parsing that accepts exactly one RFC 8259 value and never fails a task.

`from_json` alone is too permissive for quarantine decisions: it ignores trailing content after the first value, and
the error recovery that nulls a mistyped field also skips some syntax errors. The text is therefore parsed inside a
wrapper object whose last key, the sentinel, is reached only if there is no trailing content. The few rows that needed
error recovery have their syntax validated again without it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vanewatch.functions.columns import with_pushdown_barrier

_SENTINEL_FIELD = "seal_7c41e9"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "recovered",
}


def parse_json_documents(df: DataFrame, source_col: str, schema: str) -> DataFrame:
    """Parse the string or binary column `source_col` once, adding `is_json` and `document` columns.

    `is_json` flags valid JSON and is never null. `document` is a struct of `schema`, null unless the value is an
    object. A missing or mistyped key nulls only that field.
    """
    json_text = F.col(source_col).cast("string")
    if isinstance(df.schema[source_col].dataType, BinaryType):
        json_text = F.when(F.is_valid_utf8(json_text), json_text)

    wrapper = F.col("_frame")
    is_single_value = F.when(
        wrapper["recovered"].isNull(), F.size(wrapper["value"]) == 1
    ).otherwise(_parse_with_sentinel([json_text])[_SENTINEL_FIELD])
    parsed_df = df.withColumn(
        "_frame",
        _parse_with_sentinel(
            [F.lit("["), json_text, F.lit("]")],
            f"value array<struct<{schema}>>",
            "recovered string",
        ),
    ).withColumn(
        "_valid", F.coalesce(wrapper[_SENTINEL_FIELD] & is_single_value, F.lit(False))
    )

    is_valid = F.col("_valid")
    return parsed_df.select(
        *df.columns,
        with_pushdown_barrier(
            is_json=is_valid, document=F.when(is_valid, F.get(wrapper["value"], 0))
        ),
    )


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Reading a field as `string` coerces any value, losing its type."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def _parse_with_sentinel(fragments: list[Column], *fields: str) -> Column:
    wrapped_json = F.concat(
        F.lit('{"value":'), *fragments, F.lit(f',"{_SENTINEL_FIELD}":true}}')
    )
    return F.from_json(
        wrapped_json, ", ".join([*fields, f"{_SENTINEL_FIELD} boolean"]), _JSON_OPTIONS
    )
