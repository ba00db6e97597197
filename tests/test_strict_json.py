"""Tests that the JSON parser accepts exactly what the JSON standard allows. All malformed input is synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_JSON
from tests.building import make_df
from tests.comparing import rows_of
from vanewatch.functions.json_shape import mask_json_values
from vanewatch.functions.strict_json import parse_json_documents

SCHEMA = "name string, main struct<temp double, humidity int>, weather array<struct<description string>>"
WELL_TYPED_JSON = '{"weather": [{"description": "f\\u00f6g"}], "main": {"temp": -1.5e1, "humidity": 60}, "name": "A"}'
MISTYPED_JSON = '{"weather": [5, {"x": [null]}], "main": {"temp": "2", "humidity": [0.5]}, "name": {"a": true}}'


def is_standard_json(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def generate_mutations(text: str) -> list[str]:
    """Return variants of `text` with a truncation, a deletion or a random insertion at each position."""
    rng, mutations = Random(0), []
    for pos in range(len(text) + 1):
        mutations += [text[:pos], text[:pos] + text[pos + 1 :]]
        mutations += [
            text[:pos] + char + text[pos:]
            for char in rng.sample('{}[]",:0-.e x\\\n', 8)
        ]
    return mutations


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_JSON,
        generate_mutations(WELL_TYPED_JSON),
        generate_mutations(MISTYPED_JSON),
    ],
    ids=["odd", "typed", "untyped"],
)
def test_validity_matches_standard_library(spark, texts):
    parsed_df = parse_json_documents(
        make_df(spark, "text string", [(text,) for text in texts]), "text", SCHEMA
    )
    results = rows_of(parsed_df.select("text", "is_json"))
    assert [
        text for text, is_json in results if is_json != is_standard_json(text)
    ] == []


@pytest.mark.parametrize(
    "text", [WELL_TYPED_JSON, MISTYPED_JSON], ids=["typed", "untyped"]
)
def test_masking_does_not_change_json_validity(spark, text):
    df = make_df(
        spark,
        "text string",
        [(sample,) for sample in [*EDGE_CASE_JSON, *generate_mutations(text)]],
    )
    results = rows_of(df.select("text", mask_json_values(df.text)))
    assert [
        (sample, masked)
        for sample, masked in results
        if is_standard_json(sample) != is_standard_json(masked)
    ] == []


def test_masking_preserves_keys_and_types(spark):
    json_col = F.lit('{"1h" : [-1.5e3, "a\\": 2", true, null], "": {"x": 0}}')
    assert (
        spark.range(1).select(mask_json_values(json_col)).first()[0]
        == '{"1h" : [0, "0", true, null], "": {"x": 0}}'
    )


def test_binary_input_must_be_utf8(spark):
    df = make_df(
        spark,
        "text binary",
        [('{"name": "é"}'.encode(),), ('{"name": "é"}'.encode("latin-1"),), (None,)],
    )
    parsed_df = parse_json_documents(df, "text", SCHEMA)
    assert rows_of(parsed_df.select("is_json", "document.name")) == [
        (True, "é"),
        (False, None),
        (False, None),
    ]


def test_document_is_null_for_non_object_json(spark):
    df = make_df(
        spark, "text string", [("{}",), ("[{}]",), ("7",), ("null",), ('"{}"',)]
    )
    parsed_df = parse_json_documents(df, "text", SCHEMA)
    assert rows_of(parsed_df.select("is_json", parsed_df.document.isNotNull())) == [
        (True, True),
        *[(True, False)] * 4,
    ]
