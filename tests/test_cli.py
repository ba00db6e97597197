"""Tests for the command-line interface."""

import json
import uuid

import pytest

from tests.building import (
    at,
    make_message,
    make_payload,
    make_response,
    write_messages,
    write_rows,
)
from tests.comparing import rows_of
from vanewatch import schemas
from vanewatch.cli import JOBS, main


def run(command: str, *args: str, **options: str) -> None:
    main(
        [
            command,
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"vanewatch {command}" in capsys.readouterr().out
    )


@pytest.mark.parametrize("store", ["folder", "database"])
def test_end_to_end_from_responses_to_dashboard(spark, tmp_path, place, capsys, store):
    responses = [
        make_response(minute, at(minute), "Oskavel", 200, make_payload("Oskavel", 21.5))
        for minute in (0, 3)
    ]
    write_rows(place("responses"), schemas.RESPONSES, responses)
    serving_options = {"serving": place("serving")}
    if store == "database":
        # Derby cannot compare CLOB columns, so disable predicate pushdown.
        (tmp_path / "jdbc.json").write_text(
            json.dumps({"create": "true", "pushDownPredicate": "false"})
        )
        serving_options = {
            "serving": f"jdbc:derby:memory:{uuid.uuid4().hex}",
            "jdbc_options": place("jdbc.json"),
        }

    checkpoint_dir = place("progress")
    run(
        "publish",
        responses=place("responses"),
        messages=place("topic"),
        quarantine=place("bad"),
        progress=checkpoint_dir,
    )
    run("serve", source=place("topic"), progress=checkpoint_dir, **serving_options)
    run("dashboard", city="Oskavel", limit="50", **serving_options)
    run("chart", output=place("chart"), **serving_options)

    assert any(
        "top_ten" in line and "21.5" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert rows_of(spark.read.parquet(place("chart"))) == [(at(), 21.5)]


def test_read_command_exports_tracked_table(spark, topic, place):
    write_messages(topic, make_message(1, at(), "A", 1), make_message(2, at(1), "A", 3))
    run(
        "alert-jumps",
        source=topic.path,
        target=place("alerts"),
        progress=place("progress"),
        jump_c="1.5",
    )
    run("read", job="alert-jumps", table=place("alerts"), output=place("export"))
    assert rows_of(spark.read.parquet(place("export"))) == [
        (2, "A", at(1), 3.0, at(), 1.0)
    ]


def test_out_of_range_row_limit_is_usage_error(place, capsys):
    with pytest.raises(SystemExit):
        run("dashboard", serving=place("serving"), limit="7")
    assert "--limit: must be from 50 to 2000" in capsys.readouterr().err


def test_query_command_writes_result(spark, empty_dir, place):
    run("query", "dashboard_kpis", data_dir=empty_dir, output=place("result"))
    assert rows_of(spark.read.parquet(place("result"))) == [(0, 0, 0)]
