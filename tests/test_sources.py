"""Tests for message topics, micro-batch tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import at, make_df, make_message, write_messages
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.jobs import flows
from vanewatch.session import default_settings
from vanewatch.sources.batch_tables import BatchLog, KeyedLog, VersionedTable
from vanewatch.sources.messages import (
    KafkaTopic,
    MessageFolder,
    messages_as_records,
    open_messages,
    records_as_messages,
)
from vanewatch.sources.serving import COUNT_SERIES, ServingFolder
from vanewatch.sources.sinks import parquet_sink
from vanewatch.sources.tables import create_table
from vanewatch.sources.workspace import (
    Workspace,
    checkpoint_eagerly,
    get_checkpoint_dir,
)
from vanewatch.streaming.runner import run_streams

KAFKA_RECORDS_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def test_open_messages_parses_kafka_and_directory_uris():
    topic = open_messages("kafka://one:9092,two:9092/weather?startingOffsets=earliest")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "weather", {"startingOffsets": "earliest"}
    )
    assert open_messages("hdfs://cluster/weather") == MessageFolder(
        "hdfs://cluster/weather"
    )
    assert open_messages("weather?maxFilesPerTrigger=9") == MessageFolder(
        "weather", {"maxFilesPerTrigger": "9"}
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_messages("kafka://one:9092")


def test_missing_or_invalid_headers_fall_back_to_partition_offset_and_timestamp(spark):
    rows = [
        (partition, offset, at(offset), b"{}")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    bad_headers = "array(struct('message_id' AS key, X'FF' AS value), struct('message_ts' AS key, binary('soon') AS value))"
    messages_df = records_as_messages(
        make_df(spark, KAFKA_RECORDS_SCHEMA, rows).selectExpr(
            "*", f"if(offset = 0, {bad_headers}, null) headers"
        )
    )
    assert messages_df.select("message_id").distinct().count() == 4
    assert rows_of(messages_df.select("message_ts", "payload")) == [
        row[2:] for row in rows
    ]


@pytest.mark.parametrize(
    ("access", "start"), [("stream", "latest"), ("read", "earliest")]
)
def test_kafka_round_trip_preserves_id_and_event_time(spark, access, start):
    sent_df = make_df(
        spark,
        schemas.MESSAGES,
        [make_message(-5, at(seconds=0.000001), "A", 1), (2**62, 1, at(), at(), None)],
    )
    records_df = messages_as_records(sent_df)
    assert records_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]

    mock_load = Mock(
        return_value=records_df.selectExpr(
            "*", "3 AS partition", "7L AS offset", "now() AS timestamp"
        )
    )
    fake_spark = SimpleNamespace(
        read=SimpleNamespace(load=mock_load), readStream=SimpleNamespace(load=mock_load)
    )
    received_df = getattr(
        KafkaTopic("broker:9092", "weather", {"startingOffsets": "latest"}), access
    )(fake_spark)
    preserved_cols = ("message_id", "message_ts", "payload")
    assert received_df.dtypes == sent_df.dtypes and rows_of(
        received_df.select(*preserved_cols)
    ) == rows_of(sent_df.select(*preserved_cols))
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "weather",
        "includeHeaders": "true",
        "startingOffsets": start,
    }


@pytest.mark.parametrize(
    ("access", "writer"), [("sink", "writeStream"), ("append", "write")]
)
def test_kafka_writer_receives_topic_options(spark, access, writer):
    mock_df = Mock()
    getattr(KafkaTopic("broker:9092", "weather", {"kafka.acks": "all"}), access)(
        mock_df
    )
    options = {
        "topic": "weather",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
    }
    assert (
        getattr(mock_df.select(), writer).mock_calls[:2]
        == call.format("kafka").options(**options).call_list()
    )


def test_live_path_subscribes_from_earliest_offsets(monkeypatch):
    for step in ("publish_responses", "serve_dashboard", "hottest_cities"):
        monkeypatch.setattr(flows, step, Mock())
    flows.run_live_path(
        Mock(),
        "responses",
        KafkaTopic("broker:9092", "weather"),
        "rejected",
        Mock(),
        "progress",
    )
    assert flows.serve_dashboard.call_args.args[1].options == {
        "startingOffsets": "earliest"
    }


def test_unwritten_series_is_empty_but_missing_directory_raises(spark, tmp_path, place):
    assert ServingFolder(str(tmp_path)).read(spark, COUNT_SERIES).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ServingFolder(place("misspelt")).read(spark, COUNT_SERIES)


def test_parquet_timestamps_have_min_max_statistics_for_data_skipping(
    spark, topic, place
):
    write_messages(topic, make_message(1, at(), "A", 1))
    create_table(topic.read(spark), place("batch"))
    run_streams(
        spark,
        {"copy": parquet_sink(topic.stream(spark), place("stream"))},
        place("progress"),
    )
    for table in ("batch", "stream"):
        (part_file,) = Path(place(table)).glob("part-*")
        ts_metadata = pq.read_metadata(part_file).row_group(0).column(2)
        assert (
            ts_metadata.path_in_schema == "message_ts"
            and ts_metadata.physical_type == "INT64"
            and ts_metadata.statistics.has_min_max
        )


def test_batch_log_append_is_idempotent(spark, place):
    schema = "key string, value int"
    log = BatchLog(spark, place("log"), schema)
    assert log.read().isEmpty()
    for batch_id, rows in [
        (9, [("a", 1), ("b", 1)]),
        (10, [("a", None)]),
        (10, [("a", None)]),
    ]:
        log.append(make_df(spark, schema, rows), batch_id)
    assert_same_rows(rows_of(log.read()), [("a", 1), ("b", 1), ("a", None)])


def test_keyed_log_compaction_limits_directories_read(spark, place):
    schema, expected = "key int, value int", {}
    log = KeyedLog(spark, place("log"), schema, ["key"], fan_in=3)
    assert log.read().isEmpty()
    for batch_id in sorted([*range(20), 8, 13]):
        updates = {
            batch_id: 1,
            -1: batch_id,
            -2 - batch_id % 4: None if batch_id % 3 else batch_id,
        }
        log.append(make_df(spark, schema, list(updates.items())), batch_id)
        expected |= updates
        if batch_id in (1, 8, 16, 19):
            assert_same_rows(rows_of(log.read()), expected.items())
    # 20 batches leave four directories: two compacted runs of nine batches and two single batches.
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 4


def test_versioned_table_applies_each_version_once_and_in_order(spark, place):
    table = VersionedTable(spark, place("table"), "id bigint")
    num_versions = VersionedTable.SLOTS + 2
    for version in [*range(num_versions), num_versions - 1]:
        table.revise(version, spark.range(version, version + 1).union)
    assert_same_rows(
        rows_of(table.read()), [(version,) for version in range(num_versions)]
    )
    assert len(list(Path(place("table")).iterdir())) == VersionedTable.SLOTS
    with pytest.raises(ValueError, match="kept together"):
        table.revise(0, lambda df: df)


def test_failed_update_preserves_previous_version(spark, place):
    table = VersionedTable(spark, place("table"), "id bigint")
    table.revise(0, spark.range(1).union)
    with pytest.raises(Exception, match="disk full"):
        table.revise(
            1, lambda df: df.withColumn("id", F.raise_error("disk full").cast("long"))
        )
    assert rows_of(table.read()) == [(0,)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint_eagerly(spark.range(1))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 1
    )
    with Workspace(spark, "test") as workspace:
        assert (
            Path(workspace.folder).parent == checkpoint_dir
            and Path(workspace.folder).is_dir()
        )
    assert checkpoint_dir.is_dir() and not Path(workspace.folder).exists()


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key) for key in defaults] == ["8", "0"]
