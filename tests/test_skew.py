"""Tests for the operators that spread a hot key across tasks to mitigate data skew."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from vanewatch.operators import skew
from vanewatch.operators.components import connected_components
from vanewatch.operators.numbering import explode_range, add_row_numbers
from vanewatch.operators.timeline import Timeline
from vanewatch.session import BROADCAST_BYTES, GROUP_ROWS, default_settings

EVENTS_SCHEMA = "key string, time timestamp, id bigint, label string"


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: 900 rows for key 0 and one row for each of 100 other keys."""
    return spark.range(1_000).withColumn("key", F.greatest(F.col("id") - 899, F.lit(0)))


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted `EVENTS_SCHEMA` rows. Most share one key, and most of those share one timestamp."""
    rng = Random(2)
    keys = ["busy"] * 40 + ["quiet"]
    minutes = [0, 5, 5, 5, 9_000]
    labels = ["x"] * 6 + ["y", None]
    return sorted(
        (rng.choice(keys), at(rng.choice(minutes)), i, rng.choice(labels))
        for i in range(150)
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, lopsided):
    def join_with_lookup(text: str):
        lookup_df = spark.range(10).select(
            F.col("id").alias("key"), F.array(F.struct(F.lit(text))).alias("nested")
        )
        return skew.LookupTable(lookup_df).attach(lopsided, ["key"], spread_by="id")

    with default_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert "SortMergeJoin" not in get_physical_plan(join_with_lookup("short"))
        assert "SortMergeJoin" in get_physical_plan(join_with_lookup("long" * 25))


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, lopsided, tight_limits, many_tasks
):
    squares = skew.LookupTable(
        spark.range(50).select(
            F.col("id").alias("key"), (F.col("id") ** 2).alias("square")
        )
    )
    joined_rows = rows_of(
        squares.attach(lopsided, ["key"], "id", how="left").withColumn(
            "task", F.spark_partition_id()
        )
    )
    expected = [
        (key, row_id, float(key**2) if key < 50 else None)
        for row_id, key in rows_of(lopsided)
    ]
    assert_same_rows([row[:3] for row in joined_rows], expected)
    assert (
        len({partition_id for key, _, _, partition_id in joined_rows if key == 0}) == 8
    )


def test_splits_large_groups_from_small_groups(lopsided, tight_limits):
    small_df, large_df = skew.split_large_groups(lopsided, "key")
    assert (small_df.count(), large_df.count()) == (100, 900)


def test_treats_all_groups_as_large_when_hot_key_limit_is_reached(
    lopsided, tight_limits, monkeypatch
):
    monkeypatch.setattr(skew, "BUSIEST_KEYS", 1)
    small_df, large_df = skew.split_large_groups(lopsided, "key")
    assert (small_df.count(), large_df.count()) == (0, 1_000)


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks):
    numbered_df, row_count = add_row_numbers(spark.range(500), F.desc("id"))
    assert (
        row_count == 500
        and numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    )
    assert rows_of(numbered_df) == [
        (500 - position, position) for position in range(1, 501)
    ]


def test_explodes_ranges_of_any_length(spark):
    ranges_df = make_df(
        spark, "first bigint, last bigint", [(-1, 9_000), (7, 7), (3, 2), (None, 1)]
    )
    numbers_df = explode_range(
        ranges_df, "number", F.col("first"), F.col("last")
    ).select("number")
    assert_same_rows(
        rows_of(numbers_df), [(number,) for number in [*range(-1, 9_001), 7]]
    )


def test_with_previous_returns_previous_matching_row(
    spark, events, either_plan, many_tasks
):
    expected = []
    for _, group in groupby(events, key=lambda event: event[0]):
        rows, previous_id = list(group), None
        for position, (_, _, event_id, label) in enumerate(rows, start=1):
            expected.append((event_id, position == len(rows), previous_id))
            previous_id = event_id if label == "y" else previous_id

    lagged_df = Timeline("key", "time", ("id",)).with_previous(
        make_df(spark, EVENTS_SCHEMA, events), among=F.col("label") == "y"
    )
    assert_same_rows(
        rows_of(lagged_df.select("id", "is_last", "previous.id")), expected
    )


def test_rows_with_same_timestamp_are_distributed_across_partitions(
    spark, lopsided, tight_limits
):
    lagged_df = Timeline("key", "time", ("id",)).with_previous(
        lopsided.withColumn("time", F.timestamp_seconds(F.lit(0)))
    )
    rows = rows_of(lagged_df.select("key", "previous.id", F.spark_partition_id()))
    assert (
        max(Counter(partition_id for key, _, partition_id in rows if key == 0).values())
        < 900 / 4
    )


@pytest.mark.parametrize("shortest", [1, 4])
@pytest.mark.parametrize("group_rows", ["3", "30", "1000"])
def test_runs_are_merged_across_slice_boundaries(
    spark, events, many_tasks, group_rows, shortest
):
    expected = []
    for key, group in groupby(events, key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[3])]
        start_times = [run[0][1] for run in runs] + [None]
        for run_no, run in enumerate(runs, start=1):
            _, time, event_id, label = run[0]
            expected.append(
                (
                    key,
                    label,
                    time,
                    event_id,
                    run_no,
                    len(run),
                    run[-1][1],
                    start_times[run_no],
                )
            )

    with default_settings(spark, {GROUP_ROWS.key: group_rows}):
        runs_df = Timeline("key", "time", ("id",)).runs(
            make_df(spark, EVENTS_SCHEMA, events), "label", shortest
        )
    assert_same_rows(rows_of(runs_df), [run for run in expected if run[5] >= shortest])


def test_connected_components_merges_chains_spanning_tasks(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(500, node) for node in range(501, 600)]
    edges = Random(4).sample([*chain, *star, (900, 900), (1, 0)], k=301)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        rows_of(components_df), [(0, 200, 201), (500, 599, 100), (900, 900, 1)]
    )


def test_high_degree_node_edges_are_distributed_across_partitions(
    spark, tight_limits, many_tasks, monkeypatch
):
    original_attach = skew.LookupTable.attach
    partition_sizes = []

    def attach_and_record_sizes(*args):
        sizes_df = (
            (joined_df := original_attach(*args))
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes.extend(row["count"] for row in sizes_df.collect())
        return joined_df

    monkeypatch.setattr(skew.LookupTable, "attach", attach_and_record_sizes)
    labels_df = connected_components(
        spark.range(2_000, numPartitions=1).selectExpr("'hub' AS a", "string(id) AS b")
    )
    assert rows_of(labels_df.groupBy("component").count().drop("component")) == [
        (2_001,)
    ]
    assert sum(partition_sizes) > 2_000 and max(partition_sizes) < 0.3 * 2_000


def test_null_join_keys_are_distributed_across_partitions(
    spark, tight_limits, many_tasks
):
    df = spark.range(2_000).selectExpr("id", "if(id = 0, 'a', null) AS key")
    joined_df = skew.LookupTable(
        make_df(spark, "key string, value int", [("a", 1)])
    ).attach(df, ["key"], "id", "left")
    sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("value").alias("matched")
    )
    max_rows, total_rows, matched_rows = sizes_df.agg(
        F.max("rows"), F.sum("rows"), F.sum("matched")
    ).first()
    assert (total_rows, matched_rows) == (2_000, 1) and max_rows < 0.3 * total_rows
