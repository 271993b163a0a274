from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderflow.operators import ordering
from tenderflow.operators.ordering import (
    RangeSlicer,
    scan_in_order,
    add_global_row_number,
)
from tests.support import make_df, to_sorted_tuples

SORT_COLUMNS = ["name", "moment", "id"]
NAMES = st.sampled_from([None, "", "a", "a", "a", "B", 'q"\\', "Ａ", "\U0001f30d"])
TIMESTAMPS = st.none() | st.just(datetime(2024, 3, 31, 2, 30)) | st.datetimes()
AMOUNTS = st.sampled_from([None, 0.0, -0.0, 0.1, 1e-7, 49.0, 1e300])


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row[:3]]


@pytest.mark.parametrize("reverse", [False, True])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(NAMES, TIMESTAMPS, AMOUNTS), min_size=30, max_size=80))
@example([])
@example([(None, None, None)])
def test_scan_matches_sequential_reference(spark, reverse, values):
    rows = [
        (name, timestamp, i, amount)
        for i, (name, timestamp, amount) in enumerate(values)
    ]
    expected = []
    previous_id = None
    seen = defaultdict(list)
    for name, _, row_id, amount in sorted(rows, key=nulls_last, reverse=reverse):
        seen[name, amount].append(row_id)
        expected.append(
            (row_id, previous_id, len(seen[name, amount]), max(seen[name, amount]))
        )
        previous_id = row_id

    df = make_df(
        spark, rows, "name string, moment timestamp_ntz, id long, amount double"
    )
    scanned_df = scan_in_order(
        df.selectExpr("*", "1 AS count", "id AS greatest"),
        SORT_COLUMNS,
        previous=["id", "amount"],
        group=["name", "amount"],
        running={"count": F.sum, "greatest": F.max},
        reverse=reverse,
    )
    assert to_sorted_tuples(
        scanned_df.select("id", "previous.id", "count", "greatest")
    ) == sorted(expected)


def get_partition_sizes(df) -> list[int]:
    slicer = RangeSlicer(df, SORT_COLUMNS)
    partitioned_df = slicer.spread(slicer.label(df))
    return [
        size
        for _, size in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]


def make_same_timestamp_df(spark, num_rows: int):
    timestamp_expr = "timestamp_ntz '2024-01-01 00:00:00' AS moment"
    return spark.range(num_rows).selectExpr("'Germany' AS name", timestamp_expr, "id")


def test_identical_timestamps_do_not_skew_partitions(spark):
    sizes = get_partition_sizes(make_same_timestamp_df(spark, 40_000))
    assert len(sizes) == 4
    assert max(sizes) < 13_000


def test_large_table_gets_more_slices_than_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_SLICE", 1000)
    df = make_same_timestamp_df(spark, 37_000)
    sizes = get_partition_sizes(df)
    assert len(sizes) == 37
    assert max(sizes) < 1300
    assert (
        add_global_row_number(df, SORT_COLUMNS, "position")
        .filter("position != id + 1")
        .count()
        == 0
    )


def test_plan_size_is_linear_in_slice_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_SLICE", 10)
    df = make_same_timestamp_df(spark, 100_000).withColumn("count", F.lit(1))
    scan_in_order(
        df, SORT_COLUMNS, previous=["id"], group=["name"], running={"count": F.sum}
    ).explain()
    assert len(capsys.readouterr().out) < 10_000 * 300
