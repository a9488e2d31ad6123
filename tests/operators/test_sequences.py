import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankloom.operators import sequences
from bankloom.operators.sequences import SkewAwareWindow, with_positions
from bankloom.plans.catalog import all_plans
from bankloom.plans.support import load_sql_specifications
from tests.support.frames import assert_same_rows, run_sql, collect_sorted_tuples


def test_skew_aware_window_matches_standard_window(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 40)
    choice = random.Random(0).choice
    rows = [
        (choice(["hot", "hot", None, f"k{index % 20}"]), index, choice([1, 2, None]))
        for index in range(400)
    ]
    duplicates = [rows[7]] * 300 + rows[:50]
    schema = "key STRING, place INT, value INT"
    value = F.col("value")
    is_one = F.col("value") == 1

    skew_window = SkewAwareWindow.of(
        spark.createDataFrame(rows + duplicates, schema),
        ["key"],
        ["place"],
        drop_copies=True,
    )
    actual = (
        skew_window.with_next("next", value)
        .with_previous("previous", value)
        .with_running_count("ones", is_one)
    )

    standard_window = Window.partitionBy("key").orderBy("place")
    expected_df = spark.createDataFrame(rows, schema).withColumns(
        {
            "next": F.lead(value).over(standard_window),
            "previous": F.lag(value).over(standard_window),
            "ones": F.count_if(is_one).over(standard_window),
        }
    )
    assert_same_rows(actual.rows, expected_df)
    assert skew_window.ordinary.filter("key = 'hot' OR key IS NULL").isEmpty()
    assert (
        skew_window.sliced.filter("key = 'hot'").select("_slice").distinct().count()
        >= 4
    )


@pytest.mark.parametrize(
    "name",
    [
        "apr_versions",
        "cascade_delete_imports",
        "compact_history",
        "duplicate_charges",
        "overdue_spells",
        "snapshot_differences",
        "transaction_history",
    ],
)
def test_plans_match_sql_when_hot_keys_are_split(
    spark, data_dirs, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 3)
    data_dir = data_dirs["awkward"]
    assert_same_rows(
        all_plans()[name](spark, data_dir),
        run_sql(data_dir, load_sql_specifications()[name]),
    )


def test_positions_have_no_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("IF(id % 2 = 0, 500, id) AS value")
    actual = collect_sorted_tuples(
        with_positions(df, ["value"], "position"), "position", "value"
    )
    assert actual == list(
        enumerate(sorted(500 if number % 2 == 0 else number for number in range(1000)))
    )
