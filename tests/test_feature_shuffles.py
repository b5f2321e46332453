"""Shuffle keys and task counts of the feature jobs when broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import DataFrame

from comeback.operators import features, neighbors
from comeback.operators.cleaning import clean_log
from comeback.operators.joins import BROADCAST_BYTES_SETTING
from comeback.operators.measures import compute_measures
from comeback.operators.skew import HotUsers
from comeback.plans.feature_table import join_features
from comeback.schemas import MERCHANT, PAIR_KEY
from comeback.sources.matrices import export_matrices, read_training_vectors
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(session_settings):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_SETTING: "1024",
    }
    with session_settings(settings):
        yield


def create_events_between(spark, start: int, end: int) -> DataFrame:
    log = spark.range(start, end, 1, 2).selectExpr(
        "id % 500 AS user_id",
        "nullif(id % 41, 0) AS item_id",
        "id % 11 AS cat_id",
        "id % 7 AS merchant_id",
        "nullif(id % 13, 0) AS brand_id",
        "int(1001 + id % 30) AS time_stamp",
        "int(id % 3) AS action_type",
    )
    return clean_log(log)


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    return create_events_between(spark, 0, 2000)


def get_shuffle_keys(df: DataFrame, capsys) -> list[str]:
    """Execute the DataFrame and return the keys of each hash exchange in its final plan."""
    df.collect()
    df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    keys = re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", final_plan)
    return [re.sub(r"#\w+|other_", "", key) for key in keys]


def test_exported_vectors_are_shuffled_once_for_label_join(spark, capsys, tmp_path):
    df = spark.range(30).selectExpr(
        "id % 20 AS user_id",
        "1L AS merchant_id",
        "int(id DIV 20) AS label",
        "id % 20 AS visits",
    )
    export_matrices(df, df, str(tmp_path))
    vectors, _ = read_training_vectors(spark, str(tmp_path))
    # One shuffle for the vectors and two for the labels.
    assert len(get_shuffle_keys(vectors, capsys)) == 3
    assert_same_rows(
        vectors, df.selectExpr(*PAIR_KEY, "label", "array(double(visits)) AS inputs")
    )


def test_user_and_pair_aggregates_are_not_reshuffled(events, capsys):
    pairs = events.filter("user_id < 25").select(*PAIR_KEY)
    names = ["user_merchant_nunique", "um_cat_nunique"]
    joined = join_features(pairs, events, names, hot_users=HotUsers(None))
    # The log is shuffled once. Both joins deduplicate the pair keys and co-partition them with it.
    assert sorted(get_shuffle_keys(joined, capsys)) == 3 * ["user_id"] + 2 * [
        "user_id, merchant_id"
    ]
    assert_same_rows(
        joined, pairs.selectExpr("*", f"4L AS {names[0]}", f"1L AS {names[1]}")
    )


def test_pair_activity_shuffles_only_by_user(events, capsys):
    assert get_shuffle_keys(features.pair_activity(events), capsys) == [
        "user_id",
        "user_id",
    ]


def test_merchant_distinct_user_counts_shuffle_by_user(events, capsys):
    measures = features.select_features(
        features.MERCHANT_FEATURES, "m_user_nunique", "m_buy_user_nunique"
    )
    pairs = (
        events.groupBy(*PAIR_KEY).agg({"action_type": "max"}).toDF(*PAIR_KEY, "action")
    )
    counts = pairs.selectExpr(*MERCHANT, "1L AS visitor", "bigint(action = 2) AS buyer")
    merchants = compute_measures(events, MERCHANT, measures)
    assert "user_id" in get_shuffle_keys(merchants, capsys)
    expected = (
        counts.groupBy(*MERCHANT).sum("visitor", "buyer").toDF(*merchants.columns)
    )
    assert_same_rows(merchants, expected)


def test_neighbor_search_task_count_scales_with_query_points(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_VISITORS_PER_TASK", 10)
    num_tasks = max(spark.sparkContext.defaultParallelism, 8) + 4
    points = spark.range(10 * num_tasks).selectExpr("id", "string(id DIV 2) AS cell")
    cogrouped = neighbors._cogroup_by_cell(
        points, points, ["id"], lambda queries, _: queries, points.schema
    )
    assert cogrouped.rdd.getNumPartitions() == num_tasks
    assert_same_rows(cogrouped, points)
