"""Test physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from comeback.jobs import activity, activity_sql, balancing, evaluation, feature_tables
from comeback.operators import features, sampling
from comeback.operators.cleaning import clean_log
from comeback.operators.copies import enrich_distinct_rows
from comeback.operators.frames import aggregate, create_small_table
from comeback.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    build_bloom_filter,
    semi_join,
)
from comeback.operators.measures import compute_measures
from comeback.operators.skew import (
    HotUsers,
    aggregate_with_skew_handling,
    sample_user_counts,
)
from comeback.plans.feature_table import ALL_FEATURES, candidate_pairs, join_features
from comeback.schemas import PAIR_KEY, USER_KEY
from comeback.sources.tables import read_inputs, read_table
from tests.odd_tables import HOT_USER_ID
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        activity.user_activity,
        activity.user_event_gaps,
        activity.user_category_entropy,
        activity.pair_activity,
        activity.pair_event_gaps,
        activity.merchant_features,
        activity.recent_activity_backfill,
        feature_tables.candidate_engagement,
    ],
)
def test_feature_plans_avoid_buffering_events_per_key(spark, small_dir, capsys, job):
    plan = get_query_plan(job(spark, small_dir), capsys)
    forbidden_operators = (
        "Window|(ObjectHash|Sort)Aggregate|SinglePartition|Python|Cartesian|NestedLoop"
    )
    assert not re.search(forbidden_operators, plan)


@pytest.mark.parametrize(
    "job", [evaluation.merchant_auc, evaluation.run_report, balancing.stratified_folds]
)
def test_ranking_avoids_single_partition_and_cross_joins(spark, small_dir, capsys, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_query_plan(job(spark, small_dir), capsys),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys, session_settings
):
    with session_settings({"spark.sql.maxMetadataStringLength": "2000"}):
        buys_plan = get_query_plan(
            activity.user_buy_intervals(spark, small_dir), capsys, "formatted"
        )
        recent_plan = get_query_plan(
            activity.pair_recent_activity(spark, small_dir), capsys, "formatted"
        )
    assert "EqualTo(action_type,2)" in buys_plan
    assert (
        "ReadSchema: struct<user_id:bigint,time_stamp:int,action_type:int>" in buys_plan
    )
    assert "GreaterThanOrEqual(time_stamp,1013)" in recent_plan


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, capsys, session_settings
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS load"
    )
    joined = join_lookup(df, aggregate(df, ["key"], {"members": "count(*)"}), ["key"])
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(large_table_conf):
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in get_query_plan(joined, capsys)


def test_only_high_frequency_keys_are_detected_as_hot(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -5, id DIV 50) AS user_id")
    assert collect_sorted_rows(HotUsers.from_probe(sample_user_counts(df)).ids) == [
        (-5,)
    ]


def test_hot_user_count_is_not_capped(spark):
    sampled_counts = spark.range(30_000).selectExpr("id AS user_id", "50 AS hits")
    assert HotUsers.from_probe(sampled_counts).ids.count() == 30_000


def test_aggregation_task_count_scales_with_event_count(spark, monkeypatch):
    monkeypatch.setattr("comeback.operators.skew.ROWS_PER_TASK", 2_000)
    for num_rows in (100_000, 300_000):
        events = spark.range(num_rows).selectExpr("id DIV 10 AS user_id")
        partitioned = aggregate_with_skew_handling(
            events, lambda df: df.selectExpr("spark_partition_id() AS task")
        )
        partition_sizes = [
            size for _, size in partitioned.groupBy("task").count().collect()
        ]
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 4_000


def create_hot_users(spark, *user_ids: int) -> HotUsers:
    return HotUsers(
        create_small_table(spark, zip(user_ids), "user_id long").hint("broadcast")
    )


def test_feature_joins_scan_log_twice_plus_once_for_hot_users(spark, odd_dir, capsys):
    inputs = read_inputs(spark, odd_dir)
    events, results = clean_log(inputs.user_log), []
    for hot_users, expected_scans in (
        (HotUsers(None), 2),
        (create_hot_users(spark, HOT_USER_ID, 100), 3),
    ):
        joined = join_features(
            candidate_pairs(inputs), events, ALL_FEATURES, 195, None, hot_users
        )
        results.append(joined.toArrow())
        final_plan = get_query_plan(joined, capsys).partition("== Initial Plan ==")[0]
        assert (
            len(re.findall(r"FileScan parquet \[[^]]*time_stamp", final_plan))
            == expected_scans
        )
    assert_same_rows(*results)


def test_skewed_candidate_pair_is_spread_across_partitions(
    spark, odd_dir, session_settings
):
    pairs = (
        spark.range(1_500_000)
        .selectExpr("IF(id % 3 = 0, -1, id)", "1L")
        .toDF(*PAIR_KEY)
    )
    events = clean_log(read_table(spark, odd_dir, "user_log"))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(large_table_conf):
        joined = join_features(pairs, events, ["um_log_count"])
        hot_pair_df = joined.selectExpr("*", "spark_partition_id() AS task").filter(
            "user_id = -1"
        )
        partition_sizes = [
            size for _, size in hot_pair_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 500_000 and len(partition_sizes) >= 3


def test_enriched_rows_with_few_duplicates_are_not_reshuffled(spark, capsys):
    def enrich(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "2 * id AS twice")

    input_df = spark.range(0, 50, 1, 2).selectExpr("nullif(id % 20, 0) AS id")
    enriched = enrich_distinct_rows(input_df, enrich)
    assert get_query_plan(enriched, capsys).count("Exchange") == 1
    assert collect_sorted_rows(enriched) == collect_sorted_rows(enrich(input_df))


def test_fold_assignment_does_not_use_vectors_as_shuffle_key(spark, capsys):
    vectors = spark.range(50).selectExpr(
        "id % 20 AS id", "1 AS label", "array(id % 20) AS inputs"
    )
    folds = sampling.stratified_folds(vectors)
    assert not re.search(r"partitioning\([^)]*inputs", get_query_plan(folds, capsys))
    assert collect_sorted_rows(folds.drop("row_no", "fold")) == collect_sorted_rows(
        vectors
    )


def test_fold_assignment_shuffles_vectors_once(spark, capsys, session_settings):
    vectors = spark.range(50).selectExpr(
        "id % 20 AS id", "1 AS label", "array(id % 20) AS inputs"
    )
    with session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # One exchange for the vectors and one for the row numbers.
        assert (
            get_query_plan(sampling.stratified_folds(vectors), capsys).count("Exchange")
            == 2
        )


def test_heavily_duplicated_rows_get_same_vectors_and_folds(spark, monkeypatch):
    ids = spark.range(50).selectExpr("IF(id < 30, NULL, id DIV 2) AS id")
    vectors = ids.selectExpr("id", "1 AS label", "array(coalesce(id, -1)) AS inputs")
    baseline = sampling.stratified_folds(vectors).orderBy("row_no").collect()
    monkeypatch.setattr("comeback.operators.sampling._COPIES_PER_VECTOR", 4)
    assert sampling.stratified_folds(vectors).orderBy("row_no").collect() == baseline
    assert len(baseline) == 50 and all(row.inputs == [row.id or -1] for row in baseline)


def test_hot_user_skew_handling_produces_same_features(spark, odd_dir):
    events = clean_log(read_table(spark, odd_dir, "user_log"))
    measures = features.USER_SEASON_FEATURES | features.user_window_features(
        features.compute_day_span(events).last
    )
    hot_users = create_hot_users(spark, HOT_USER_ID, -(2**63), 100, 12345)
    actual = compute_measures(events, USER_KEY, measures, hot_users=hot_users)
    assert_same_rows(actual, run_sql(activity_sql.USER_FEATURES, odd_dir))


@pytest.mark.parametrize("most_keys", [2, 3])
def test_semi_join_broadcasts_keys_only_within_size_limit(
    spark, capsys, session_settings, most_keys
):
    df = spark.range(100).selectExpr("id % 10 AS key")
    with session_settings({BROADCAST_BYTES_SETTING: str(64 * most_keys)}):
        matched = semi_join(df, df.filter("key < 3"), ["key"])
    assert matched.count() == 30
    assert ("Broadcast" in get_query_plan(matched, capsys)) == (most_keys == 3)


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(200_000).selectExpr("CAST(id AS INT) AS part", "id % 7 AS masks")
    keys = spark.range(0, 200_000, 20).selectExpr("id AS part", "id % 7 AS masks")
    filtered = build_bloom_filter(keys)(df)
    assert filtered.filter("part % 20 = 0").count() == 10_000
    assert filtered.filter("part % 20 <> 0").count() < 0.01 * 190_000
    assert (
        "hashpartitioning"
        not in filtered._jdf.queryExecution().executedPlan().toString()
    )
    assert build_bloom_filter(keys.limit(0))(df).count() == 0


def test_bloom_filter_is_skipped_when_keys_exceed_size_limit(spark, session_settings):
    df = spark.range(1000)
    with session_settings({BROADCAST_BYTES_SETTING: "64"}):
        assert build_bloom_filter(df.filter("id < 500"))(df) is df
        assert semi_join(df, df.filter("id < 500"), ["id"]).count() == 500
