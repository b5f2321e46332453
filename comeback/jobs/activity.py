"""Jobs that aggregate the event log by user, user-merchant pair or merchant."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.season import MONTH_ENDS
from comeback.operators import estimates, features
from comeback.operators.cleaning import clean_log
from comeback.operators.measures import compute_measures
from comeback.schemas import MERCHANT, PAIR_KEY, USER_KEY
from comeback.sources.stored_table import StoredTable
from comeback.sources.tables import read_table
from comeback.sources.workspace import resolve_output_folder


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_log(read_table(spark, data_dir, "user_log"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item action counts, exact distinct counts and first and last active day per user."""
    return compute_measures(
        _load_events(spark, data_dir), USER_KEY, features.USER_ACTIVITY
    )


def user_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click, cart, purchase and favourite counts, shares and funnel ratios per user."""
    measures = (
        features.USER_ACTION_COUNTS | features.USER_ACTION_RATIOS | features.USER_FUNNEL
    )
    return compute_measures(_load_events(spark, data_dir), USER_KEY, measures)


def user_category_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each user's event categories; null for fewer than two categories."""
    return compute_measures(
        _load_events(spark, data_dir), USER_KEY, features.USER_ENTROPY
    )


def user_buy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of days between purchases per buyer."""
    return compute_measures(
        features.filter_purchases(_load_events(spark, data_dir)),
        USER_KEY,
        features.USER_BUY_INTERVALS,
    )


def user_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of days between consecutive events per user; same-day gaps are 0."""
    return compute_measures(_load_events(spark, data_dir), USER_KEY, features.USER_GAPS)


def user_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in the log's last 7, 15 and 30 days per recently active user."""
    events_df = _load_events(spark, data_dir)
    return features.user_recent_activity(
        events_df, features.compute_day_span(events_df).last
    )


def user_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 46 features for every user. A rerun replaces the table atomically."""
    output_dir = resolve_output_folder(spark, output_dir, "user-store")
    events_df = _load_events(spark, data_dir)
    store = StoredTable(spark, f"{output_dir}/user_features", USER_KEY)
    store.replace(
        features.user_features(events_df, features.compute_day_span(events_df).last)
    )
    return store.read()


def recent_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill user window features as of each past month end, for backtesting."""
    return features.user_activity_as_of(_load_events(spark, data_dir), MONTH_ENDS)


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action and distinct counts, day span and share of the user's active days per pair."""
    return features.pair_activity(_load_events(spark, data_dir))


def pair_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click, cart, purchase and favourite counts and shares per user-merchant pair."""
    measures = features.PAIR_ACTION_COUNTS | features.PAIR_ACTION_RATIOS
    return compute_measures(_load_events(spark, data_dir), PAIR_KEY, measures)


def pair_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of days between consecutive events per user-merchant pair."""
    return compute_measures(_load_events(spark, data_dir), PAIR_KEY, features.PAIR_GAPS)


def pair_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions and purchases in the log's last 7, 15 and 30 days per recently active pair."""
    events_df = _load_events(spark, data_dir)
    return features.pair_recent_activity(
        events_df, features.compute_day_span(events_df).last
    )


def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, assortment, exact visitor and buyer counts and conversion per merchant."""
    return compute_measures(
        _load_events(spark, data_dir), MERCHANT, features.MERCHANT_FEATURES
    )


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, buyers and items per merchant using sketches (about 1% error)."""
    return estimates.merchant_reach(_load_events(spark, data_dir))
