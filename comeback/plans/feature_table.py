"""Build the feature table, with one row per candidate pair, from the four raw inputs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.config import Switches
from comeback.functions.sql import double, text
from comeback.operators import cleaning, features, imputation, observation
from comeback.operators.cleaning import CANDIDATE_COLUMNS, UNKNOWN_PROFILE
from comeback.operators.copies import enrich_distinct_rows
from comeback.operators.features import FeatureBlock, DaySpan
from comeback.operators.frames import aggregate_per_feature, select_columns, union_all
from comeback.operators.joins import join_lookup
from comeback.operators.measures import (
    USER_DIMENSIONS,
    Dimension,
    select_required_columns,
    compute_measures,
)
from comeback.operators.skew import (
    HotUsers,
    sample_user_counts,
    shared_skew_splits,
    split_by_skew,
)
from comeback.schemas import MERCHANT, PAIR_KEY, USER_KEY
from comeback.sources.tables import RawInputs
from comeback.sources.workspace import materialize

ALL_FEATURES = (
    *features.USER_SEASON_FEATURES,
    *features.PAIR_ACTIVITY,
    features.ACTIVE_DAY_RATIO,
    *features.PAIR_ACTION_COUNTS,
    *features.PAIR_ACTION_RATIOS,
    *features.PAIR_GAPS,
    *features.USER_WINDOW_COLUMNS,
    *features.PAIR_WINDOW_COLUMNS,
    *features.MERCHANT_FEATURES,
)

# A gap of 0 means "very active", so impute missing gaps with the median. Other features get 0.
MEDIAN_FILLED_FEATURES = (*features.USER_GAPS, *features.PAIR_GAPS)


@dataclass(frozen=True)
class OptionalFeatureBlock:
    """A group of features controlled by a single switch."""

    switch: str
    columns: tuple[str, ...]


OPTIONAL_BLOCKS = {
    "time_windows": OptionalFeatureBlock(
        "add_time_window_features",
        features.USER_WINDOW_COLUMNS + features.PAIR_WINDOW_COLUMNS,
    ),
    "conversion_rates": OptionalFeatureBlock(
        "add_complex_conversion_rates", tuple(features.USER_FUNNEL)
    ),
    "buy_intervals": OptionalFeatureBlock(
        "add_buy_interval_features", tuple(features.USER_BUY_INTERVALS)
    ),
    "entropy": OptionalFeatureBlock(
        "add_entropy_features", tuple(features.USER_ENTROPY)
    ),
}


def enabled_feature_names(switches: Switches) -> list[str]:
    """Return the names of the enabled features, in column order."""
    disabled_blocks = [
        block
        for block in OPTIONAL_BLOCKS.values()
        if not getattr(switches, block.switch)
    ]
    return [
        name
        for name in ALL_FEATURES
        if not any(name in block.columns for block in disabled_blocks)
    ]


def _filter_block(block: FeatureBlock, names: Collection[str]) -> FeatureBlock:
    return {name: measure for name, measure in block.items() if name in names}


def _join_colocated(partitioned_df: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join a DataFrame partitioned by user to ``pairs`` without reshuffling it."""
    right_df = pairs.withColumnsRenamed({name: f"other_{name}" for name in PAIR_KEY})
    # Compare with XOR: an equality would make merchant_id a join key and force another shuffle.
    join_condition = expr(
        "user_id = other_user_id AND (merchant_id ^ other_merchant_id) = 0"
    )
    return partitioned_df.join(right_df, join_condition, how).drop(
        *(f"other_{name}" for name in PAIR_KEY)
    )


def join_features(
    pairs: DataFrame,
    events: DataFrame,
    names: Sequence[str],
    window_end: int | None = None,
    profiles: DataFrame | None = None,
    hot_users: HotUsers | None = None,
) -> DataFrame:
    """Join the named features to ``pairs``, leaving nulls where there is no data to aggregate.

    Only the required measures are computed, and each level (user, merchant, pair) is joined once.
    Window features require ``window_end``. Cleaned ``profiles`` add age range and gender. Duplicate
    pairs are joined only once. All levels share one shuffle of the log by user. The pairs are
    co-partitioned with it while they are still narrow, so a regular user's features are computed
    and joined in the same task.
    """
    required = set(names)
    if features.ACTIVE_DAY_RATIO in required:
        required.update(features.ACTIVE_DAY_RATIO_TERMS)
    user_block, pair_block = (
        features.USER_SEASON_FEATURES,
        features.PAIR_SEASON_FEATURES,
    )
    if window_end is not None:
        user_block = user_block | features.user_window_features(
            window_end, null_if_empty=True
        )
        pair_block = pair_block | features.pair_window_features(
            window_end, null_if_empty=True
        )
    user_block, pair_block = _filter_block(user_block, required), _filter_block(
        pair_block, required
    )
    merchant_block = _filter_block(features.MERCHANT_FEATURES, required)
    shuffle_dimensions = features.required_dimensions(user_block | pair_block)
    shuffle_dimensions |= features.required_dimensions(merchant_block) & USER_DIMENSIONS
    if shuffle_dimensions and hot_users is None:
        hot_users = HotUsers.from_probe(sample_user_counts(events))
    # Filter up front to keep the scans identical; the joins would infer different filters per level.
    events = events.filter("user_id IS NOT NULL AND merchant_id IS NOT NULL")
    projected_df = select_required_columns(
        events, PAIR_KEY, shuffle_dimensions | {Dimension.OCCASION}
    )
    event_splits = (
        shared_skew_splits(projected_df, hot_users) if shuffle_dimensions else []
    )

    def join_shuffled_features(df: DataFrame, splits: Sequence[DataFrame]) -> DataFrame:
        if pair_block:
            # Distinct pairs have no hot key, so their features need no rebalancing shuffle.
            pair_features_df = compute_measures(events, PAIR_KEY, pair_block, splits)
            df = df.join(pair_features_df, list(PAIR_KEY), "left")
        if user_block:
            df = join_lookup(
                df, compute_measures(events, USER_KEY, user_block, splits), USER_KEY
            )
        return df

    def join_colocated_features(df: DataFrame, regular_events: DataFrame) -> DataFrame:
        if pair_block:
            pair_events = _join_colocated(
                regular_events, select_columns(pairs, PAIR_KEY).distinct(), "left_semi"
            )
            df = _join_colocated(
                df,
                compute_measures(events, PAIR_KEY, pair_block, [pair_events]),
                "left",
            )
        if user_block:
            df = df.join(
                compute_measures(events, USER_KEY, user_block, [regular_events]),
                list(USER_KEY),
                "left",
            )
        return df

    def join_all_levels(df: DataFrame) -> DataFrame:
        if profiles is not None:
            df = join_lookup(
                df, select_columns(profiles, [*USER_KEY, *UNKNOWN_PROFILE]), USER_KEY
            )
        if merchant_block:
            df = join_lookup(
                df,
                compute_measures(events, MERCHANT, merchant_block, event_splits),
                MERCHANT,
            )
        if not event_splits:
            return join_shuffled_features(df, event_splits)
        regular_df, *hot_dfs = split_by_skew(df, hot_users)
        joined_hot_dfs = (
            join_shuffled_features(hot_df, event_splits[1:]) for hot_df in hot_dfs
        )
        return union_all(
            [join_colocated_features(regular_df, event_splits[0]), *joined_hot_dfs]
        )

    joined_df = enrich_distinct_rows(pairs, join_all_levels)
    if features.ACTIVE_DAY_RATIO in required:
        joined_df = features.with_active_day_ratio(joined_df)
    return select_columns(
        joined_df,
        [*pairs.columns, *(() if profiles is None else UNKNOWN_PROFILE), *names],
    )


def candidate_pairs(inputs: RawInputs) -> DataFrame:
    """Return the origin, ids and label of all train and test pairs."""
    return select_columns(
        cleaning.union_train_test_pairs(inputs.train_pairs, inputs.test_pairs),
        CANDIDATE_COLUMNS,
    )


def build_flagged_counts(inputs: RawInputs, names: Sequence[str] = ()) -> DataFrame:
    """Return all candidate pairs with zero-filled season features and the short-observation flag.

    Skips the profile join and median imputation, for jobs that need only a few such columns.
    """
    names = list(dict.fromkeys([*names, "user_first_abs_day"]))
    events = cleaning.clean_log(inputs.user_log)
    imputed_df = imputation.fill_zero(
        join_features(candidate_pairs(inputs), events, names), names
    )
    return observation.flag_short_observation(
        imputed_df, features.compute_day_span(events).first
    )


@dataclass(frozen=True)
class CandidateFeatures:
    """Materialized features of all candidate pairs before imputation, with fitted statistics.

    Building this is the only step that reads the log. Runs with different switches can share it.
    """

    rows: DataFrame
    names: tuple[str, ...]
    span: DaySpan
    medians: dict[str, float]

    @classmethod
    def build(
        cls, inputs: RawInputs, names: Sequence[str] = ALL_FEATURES
    ) -> "CandidateFeatures":
        """Compute the named features, plus ``user_first_abs_day`` for the short-observation flag."""
        names = tuple(dict.fromkeys([*names, "user_first_abs_day"]))
        events = cleaning.clean_log(inputs.user_log)
        span, hot_users = features.profile_log(events)
        profiles = cleaning.clean_profiles(inputs.user_info)
        joined_df = join_features(
            candidate_pairs(inputs), events, names, span.last, profiles, hot_users
        )
        return cls.of(joined_df.fillna(UNKNOWN_PROFILE), names, span)

    @classmethod
    def of(
        cls, joined_df: DataFrame, names: tuple[str, ...], span: DaySpan
    ) -> "CandidateFeatures":
        """Materialize pairs already joined to their profiles and features, and fit the medians."""
        df = materialize(joined_df, "candidate-features")
        medians = imputation.fit_median_fills(
            df, [name for name in names if name in MEDIAN_FILLED_FEATURES]
        )
        return cls(df, names, span, medians)

    def table(self, switches: Switches = Switches()) -> DataFrame:
        """Return the imputed features, flagging or dropping short-observation users as configured."""
        names = [name for name in enabled_feature_names(switches) if name in self.names]
        df = select_columns(self.rows, [*CANDIDATE_COLUMNS, *UNKNOWN_PROFILE, *names])
        df = imputation.fill_zero(imputation.fill_missing(df, self.medians), names)
        if switches.process_observation_period:
            df = observation.flag_short_observation(df, self.span.first)
            if switches.filter_short_observation_users:
                df = observation.drop_short_observation(df)
        return df

    def fill_report(self) -> DataFrame:
        """Report each feature's missing count, imputation rule, fill value and value range."""
        statistics = {
            "row_count": "count(*)",
            "missing": "count(*) - count(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
        }
        map_entries = ", ".join(
            f"{text(name)}, {double(median)}" for name, median in self.medians.items()
        )
        median_expr = f"CAST(map({map_entries}) AS MAP<STRING, DOUBLE>)[feature]"
        return aggregate_per_feature(self.rows, self.names, statistics).selectExpr(
            "feature",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(missing, 0) AS missing",
            f"IF({median_expr} IS NULL, 'zero', 'median') AS fill_rule",
            f"coalesce({median_expr}, 0D) AS fill_value",
            "min_value",
            "max_value",
        )


def build_feature_table(
    inputs: RawInputs, switches: Switches = Switches()
) -> DataFrame:
    """Build one imputed row per train and test pair with ids, label, profile and enabled features."""
    return CandidateFeatures.build(inputs, enabled_feature_names(switches)).table(
        switches
    )
