"""Flag and drop users first seen too late in the season to have a full observation window."""

from pyspark.sql import DataFrame

SHORT_OBSERVATION_FLAG = "is_short_observation_train_user"

# Users first seen within this many days of the start of the log count as fully observed.
GRACE_DAYS = 30


def flag_short_observation(
    pairs_df: DataFrame, first_log_day: int, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Flag train rows of users first seen after the grace period with 1.

    All other rows get 0, including test rows and users without events.
    """
    is_short_observation = (
        f"origin = 'train' AND user_first_abs_day > {first_log_day + grace_days}"
    )
    return pairs_df.selectExpr(
        "*", f"IF({is_short_observation}, 1, 0) AS {SHORT_OBSERVATION_FLAG}"
    )


def drop_short_observation(flagged_df: DataFrame) -> DataFrame:
    """Filter out the flagged rows and drop the flag column."""
    return flagged_df.filter(f"{SHORT_OBSERVATION_FLAG} = 0").drop(
        SHORT_OBSERVATION_FLAG
    )
