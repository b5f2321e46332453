"""Per-user trailing window features, updated as the stream's latest event day advances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from comeback.operators.features import (
    WINDOW_DAYS,
    compute_day_span,
    filter_recent_events,
    user_recent_activity,
)
from comeback.operators.frames import select_columns
from comeback.operators.joins import semi_join
from comeback.schemas import USER_KEY
from comeback.sources.stored_table import StoredTable
from comeback.streaming.inbox import once_per_batch

_WINDOW_EVENT_COLUMNS = (
    *USER_KEY,
    "item_id",
    "cat_id",
    "action_type",
    "time_stamp",
    "abs_day",
)


class RecentActivity:
    """Maintain the window features and their last 30 days of source events under ``path``.

    Advancing the latest day also changes the windows of inactive users, which keyed streaming state
    would miss. State is therefore an event table partitioned by day, to which each batch appends.
    A batch that advances the latest day recomputes all users; any other recomputes only its own.
    Expired partitions are never read again and are removed at the next compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.features = StoredTable(spark, f"{path}/features", USER_KEY)
        self.events = StoredTable(spark, f"{path}/window-events", part="abs_day")

    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Return the writer for a stream of cleaned events."""
        return once_per_batch(
            select_columns(events, _WINDOW_EVENT_COLUMNS), self.features, self._take_in
        )

    def read(self) -> DataFrame:
        """Read the features, with one row per user who has an event in the longest window."""
        return self.features.read()

    def window_events(self) -> DataFrame:
        """Read the events in the longest window."""
        return self.events.read(
            parts=_get_window_days(max(self.events.parts(), default=0))
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_end_day = max(self.events.parts(before=batch_id), default=-1)
        end_day = max(previous_end_day, compute_day_span(batch_df).last)
        self.events.upsert(
            filter_recent_events(batch_df, end_day),
            batch_id,
            keep=_get_window_days(end_day),
        )
        if end_day > previous_end_day:
            self.features.replace(
                user_recent_activity(self.window_events(), end_day), batch_id
            )
        else:
            affected_user_events = semi_join(
                self.window_events(), self.events.written_in(batch_id), USER_KEY
            )
            self.features.upsert(
                user_recent_activity(affected_user_events, end_day), batch_id
            )


def _get_window_days(end_day: int) -> range:
    return range(end_day - max(WINDOW_DAYS) + 1, end_day + 1)
