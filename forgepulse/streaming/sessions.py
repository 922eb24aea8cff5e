"""Sessionization: group each user's events into sessions with no gap longer than 30 minutes.

Spark's session windows need a watermark, which would drop late events, and hold all of a user's
events in one task. Instead, events are pre-aggregated into visits: one row per user, repository
and half-hour slot. A session gap cannot fit inside a slot, so sessions are found by comparing
whole slots. This limits skew, as even the busiest bot has at most 48 slots a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.dates import time_bucket, utc_date
from forgepulse.operators.cleaning import clean_timestamped_events
from forgepulse.operators.joins import filter_by_keys
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.periods import on_dates
from forgepulse.sources.batch_log import BatchLog
from forgepulse.sources.revised_table import MergeOnReadTable
from forgepulse.sources.scratch import ScratchTable
from forgepulse.sources.stored_table import DELETED, StoredTable
from forgepulse.streaming.job import StreamJob, for_each_batch

GAP_SECONDS = 30 * 60

# If a date's visits are needed for at most this many users, the scan is filtered by their ids.
FEW_USERS = 100

_VISIT_SCHEMA = (
    "user_id bigint, slot bigint, repo_id bigint, first_seen timestamp_ltz, "
    "last_seen timestamp_ltz, event_count bigint, date date"
)
_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ltz, session_end timestamp_ltz, "
    "event_count bigint, repo_count bigint, date date"
)


class UserSessions(StreamJob):
    """Maintain every user's sessions, including open ones, partitioned by UTC end date.

    Each batch extends the stored sessions within the session gap of its events. Earlier visits are
    read only to check whether a repository is new to a session. When a late event merges two
    sessions, only the repositories of the smaller one are looked up in the larger.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        sessions = StoredTable(spark, f"{folder}/sessions", _SESSION_SCHEMA)
        self.table = MergeOnReadTable(sessions, ["date", "user_id", "session_start"])
        self._visits = BatchLog(spark, f"{folder}/visits", _VISIT_SCHEMA)

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        events = clean_timestamped_events(raw_df).select(
            "user_id", "repo_id", "event_time"
        )
        return {
            "sessions": for_each_batch(
                events.filter(F.col("user_id").isNotNull()), self._apply
            )
        }

    def result(self) -> DataFrame:
        return self.table.read().drop("date")

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        self._visits.write(_visits(events), batch_id, "user_id")
        new_visits = self._visits.read([batch_id])
        if batch_id == 0:
            self.table.revise(
                _build_sessions(new_visits, _aggregate_slots(new_visits)), batch_id
            )
            return
        self.table.fold(before=batch_id)
        (earliest_seconds,) = new_visits.agg(
            F.min(F.unix_seconds("first_seen"))
        ).first()
        if earliest_seconds is None:
            return
        date_filter = F.col("date") >= utc_date(
            F.timestamp_seconds(F.lit(earliest_seconds - GAP_SECONDS))
        )
        stored_sessions = self.table.look_up(
            date_filter, new_visits, ["user_id"], before=batch_id
        )
        with ScratchTable(
            _assign_session_fragments(stored_sessions, _aggregate_slots(new_visits)),
            "session-pieces",
        ) as fragments:
            upserts = self._extended(fragments, new_visits, batch_id).withColumn(
                DELETED, F.lit(False)
            )
            tombstones = fragments.filter("slot IS NULL").withColumn(
                DELETED, F.lit(True)
            )
            versions = upserts.unionByName(tombstones.select(*upserts.columns))
            changes = top_n_per_group(versions, self.table.keys, [DELETED], 1).drop(
                "rank_no"
            )
            self.table.revise(changes, batch_id)

    def _extended(
        self, fragments: DataFrame, new_visits: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge `fragments` into sessions."""
        session_keys = ["user_id", "opened"]
        assigned_visits = new_visits.join(
            fragments.select(*session_keys, "slot"), ["user_id", "slot"]
        )
        smaller_sessions = fragments.filter("slot IS NULL AND NOT largest")
        merged_visits = self._visited(
            smaller_sessions, smaller_sessions, ["user_id"], batch_id
        )
        candidate_repos = (
            assigned_visits.select(*merged_visits.columns)
            .union(merged_visits)
            .filter("repo_id IS NOT NULL")
        )
        known_repos = self._visited(
            fragments.filter("largest"),
            candidate_repos,
            ["user_id", "repo_id"],
            batch_id,
        )
        repo_increments = candidate_repos.subtract(known_repos).select(
            *session_keys, F.lit(1).alias("repo_count")
        )

        base_counts = fragments.withColumn(
            "repo_count", F.when(F.col("largest"), F.col("repo_count"))
        )
        return (
            base_counts.unionByName(repo_increments, allowMissingColumns=True)
            .groupBy("user_id", F.col("opened").alias("session_start"))
            .agg(
                F.max("session_end").alias("session_end"),
                *sum_columns(["event_count", "repo_count"]),
            )
            .withColumn("date", utc_date(F.col("session_end")))
        )

    def _visited(
        self,
        stored_sessions: DataFrame,
        keys_df: DataFrame,
        join_keys: list[str],
        before: int,
    ) -> DataFrame:
        """Return `user_id`, `opened` and `repo_id` for visits in `stored_sessions` matching `keys_df`."""
        spanned_dates = F.explode(F.sequence(utc_date(F.col("session_start")), "date"))
        session_days = stored_sessions.withColumn("date", spanned_dates)
        capped_users = top_n_per_group(
            session_days.select("date", "user_id"), ["date"], ["user_id"], FEW_USERS + 1
        )
        user_lists = capped_users.groupBy(F.col("date").cast("string")).agg(
            F.collect_list("user_id")
        )
        users_by_date = dict(user_lists.collect())
        full_scan_dates = [
            day for day, ids in users_by_date.items() if len(ids) > FEW_USERS
        ]
        user_ids = {
            user
            for ids in users_by_date.values()
            if len(ids) <= FEW_USERS
            for user in ids
        }
        visits = self._visits.look_back(on_dates(users_by_date), before)
        visits = filter_by_keys(
            visits.filter(on_dates(full_scan_dates) | F.col("user_id").isin(user_ids)),
            keys_df,
            join_keys,
        )
        in_session = F.col("first_seen").between(
            F.col("session_start"), F.col("session_end")
        )
        session_visits = visits.join(session_days, ["user_id", "date"]).filter(
            in_session
        )
        return session_visits.select("user_id", "opened", "repo_id")


def _visits(events: DataFrame) -> DataFrame:
    slot = time_bucket(F.col("event_time"), GAP_SECONDS)
    return events.groupBy("user_id", slot.alias("slot"), "repo_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("event_count"),
        utc_date(F.min("event_time")).alias("date"),
    )


def _aggregate_slots(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id", "slot").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns(["event_count"]),
    )


def _build_sessions(visits: DataFrame, slots: DataFrame) -> DataFrame:
    """Group `slots` into sessions and aggregate the visits in each session."""
    session_start = _session_start("first_seen", "last_seen")
    session_slots = slots.select(
        "user_id", "slot", session_start.alias("session_start")
    )
    return (
        visits.join(session_slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            *sum_columns(["event_count"]),
            F.count_distinct("repo_id").alias("repo_count"),
        )
        .withColumn("date", utc_date(F.col("session_end")))
    )


def _assign_session_fragments(
    stored_sessions: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return the new `slots` and the stored sessions they merge with, which have a null `slot`.

    `opened` is the start of the session that a fragment now belongs to, and `largest` flags that
    session's stored fragment with the most repositories.
    """
    intervals = slots.withColumnsRenamed(
        {"first_seen": "session_start", "last_seen": "session_end"}
    )
    session_window = Window.partitionBy("user_id", "opened")
    repo_count_window = session_window.orderBy(
        F.desc_nulls_last("repo_count"), "session_start"
    )
    return (
        stored_sessions.unionByName(intervals, allowMissingColumns=True)
        .withColumn("opened", _session_start("session_start", "session_end"))
        .withColumn(
            "largest", (F.row_number().over(repo_count_window) == 1) & F.isnull("slot")
        )
        .withColumn("new_slots", F.count("slot").over(session_window))
        .filter("new_slots > 0")
    )


def _session_start(start_col: str, end_col: str) -> Column:
    """Return the session start for each of a user's time intervals, which may overlap."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_seconds(start_col) - F.unix_seconds(previous_max_end)
    return F.max(F.when(gap <= GAP_SECONDS, None).otherwise(F.col(start_col))).over(
        user_window
    )
