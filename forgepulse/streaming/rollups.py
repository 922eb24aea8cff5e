"""Streaming jobs that incrementally maintain exact rollups and the metrics derived from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forgepulse.dashboard.panels import DEFAULT_TOP_N
from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.event_kinds import EventKind
from forgepulse.functions.file_names import parse_date_prefix
from forgepulse.jobs.current import IncrementalRollups, read_current_rollup
from forgepulse.operators.cleaning import CLEAN_SCHEMA, clean_events
from forgepulse.operators.ranking import top_n
from forgepulse.plans.incremental import IncrementalRollup, compute_increments
from forgepulse.plans.rollups import REPO_DAILY, Metric, Rollup
from forgepulse.sources.batch_log import BatchLog, just
from forgepulse.sources.revised_table import MergeOnReadTable
from forgepulse.sources.scratch import ScratchTable
from forgepulse.sources.stored_table import read_or_empty
from forgepulse.streaming.job import StreamJob, append_to, for_each_batch

_REPO_COLUMNS = REPO_DAILY.entity
_STAR_TOTALS_SCHEMA = "repo_id bigint, repo_name string, num_stars bigint"
_DAILY_STARS = REPO_DAILY.only("num_stars")
_ON_TIME = EventKind("NOT late")
_ON_TIME_DAILY = replace(
    REPO_DAILY,
    metrics=(
        Metric("on_time_events", _ON_TIME),
        Metric("late_events", EventKind("late")),
        *(
            replace(metric, kind=metric.kind & _ON_TIME)
            for metric in REPO_DAILY.metrics
        ),
    ),
)


class LiveRollup(StreamJob):
    """Maintain a daily rollup by upserting the rows changed by each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, rollup: Rollup) -> None:
        super().__init__(spark, folder)
        self._stored = IncrementalRollup(spark, folder, rollup)

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        rollup = self._stored.rollup
        return {
            rollup.name: for_each_batch(
                rollup.shares(clean_events(raw_df)), self._upsert
            )
        }

    def result(self) -> DataFrame:
        return self._stored.read()

    def _upsert(self, contributions: DataFrame, batch_id: int) -> None:
        self._stored.remember(contributions, batch_id)
        self._stored.revise(just(batch_id))


class LiveDashboard(StreamJob):
    """Maintain both rollups under an output root, skipping files already applied by other jobs."""

    def __init__(self, spark: SparkSession, folder: str, output_root: str) -> None:
        super().__init__(spark, folder)
        self.output_root = output_root

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"rollups": for_each_batch(raw_df, self._deliver)}

    def result(self) -> DataFrame:
        return read_current_rollup(self.spark, self.output_root, REPO_DAILY)

    def _deliver(self, raw_df: DataFrame, _: int) -> None:
        with ScratchTable(raw_df, "arrived-events") as batch_df:
            IncrementalRollups(raw_df.sparkSession, self.output_root).revise(batch_df)


class LiveStarRanking(StreamJob):
    """Maintain the all-time ranking of repositories by the sum of their daily stars.

    Each batch adds its new stars, deduplicated per day, to the totals of the affected repositories.
    Totals never decrease, so only those repositories and the previous top N can be in the new top N.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N
    ) -> None:
        super().__init__(spark, folder)
        self.n = n
        self.table = self.single_folder_table(
            "ranking", f"rank_no int, {_STAR_TOTALS_SCHEMA}"
        )
        self._totals = MergeOnReadTable(
            self.single_folder_table("totals", _STAR_TOTALS_SCHEMA), _REPO_COLUMNS
        )
        self._partials = BatchLog(
            spark, f"{folder}/partials", _DAILY_STARS.partials_schema
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        contributions = _DAILY_STARS.shares(
            clean_events(raw_df).filter(_DAILY_STARS.is_identified())
        )
        return {"ranking": for_each_batch(contributions, self._rank)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _rank(self, contributions: DataFrame, batch_id: int) -> None:
        self._partials.write(_DAILY_STARS.merge(contributions), batch_id)
        self._totals.fold(before=batch_id)
        stars = compute_increments(_DAILY_STARS, self._partials, just(batch_id)).select(
            *_REPO_COLUMNS, "num_stars"
        )
        if batch_id:
            batch_partials = self._partials.read([batch_id])
            stars = stars.union(
                self._totals.look_up(
                    F.lit(True), batch_partials, _REPO_COLUMNS, before=batch_id
                )
            )
        previous_ranking, ranking_state = self.carried_over(
            "leaders", self.table.schema, batch_id
        )
        with ScratchTable(
            stars.groupBy(*_REPO_COLUMNS).agg(*sum_columns(["num_stars"])),
            "star-totals",
        ) as totals:
            self._totals.revise(totals, batch_id)
            top_updated = top_n(totals, "num_stars", _REPO_COLUMNS, self.n)
            candidates = (
                top_updated.union(previous_ranking)
                .groupBy(*_REPO_COLUMNS)
                .max("num_stars")
            )
            ranking_state.overwrite(
                top_n(
                    candidates.toDF(*totals.columns), "num_stars", _REPO_COLUMNS, self.n
                )
            )
        self.table.overwrite(ranking_state.read())


class FinalizeDailyTotals(StreamJob):
    """Publish daily totals that are final after the grace period, and store late events separately.

    An event is late if its file name starts with a date more than `grace_days` after the event
    date. Unlike a watermark, this rule is deterministic when the archive is replayed.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 1) -> None:
        super().__init__(spark, folder)
        self.grace_days = grace_days
        count_fields = (f"{name} bigint" for name in _ON_TIME_DAILY.metric_names)
        self.table = self.single_folder_table(
            "day_totals", ", ".join(["date date", *count_fields])
        )
        self._partials = BatchLog(
            spark, f"{folder}/partials", _ON_TIME_DAILY.partials_schema
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        events = clean_events(raw_df, "file_name")
        is_late = (
            F.zeroifnull(F.datediff(parse_date_prefix(F.col("file_name")), "date"))
            > self.grace_days
        )
        contributions = _ON_TIME_DAILY.shares(
            events.withColumn("late", is_late), grouped_by=["date"]
        )
        return {
            "day_totals": for_each_batch(contributions, self._total),
            "late_events": append_to(
                events.filter(is_late), f"{self.folder}/late_events"
            ),
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def late_events(self) -> DataFrame:
        """Return the late events stored for backfill."""
        schema = f"file_name string, {CLEAN_SCHEMA}"
        return read_or_empty(self.spark, f"{self.folder}/late_events", schema)

    def _total(self, contributions: DataFrame, batch_id: int) -> None:
        self._partials.write(_ON_TIME_DAILY.merge(contributions), batch_id)
        previous_totals, totals_state = self.carried_over(
            "running_totals", self.table.schema, batch_id
        )
        deltas = compute_increments(
            _ON_TIME_DAILY, self._partials, just(batch_id)
        ).select(*previous_totals.columns)
        totals_state.overwrite(
            deltas.union(previous_totals)
            .groupBy("date")
            .agg(*sum_columns(_ON_TIME_DAILY.metric_names))
        )
        self.table.overwrite(totals_state.read())
