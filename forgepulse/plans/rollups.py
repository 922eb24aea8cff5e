"""Daily rollups per repository and per user.

A rollup is a two-stage aggregation. The first stage groups by the rollup key and the counterpart
(the user who starred a repository, or the repository that a user starred), which deduplicates for
distinct counts and reduces skew by spreading a hot repository across its users. The second stage
sums the partial aggregates. Unlike several `count(distinct ...)` in one aggregate, this never
expands the input rows.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import sum_columns
from forgepulse.functions.event_kinds import (
    FORK,
    ISSUE_OPENED,
    NO_EVENT,
    PR_OPENED,
    STAR,
    EventKind,
)
from forgepulse.sources.scratch import ScratchTable

COUNTERPART = "counterpart_id"


@dataclass(frozen=True)
class Metric:
    """A count of events of one kind or, if `distinct`, of their distinct non-null counterparts."""

    name: str
    kind: EventKind
    distinct: bool = False

    def merged(self, condition: Column | None = None) -> Column:
        """Aggregate rows with the same key and counterpart, optionally filtered by `condition`."""
        value = (
            self.name
            if condition is None
            else F.when(condition, F.col(self.name)).otherwise(0)
        )
        return (F.max if self.distinct else F.sum)(value).alias(self.name)


@dataclass(frozen=True)
class Rollup:
    """Metrics aggregated by date, entity id and entity name.

    Null ids and names form their own groups, a rename within a day produces two rows, and an
    entity with only uncounted event kinds on a date gets a row of zeros.
    """

    name: str
    id_column: str
    name_column: str
    counterpart_column: str
    metrics: tuple[Metric, ...]

    @property
    def entity(self) -> tuple[str, str]:
        """The id and name columns."""
        return self.id_column, self.name_column

    @property
    def keys(self) -> tuple[str, str, str]:
        """The grouping keys, which uniquely identify a row."""
        return "date", *self.entity

    @property
    def metric_names(self) -> tuple[str, ...]:
        """The metric column names, in order."""
        return tuple(metric.name for metric in self.metrics)

    @property
    def schema(self) -> str:
        """The rollup's schema as a DDL string."""
        key_fields = f"date date, {self.id_column} bigint, {self.name_column} string"
        return ", ".join(
            [key_fields, *(f"{name} bigint" for name in self.metric_names)]
        )

    @property
    def partials_schema(self) -> str:
        """The schema of the partial aggregates as a DDL string."""
        return f"{self.schema}, {COUNTERPART} bigint"

    def activity(self) -> Column:
        """Return the sum of a row's metrics."""
        return F.expr(" + ".join(self.metric_names))

    def is_identified(self) -> Column:
        """Return a predicate matching rows whose id and name are both non-null."""
        return F.isnotnull(self.id_column) & F.isnotnull(self.name_column)

    def counts_event(self) -> Column:
        """Return a predicate matching the event kinds counted by any metric.

        Other events only produce rows of zeros.
        """
        return reduce(operator.or_, (metric.kind for metric in self.metrics)).matches()

    def only(self, *metric_names: str) -> Rollup:
        """Return a rollup with the same rows but only the given metrics, to reduce shuffle size."""
        metrics_by_name = dict(zip(self.metric_names, self.metrics))
        return replace(
            self, metrics=tuple(metrics_by_name[name] for name in metric_names)
        )

    def compute(self, events: DataFrame) -> DataFrame:
        """Compute the rollup from clean events."""
        return self.finish(self.partials(events))

    def partials(
        self, events: DataFrame, grouped_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return partial aggregates that sum to the rollup, with its columns plus `COUNTERPART`.

        A query that only sums the rollup can sum these instead and save a shuffle. If it passes
        its grouping keys as `grouped_by`, the other keys are set to null wherever no distinct
        count needs them, so most events are combined map-side before the shuffle.
        """
        indicators = self.shares(events, grouped_by)
        return (
            self.merge(indicators)
            if any(metric.distinct for metric in self.metrics)
            else indicators
        )

    def shares(
        self, events: DataFrame, grouped_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a 0/1 indicator per metric for each event, before deduplication.

        `COUNTERPART` is null unless the event contributes to a distinct count.
        """
        counterpart = self._counterpart()
        group_keys = self.keys if grouped_by is None else grouped_by
        keys = [
            (
                key
                if key in group_keys
                else F.when(counterpart.isNotNull(), F.col(key)).alias(key)
            )
            for key in self.keys
        ]
        return events.select(
            *keys, counterpart.alias(COUNTERPART), *map(self._share, self.metrics)
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partials from different events, counting a counterpart once per distinct metric."""
        return partials.groupBy(*self.keys, COUNTERPART).agg(
            *(m.merged() for m in self.metrics)
        )

    def finish(self, partials: DataFrame) -> DataFrame:
        """Sum merged partial aggregates into the final rollup."""
        return partials.groupBy(*self.keys).agg(*sum_columns(self.metric_names))

    def _counterpart(self) -> Column:
        kinds = (metric.kind for metric in self.metrics if metric.distinct)
        distinct_count_kind = reduce(operator.or_, kinds, NO_EVENT)
        return F.when(distinct_count_kind.matches(), F.col(self.counterpart_column))

    def _share(self, metric: Metric) -> Column:
        counted_kind = metric.kind if metric in self.metrics else NO_EVENT
        if metric.distinct:
            counted_kind &= EventKind(f"{self.counterpart_column} IS NOT NULL")
        return F.expr(f"IF({counted_kind.condition}, 1L, 0L) AS {metric.name}")

    def _tagged_share(self, tag: int, metrics: Sequence[Metric]) -> Column:
        return F.struct(
            F.lit(tag).alias("tag"),
            F.col(self.id_column).alias("entity_id"),
            F.col(self.name_column).alias("entity_name"),
            self._counterpart().alias(COUNTERPART),
            *map(self._share, metrics),
        )


ISSUES_CREATED = Metric("num_issues_created", ISSUE_OPENED)
PRS_CREATED = Metric("num_prs_created", PR_OPENED)

REPO_DAILY = Rollup(
    name="repo_aggregates",
    id_column="repo_id",
    name_column="repo_name",
    counterpart_column="user_id",
    metrics=(
        Metric("num_stars", STAR, distinct=True),
        Metric("num_forks", FORK, distinct=True),
        ISSUES_CREATED,
        PRS_CREATED,
    ),
)
USER_DAILY = Rollup(
    name="user_aggregates",
    id_column="user_id",
    name_column="user_login",
    counterpart_column="repo_id",
    metrics=(
        Metric("num_starred_projects", STAR, distinct=True),
        ISSUES_CREATED,
        PRS_CREATED,
    ),
)
ROLLUPS = (REPO_DAILY, USER_DAILY)


def compute_rollups(
    events: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
) -> dict[Rollup, DataFrame]:
    """Build a separate plan per rollup. Best for columnar input, where each scan prunes columns."""
    return {rollup: rollup.compute(events) for rollup in rollups}


@contextmanager
def computed_together(
    events: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
) -> Iterator[dict[Rollup, DataFrame]]:
    """Materialize several rollups for the `with` block in a single pass over expensive input.

    Each event is tagged once per rollup, so all rollups share the same two shuffles. Only the
    final rollups are stored, never the events, and losing an executor does not force later reads
    to recompute them from the input.
    """
    metrics = list(
        dict.fromkeys(metric for rollup in rollups for metric in rollup.metrics)
    )
    keys = ["tag", "date", "entity_id", "entity_name"]
    indicators = F.array(
        *(rollup._tagged_share(tag, metrics) for tag, rollup in enumerate(rollups))
    )
    aggregated = (
        events.select("date", F.inline(indicators))
        .groupBy(*keys, COUNTERPART)
        .agg(*(metric.merged() for metric in metrics))
        .groupBy(*keys)
        .agg(*sum_columns(metric.name for metric in metrics))
    )
    with ScratchTable(aggregated, "rollups") as materialized:
        yield {
            rollup: materialized.filter(F.col("tag") == tag)
            .select(*keys[1:], *rollup.metric_names)
            .toDF(*rollup.keys, *rollup.metric_names)
            for tag, rollup in enumerate(rollups)
        }
