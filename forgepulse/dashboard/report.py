"""Build the full dashboard report from the current rollups."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dashboard import display, panels
from forgepulse.dashboard.display import REPO_LABELS, SUMMARY_LABELS, USER_LABELS
from forgepulse.jobs.current import read_current_rollup
from forgepulse.operators.ranking import with_row_number
from forgepulse.plans.rollups import ROLLUPS
from forgepulse.session import run_concurrently
from forgepulse.sources.formats import Roots
from forgepulse.sources.scratch import materialize

TOP_N_CHOICES = range(5, 51, 5)


class DashboardReport:
    """Report with a summary, five top-N rankings and the daily trend for a date range.

    If either date is omitted, both rollups are filtered to the repository rollup's full date
    range. Raises `RollupUnavailable` if the rollup job has not run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_root: Roots,
        start: date | None = None,
        end: date | None = None,
        top_n: int = panels.DEFAULT_TOP_N,
    ) -> None:
        if top_n not in TOP_N_CHOICES:
            raise ValueError(f"top_n must be 5 to 50 in steps of 5, not {top_n}")
        repos, users = (
            read_current_rollup(spark, output_root, rollup) for rollup in ROLLUPS
        )
        bounds = (
            (start, end) if start and end else panels.get_date_bound_literals(repos)
        )
        in_range = F.col("date").between(*bounds)
        self.repos = repos.where(in_range)
        self.users = users.where(in_range)
        self.top_n = top_n

    def cells(self) -> DataFrame:
        """Return one row per value: `panel`, `metric`, `row_no`, `label`, `amount`, `shown`."""
        panel_dfs = self._summary(), self._top_repos(), self._top_users(), self._trend()
        formatted_amount = F.when(
            F.col("panel") == "summary", F.format_number("amount", 0)
        )
        return reduce(DataFrame.unionByName, panel_dfs).withColumn(
            "shown", formatted_amount
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame per panel, keyed by title, from two scans of the repository rollup."""
        rankings = panels.get_top_repos_per_metric(self.repos, self.top_n)
        aggregates = (panels.compute_daily_totals(self.repos), rankings)
        spark = self.repos.sparkSession
        daily_totals, top_repos = run_concurrently(
            spark, lambda df: materialize(df, "panel"), aggregates
        )
        tables = {"Summary": display.summary(panels.compute_totals(daily_totals))}
        for metric, label in REPO_LABELS.items():
            ranking = top_repos.where(F.col("metric") == metric).withColumnRenamed(
                "amount", metric
            )
            tables[f"Top repositories: {label}"] = display.format_repo_ranking(
                ranking, metric
            )
        tables["Top users"] = display.format_user_ranking(
            panels.top_users(self.users, self.top_n)
        )
        tables["Daily trend"] = display.format_trend(daily_totals)
        return tables

    def render(self) -> str:
        """Collect the tables to the driver and render them as text.

        Each table's row count is bounded by `top_n` or the number of days in the range.
        """
        tables = self.tables()
        pandas_dfs = run_concurrently(
            self.repos.sparkSession, lambda df: df.toPandas(), tables.values()
        )
        return "\n\n".join(
            f"{title}\n{'(no rows)' if table.empty else table.to_string(index=False)}"
            for title, table in zip(tables, pandas_dfs)
        )

    def _summary(self) -> DataFrame:
        unpivoted = panels.compute_totals(self.repos).unpivot(
            [], list(SUMMARY_LABELS), "metric", "amount"
        )
        return _build_panel("summary", unpivoted, SUMMARY_LABELS, F.lit(1), F.lit(None))

    def _top_repos(self) -> DataFrame:
        ranked = panels.get_top_repos_per_metric(self.repos, self.top_n)
        return _build_panel(
            "top_repos", ranked, REPO_LABELS, F.col("rank_no"), F.col("repo_name")
        )

    def _top_users(self) -> DataFrame:
        ranked = panels.top_users(self.users, self.top_n)
        unpivoted = ranked.unpivot(
            ["rank_no", "user_login"], list(USER_LABELS), "metric", "amount"
        )
        return _build_panel(
            "top_users", unpivoted, USER_LABELS, F.col("rank_no"), F.col("user_login")
        )

    def _trend(self) -> DataFrame:
        daily_totals = with_row_number(
            panels.compute_daily_totals(self.repos), ["date"], "place"
        )
        unpivoted = daily_totals.unpivot(
            ["place", "date"], list(REPO_LABELS), "metric", "amount"
        )
        return _build_panel(
            "trend", unpivoted, REPO_LABELS, F.col("place"), F.col("date")
        )


def _build_panel(
    name: str,
    df: DataFrame,
    metric_labels: dict[str, str],
    row_no: Column,
    row_label: Column,
) -> DataFrame:
    return df.replace(metric_labels, subset=["metric"]).select(
        F.lit(name).alias("panel"),
        "metric",
        row_no.alias("row_no"),
        row_label.cast("string").alias("label"),
        "amount",
    )
