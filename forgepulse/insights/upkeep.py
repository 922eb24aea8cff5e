"""Repository maintenance metrics: backlog, time to close and bus factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.functions.dates import instant
from forgepulse.functions.event_kinds import PR_OPENED, has_bot_login
from forgepulse.functions.json_lines import parse_json_object
from forgepulse.operators.links import user_repo_events

# The feed's event type for each kind of work item, and the actions that open or close an item.
ITEM_TYPES = {"IssuesEvent": "issue", "PullRequestEvent": "pull_request"}
OPENING_ACTIONS = ["opened", "reopened"]
CLOSING_ACTION = "closed"

# Subset of the feed's JSON schema covering the item key, action and timestamp.
_ITEM_EVENT_SCHEMA = (
    "type string, repo struct<id: bigint>, created_at string, "
    "payload struct<action: string, number: bigint, issue: struct<number: bigint>>"
)


def compute_backlog(events: DataFrame) -> DataFrame:
    """Count items `opened` (or reopened) and `closed` per repository, `item_kind` and date.

    `backlog_change` is their cumulative difference. It can be negative because the feed has no
    record of items opened before its first day.
    """
    is_opening = F.col("action").isin(OPENING_ACTIONS)
    is_closing = F.col("action") == CLOSING_ACTION
    running_window = Window.partitionBy("repo_id", "item_kind").orderBy("date")
    return (
        events.filter(
            F.col("repo_id").isNotNull() & F.col("event_type").isin(*ITEM_TYPES)
        )
        .filter(is_opening | is_closing)
        .groupBy("repo_id", F.col("event_type").alias("item_kind"), "date")
        .agg(
            F.count_if(is_opening).alias("opened"),
            F.count_if(is_closing).alias("closed"),
        )
        .withColumn(
            "backlog_change",
            F.sum(F.col("opened") - F.col("closed")).over(running_window),
        )
        .replace(ITEM_TYPES, subset=["item_kind"])
    )


def compute_closing_times(lines: DataFrame) -> DataFrame:
    """Return when each issue and pull request in `lines` was first opened and next closed.

    Reopen events are ignored, and the close columns are null for items with no subsequent close.
    Events are first aggregated to one row per item and second, so duplicates cannot cause skew.
    """
    parsed = parse_json_object(F.col("line"), StructType.fromDDL(_ITEM_EVENT_SCHEMA))
    action = F.col("payload.action")
    item_keys = {
        "repo_id": F.col("repo.id"),
        "item_kind": F.col("type"),
        "item_no": F.expr(
            "IF(type = 'IssuesEvent', payload.issue.number, payload.number)"
        ),
    }
    opened_at = F.min(F.when(F.col("opens"), F.col("at"))).over(
        Window.partitionBy(*item_keys)
    )
    is_valid_close = F.col("closes") & (F.col("at") >= F.col("opened_at"))
    return (
        lines.select(F.inline(F.array(parsed)))
        .filter(F.col("type").isin(*ITEM_TYPES) & action.isin("opened", CLOSING_ACTION))
        .withColumns(item_keys | {"at": instant(F.col("created_at"))})
        .dropna(subset=[*item_keys, "at"])
        .groupBy(*item_keys, "at")
        .agg(
            F.some(action == "opened").alias("opens"),
            F.some(action != "opened").alias("closes"),
        )
        .withColumn("opened_at", opened_at)
        .filter("opened_at IS NOT NULL")
        .groupBy(*item_keys, "opened_at")
        .agg(F.min(F.when(is_valid_close, F.col("at"))).alias("closed_at"))
        .withColumn(
            "seconds_to_close",
            F.unix_seconds("closed_at") - F.unix_seconds("opened_at"),
        )
        .replace(ITEM_TYPES, subset=["item_kind"])
    )


def compute_bus_factor(events: DataFrame) -> DataFrame:
    """Compute the fewest contributors who opened over half of each repository's pull requests.

    Bots are excluded. Contributors with the same pull request count are grouped into one row, so
    a repository with N pull requests has at most sqrt(2N) rows to sort.
    """
    repo_window = Window.partitionBy("repo_id")
    prs_per_user, user_count, total_prs = map(
        F.col, ("each", "people", "pull_requests")
    )
    preceding_prs = (
        F.sum(prs_per_user * user_count).over(repo_window.orderBy(prs_per_user.desc()))
        - prs_per_user * user_count
    )
    prs_to_majority = F.greatest(F.floor(total_prs / 2) + 1 - preceding_prs, F.lit(0))
    return (
        user_repo_events(events)
        .filter(PR_OPENED.matches() & ~has_bot_login())
        .groupBy("repo_id", "user_id")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_id", prs_per_user)
        .agg(F.count("*").alias("people"))
        .withColumn("pull_requests", F.sum(prs_per_user * user_count).over(repo_window))
        .withColumn(
            "needed", F.least(F.ceil(prs_to_majority / prs_per_user), user_count)
        )
        .groupBy("repo_id", total_prs)
        .agg(
            F.sum(user_count).alias("contributors"), F.sum("needed").alias("bus_factor")
        )
    )
