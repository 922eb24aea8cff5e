"""User activity and retention metrics. Users are identified by non-null id, regardless of login."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bit_mask, sum_columns
from forgepulse.functions.event_kinds import ISSUE_OPENED, PR_OPENED, has_bot_login
from forgepulse.periods import Period

DAYS_PER_WEEK = 7
GRAINS = {
    "action": ("date", "event_type", "action"),
    "type": ("date", "event_type"),
    "day": ("date",),
    "all": (),
}


def compute_rolling_active_users(events: DataFrame, month: str) -> DataFrame:
    """Return exact daily, trailing-week and new active user counts for each day of the month.

    Each user's activity over the month and the preceding six days is encoded as one bitmask, so
    a single shuffle of one row per user covers every day and window.
    """
    period = Period.month(month)
    extended_period = Period(
        period.start - timedelta(days=DAYS_PER_WEEK - 1), period.end
    )
    day_bit = bit_mask(F.datediff("date", F.lit(extended_period.start)))
    user_activity = (
        events.filter(F.col("user_id").isNotNull() & (F.col("date") <= period.end))
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first"),
            F.bit_or(F.when(extended_period.holds(), day_bit)).alias("bits"),
        )
        .filter(F.col("bits").isNotNull())
    )
    day = F.explode(period.dates()).alias("date")
    # After the shift, the lowest seven bits represent the week ending on `date`.
    week_bits = F.call_function(
        "shiftright", F.col("bits"), F.datediff("date", F.lit(period.start))
    )
    counts = (
        user_activity.select("*", day)
        .groupBy("date")
        .agg(
            F.count_if(F.bit_get(week_bits, F.lit(DAYS_PER_WEEK - 1)) == 1).alias(
                "daily_users"
            ),
            F.count_if(week_bits.bitwiseAND(2**DAYS_PER_WEEK - 1) != 0).alias(
                "weekly_users"
            ),
            F.count_if(F.col("first") == F.col("date")).alias("new_users"),
        )
    )
    date_spine = events.sparkSession.range(1, numPartitions=1).select(day)
    return date_spine.join(counts, "date", "left").fillna(0)


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for users grouped by first active week. Weeks start on Monday."""
    weeks_since = (F.datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", F.trunc("date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_activity_streaks(events: DataFrame) -> DataFrame:
    """Return each user's `active_days` and longest streak's length and start (earliest if tied)."""
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("date")
    )
    longest_streak = F.min(F.struct(-F.col("streak_days"), "streak_start"))
    return (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", "date")
        .distinct()
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(F.min("date").alias("streak_start"), F.count("*").alias("streak_days"))
        .groupBy("user_id")
        .agg(
            F.sum("streak_days").alias("active_days"),
            F.max("streak_days").alias("streak_days"),
            longest_streak["streak_start"].alias("streak_start"),
        )
    )


def compute_bot_share(events: DataFrame) -> DataFrame:
    """Count daily events, users, issues and pull requests by 'bot', 'person' or 'unknown' login."""
    account_kind = F.when(F.col("user_login").isNull(), "unknown").when(
        has_bot_login(), "bot"
    )
    daily_total = F.sum("event_count").over(Window.partitionBy("date"))
    return (
        events.groupBy("date", account_kind.otherwise("person").alias("account_kind"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(ISSUE_OPENED.matches()).alias("num_issues_created"),
            F.count_if(PR_OPENED.matches()).alias("num_prs_created"),
        )
        .withColumn("event_share", F.col("event_count") / daily_total)
    )


def compute_event_breakdown(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users per day, type and action, with subtotals per `grain`.

    Each user's few aggregated rows are sorted, and the first row of each group is flagged. The
    flags are additive, so only the small table of totals is expanded for the coarser grains, and
    no task holds a set of distinct users per grain.
    """
    dimensions = GRAINS["action"]
    user_window = Window.partitionBy("user_id").orderBy(*dimensions)

    def flag_first_in_group(grain: str) -> Column:
        is_first = F.lag("event_count").over(user_window).isNull()
        for name in GRAINS[grain]:
            is_first |= ~F.lag(name).over(user_window).eqNullSafe(F.col(name))
        return (is_first & F.col("user_id").isNotNull()).cast("int")

    def build_grain_struct(grain: str) -> Column:
        keys = (
            F.when(F.lit(name in GRAINS[grain]), F.col(name)).alias(name)
            for name in dimensions
        )
        user_count = F.col(f"new_in_{grain}").alias("user_count")
        return F.struct(F.lit(grain).alias("grain"), *keys, user_count)

    first_row_flags = {
        f"new_in_{grain}": flag_first_in_group(grain) for grain in GRAINS
    }
    return (
        events.groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("event_count"))
        .withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(*sum_columns(["event_count", *first_row_flags]))
        .select(F.inline(F.array(*map(build_grain_struct, GRAINS))), "event_count")
        .groupBy("grain", *dimensions)
        .agg(*sum_columns(["event_count", "user_count"]))
    )
