"""Predicates that classify events by type and action. All string comparisons are exact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EventKind:
    """A category of flattened events, defined by the SQL predicate in `condition`."""

    condition: str

    def matches(self) -> Column:
        """Return true for events of this kind, and false or null otherwise."""
        return F.expr(self.condition)

    def __and__(self, other: EventKind) -> EventKind:
        return EventKind(f"({self.condition}) AND ({other.condition})")

    def __or__(self, other: EventKind) -> EventKind:
        return EventKind(f"({self.condition}) OR ({other.condition})")


# The four event kinds counted by the rollups, mapped to the feed's types and actions.
STAR = EventKind("event_type = 'WatchEvent'")
FORK = EventKind("event_type = 'ForkEvent'")
ISSUE_OPENED = EventKind("event_type = 'IssuesEvent' AND action = 'opened'")
PR_OPENED = EventKind("event_type = 'PullRequestEvent' AND action = 'opened'")

NO_EVENT = EventKind("false")

BOT_SUFFIX = "[bot]"


def has_bot_login() -> Column:
    """Return whether the login ends with the bot suffix; false for a null login."""
    return F.coalesce(F.col("user_login").endswith(BOT_SUFFIX), F.lit(False))
