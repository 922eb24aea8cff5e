"""A merge-on-read table that a stream updates by appending only the changed rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.joins import filter_by_keys
from forgepulse.sources.filesystem import Location
from forgepulse.sources.stored_table import (
    DELETED,
    StoredTable,
    read_partitions,
    apply_changes,
)

# Number of revisions to accumulate before compacting them into the base table.
COMPACTION_INTERVAL = 32


class MergeOnReadTable:
    """A `base` table plus numbered revisions in `PATH_revisions`, merged on `keys` at read time.

    Rewriting a revision overwrites it, and only earlier revisions are compacted, so a replayed
    batch sees the same prior state as its first attempt.
    """

    def __init__(self, base: StoredTable, keys: Sequence[str]) -> None:
        self.base = base
        self.keys = keys

    def read(self) -> DataFrame:
        """Read the base table with all pending revisions applied."""
        if not self._pending():
            return self.base.read()
        return apply_changes(
            self.base.read(), self._latest(self._revisions()), self.keys
        )

    def look_up(
        self, predicate: Column, keys_df: DataFrame, by: Sequence[str], before: int
    ) -> DataFrame:
        """Return the rows matching `predicate` and `keys_df`, prior to revision `before`."""
        base_df = self.base.read().withColumns(
            {DELETED: F.lit(False), "revision": F.lit(0)}
        )
        df = base_df.unionByName(self._revisions(before)).filter(predicate)
        return (
            self._latest(filter_by_keys(df, keys_df, by))
            .filter(~F.col(DELETED))
            .drop(DELETED)
        )

    def revise(self, changes_df: DataFrame, revision: int) -> None:
        """Write inserts, updates and tombstones as a revision; revision 0 is a full snapshot."""
        if revision == 0:
            self.base.overwrite(changes_df)
            return
        folder = self._folder()
        changes_df.write.mode("overwrite").parquet(f"{folder}/revision={revision}")
        Location(self.base.spark, f"{folder}/_written/{revision}").write_text("")

    def fold(self, before: float = math.inf, at_least: int | None = None) -> None:
        """Compact pending revisions into `base` if there are enough and all precede `before`.

        Every batch calls this first, which also completes any interrupted compaction.
        """
        self.base.recover()
        pending = self._pending()
        if len(pending) >= (at_least or COMPACTION_INTERVAL) and max(pending) < before:
            self.base.upsert(self._latest(self._revisions()), self.keys)
            Location(
                self.base.spark, f"{self._folds().path}/{max(pending)}"
            ).write_text("")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, "revision")
        ]
        latest_values = (F.max_by(name, "revision").alias(name) for name in value_cols)
        return df.groupBy(*self.keys).agg(*latest_values).fillna({DELETED: False})

    def _revisions(self, before: float = math.inf) -> DataFrame:
        schema = f"{self.base.schema}, {DELETED} boolean, revision int"
        partitions = [
            f"revision={revision}" for revision in self._pending() if revision < before
        ]
        return read_partitions(self.base.spark, self._folder(), schema, partitions)

    def _pending(self) -> list[int]:
        return [
            *map(
                int, Location(self.base.spark, f"{self._folder()}/_written").children()
            )
        ]

    def _folder(self) -> str:
        last_compacted = max(map(int, self._folds().children()), default=0)
        return f"{self.base.path}_revisions/after_{last_compacted}"

    def _folds(self) -> Location:
        return Location(self.base.spark, f"{self.base.path}_revisions/_folded")
