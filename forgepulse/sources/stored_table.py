"""Plain Parquet tables updated in place by a single writer at a time.

Dates are `yyyy-MM-dd` strings, matching the partition folder names.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.operators.joins import null_safe_join
from forgepulse.periods import collect_distinct_dates
from forgepulse.sources.filesystem import Location, ManagedFolder
from forgepulse.sources.scratch import ScratchTable

DELETED = "deleted"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if it doesn't exist."""
    if not Location(spark, path).exists():
        return _empty_dataframe(spark, schema)
    struct = StructType.fromDDL(schema)
    return spark.read.schema(struct).parquet(path).select(*struct.names)


def read_partitions(
    spark: SparkSession, path: str, schema: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given `column=value` partitions of a Parquet table without listing the others."""
    if not folders:
        return _empty_dataframe(spark, schema)
    struct = StructType.fromDDL(schema)
    reader = spark.read.schema(struct).option("basePath", path)
    return reader.parquet(*(f"{path}/{folder}" for folder in folders)).select(
        *struct.names
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with the upserts and deletes in `changes_df` applied on `keys`."""
    unchanged_df = null_safe_join(
        target_df, changes_df.select(*keys), keys, "left_anti"
    )
    return unchanged_df.unionByName(_drop_tombstones(changes_df))


class StoredTable:
    """A Parquet table partitioned by `date`, or unpartitioned if `by_date` is false.

    An update rewrites only the affected partitions. Because it reads the files it overwrites, the
    new rows are first staged in `PATH_journal`. If the job stops while committing them, the next
    update completes that commit first.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_date: bool = True
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by_date = by_date
        self._journal = f"{path}_journal"
        self._pending = Location(spark, f"{self._journal}/pending.json")

    def exists(self) -> bool:
        """Return whether the table path exists, even if its first write is incomplete."""
        return Location(self.spark, self.path).exists()

    def dates(self) -> list[str]:
        """Return the partition dates in ascending order."""
        names = Location(self.spark, self.path).children()
        return sorted(
            name.removeprefix("date=") for name in names if name.startswith("date=")
        )

    def read(self) -> DataFrame:
        """Read the table. Filtering on `date` prunes partitions."""
        return read_or_empty(self.spark, self.path, self.schema)

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for `dates` without listing the files of other partitions."""
        partitions = [f"date={day}" for day in sorted(set(dates) & set(self.dates()))]
        return read_partitions(self.spark, self.path, self.schema, partitions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not read from this table."""
        self._write(df, "static")

    def overwrite_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, which must not read from this table."""
        self._write(df, "dynamic")

    def replace_dates(self, df: DataFrame, dates: Collection[str]) -> None:
        """Call `overwrite_dates`, then truncate partitions in `dates` that have no rows in `df`."""
        self.overwrite_dates(df)
        for empty_date in set(dates) - set(collect_distinct_dates(df)) if dates else ():
            empty_df = df.drop("date").limit(0)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/date={empty_date}")

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Materialize and `apply` the changes, or create the table from them if it is missing."""
        self.recover()
        if not self.exists():
            self.overwrite(_drop_tombstones(changes_df))
            return
        with ScratchTable(changes_df, "changes") as materialized_df:
            self.apply(materialized_df, keys)

    def apply(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Merge a materialized `changes_df` into the table, using null-safe equality on `keys`.

        A change whose optional `deleted` column is true deletes the matching row. The operation
        is idempotent.
        """
        self.recover()
        dates = collect_distinct_dates(changes_df) if self.by_date else []
        target_df = self.read_dates(dates) if self.by_date else self.read()
        staging = ManagedFolder(self.spark, self._journal, "rows")
        apply_changes(target_df, changes_df, keys).write.mode("append").parquet(
            staging.path
        )
        maybe_empty_dates = dates if DELETED in changes_df.columns else []
        self._pending.write_text(
            json.dumps({"rows": staging.path, "may_empty": maybe_empty_dates})
        )
        self.recover()
        staging.remove()

    def recover(self) -> None:
        """Commit the staged rows of the pending journal entry, if there is one."""
        entry = self._pending.read_text()
        if not entry.endswith("}"):
            return
        pending = json.loads(entry)
        staged_df = self.spark.read.schema(self.schema).parquet(pending["rows"])
        self.replace_dates(staged_df, pending["may_empty"])
        self._pending.write_text("")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write
        if self.by_date:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            writer = df.hint("rebalance", "date").write.partitionBy("date")
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(null_struct.alias("row")).select("row.*")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED)).drop(DELETED) if DELETED in df.columns else df
