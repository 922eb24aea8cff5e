"""Joins that handle null or skewed join keys.

Hot keys are salted to distribute them across tasks. The salt is a deterministic hash of the row,
so a task retried after executor loss sends every row to the same partition as its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bit_mask
from forgepulse.session import get_parallelism
from forgepulse.sources.scratch import ScratchTable

# Session config keys and defaults: the maximum rows per key that a single task should join, and
# the maximum number of narrow rows (a few ids, dates or a file name each) to broadcast.
HOT_KEY_SETTING = "spark.forgepulse.hotKeyRows"
BROADCAST_SETTING = "spark.forgepulse.broadcastRows"
DEFAULTS = {HOT_KEY_SETTING: 100_000, BROADCAST_SETTING: 500_000}

LISTED_HOT_KEYS = 1_000
LOOKUP_SALTS = 256

# Salt count per hot key: inlined in the query plan for few keys, otherwise in a scratch table.
Salts = Mapping[int, int] | ScratchTable

# A function that joins a lookup table to a previously bound DataFrame.
Join = Callable[[DataFrame], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` occur in `keys_df`, using a null-safe broadcast semi join.

    If there are too many distinct keys to broadcast, a bitmap of their hashes is broadcast as a
    prefilter instead, and only the rows that pass it are shuffled.
    """
    distinct_df = keys_df.select(*keys).distinct()
    limit = _get_threshold(rows, BROADCAST_SETTING)
    if distinct_df.count() <= limit:
        return null_safe_join(rows, F.broadcast(distinct_df), keys, "left_semi")
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(max(limit, 1)))
    mask = bit_mask(F.xxhash64(*keys).bitwiseAND(63).cast("int"))
    bitmap = distinct_df.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap")
    )
    in_bitmap = (word_index == F.col("bitmap_word")) & (
        F.col("bitmap").bitwiseAND(mask) != 0
    )
    candidates = rows.join(F.broadcast(bitmap), in_bitmap, "left_semi")
    return null_safe_join(candidates, distinct_df, keys, "left_semi")


def fits_broadcast(lookup: DataFrame, size: int) -> bool:
    """Return whether a narrow table of `size` rows is within the broadcast threshold."""
    return size <= _get_threshold(lookup, BROADCAST_SETTING)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_size: int, how: str = "inner"
) -> DataFrame:
    """Join on a `key` where any value may be hot, such as a date or a file name.

    A small lookup table is broadcast. For a larger one, every key is salted.
    """
    if fits_broadcast(lookup, lookup_size):
        return rows.join(F.broadcast(lookup), key, how)
    rows, lookup = (
        df.withColumn("salts", F.lit(LOOKUP_SALTS)) for df in (rows, lookup)
    )
    return (
        _assign_salt(rows)
        .join(_replicate_per_salt(lookup), [key, "salt"], how)
        .drop("salt")
    )


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return _get_threshold(rows, HOT_KEY_SETTING)


def compute_salt_counts(
    counts: DataFrame, key: str, threshold: int | None = None
) -> Salts:
    """Return the number of salts needed for each non-null key whose `count` exceeds `threshold`.

    `threshold` defaults to the session's hot key threshold.
    """
    limit = get_hot_key_threshold(counts) if threshold is None else threshold
    hot_keys = counts.filter(f"{key} IS NOT NULL AND count > {limit}")
    salts = hot_keys.select(
        key, F.ceil(F.col("count") / max(limit, 1)).cast("int").alias("needed")
    )
    collected = salts.orderBy(key).take(LISTED_HOT_KEYS + 1)
    return (
        dict(collected)
        if len(collected) <= LISTED_HOT_KEYS
        else ScratchTable(salts, "salts")
    )


def find_frequent_keys(rows: DataFrame, key: str, threshold: int) -> Salts:
    """Return salt counts for keys with more than `threshold` rows."""
    return compute_salt_counts(rows.groupBy(key).count(), key, threshold)


def find_hot_keys(rows: DataFrame, key: str, row_count: int) -> Salts:
    """Return salt counts for keys with too many rows for one task, for use in `salted_join`.

    `row_count` is an upper bound on the number of rows, used to skip the scan for small tables.
    """
    threshold = get_hot_key_threshold(rows)
    return find_frequent_keys(rows, key, threshold) if row_count > threshold else {}


@contextmanager
def repeated_join(rows: DataFrame, key: str, hot: Salts, tasks: int) -> Iterator[Join]:
    """Yield a reusable inner salted join function that shuffles `rows` only once.

    The rows stay cached in `tasks` sorted partitions until the context exits, so each join
    shuffles only its lookup table.
    """
    salted_df = _assign_salt(_with_salt_counts(rows, key, hot)).repartition(
        tasks, key, "salt"
    )
    cached_df = salted_df.sortWithinPartitions(key, "salt").persist()

    def join(lookup: DataFrame) -> DataFrame:
        replicated_df = _replicate_per_salt(_with_salt_counts(lookup, key, hot))
        return cached_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")

    try:
        # The planner only knows a cache's partitioning once it has been materialized.
        cached_df.count()
        yield join
    finally:
        cached_df.unpersist()


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Salts, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` on `key`, salting the keys in `hot`.

    Only lookup rows with hot keys are replicated. `how` must be inner or any kind of left join.
    """
    if not hot:
        return rows.join(lookup, key, how)
    rows, lookup = (_with_salt_counts(df, key, hot) for df in (rows, lookup))
    return (
        _assign_salt(rows)
        .join(_replicate_per_salt(lookup), [key, "salt"], how)
        .drop("salt")
    )


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: Salts, min_tasks: int = 1
) -> DataFrame:
    """Run an inner salted join with many matches per row, repartitioning to use every core.

    Spark sizes tasks by their input, so it would otherwise use too few for a high fan-out join.
    """
    rows, lookup = (_with_salt_counts(df, key, hot) for df in (rows, lookup))
    tasks = max(get_parallelism(rows.sparkSession), min_tasks)
    salted_df = _assign_salt(rows).repartition(tasks, key, "salt")
    return salted_df.join(_replicate_per_salt(lookup), [key, "salt"]).drop("salt")


def _with_salt_counts(rows: DataFrame, key: str, hot: Salts) -> DataFrame:
    """Add a `salts` column with the salt count for each row's key."""
    if isinstance(hot, ScratchTable):
        joined_df = lookup_join(
            rows, hot.rows.toDF(key, "needed"), key, hot.size, "left"
        )
        return joined_df.withColumn("salts", F.coalesce("needed", F.lit(1))).drop(
            "needed"
        )
    key_literals = ", ".join(f"{value}L" for value in hot)
    map_entries = ", ".join(
        f"{value}L, {salt_count}" for value, salt_count in hot.items()
    )
    salt_count_sql = f"IF({key} IN ({key_literals}), map({map_entries})[{key}], 1)"
    return rows.withColumn("salts", F.expr(salt_count_sql) if hot else F.lit(1))


def _assign_salt(rows: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64(*rows.columns), "salts").cast("int")
    return rows.withColumn("salt", salt).drop("salts")


def _replicate_per_salt(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("salt", F.expr("explode(sequence(0, salts - 1))")).drop(
        "salts"
    )


def _get_threshold(rows: DataFrame, config_key: str) -> int:
    return int(rows.sparkSession.conf.get(config_key, str(DEFAULTS[config_key])))
