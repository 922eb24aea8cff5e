"""Top-N and ranking operators. Ties are always broken, so rankings are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucketing parameters for `with_global_rank`.
LOW_COUNTS = 64
TIE_BUCKETS = 256
BUCKETS_PER_DOUBLING = 64


def top_n(
    df: DataFrame, order_col: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows by descending `order_col`, then ascending `tiebreakers`.

    `rank_no` is added as the first column. Each task emits at most `n` rows.
    """
    top_df = df.orderBy(F.desc(order_col), *tiebreakers).limit(n)
    return with_row_number(top_df, [-F.col(order_col), *tiebreakers], "rank_no")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per group, as `group_cols`, `rank_no`, then the other columns.

    Spark also applies the limit before the shuffle, so even a very large group shuffles at most
    `n` rows per task.
    """
    rank_no = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank_no.alias("rank_no"), *other_cols).where(
        F.col("rank_no") <= n
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number column, in ascending `order_by` order.

    Use only for tables of bounded size, such as a top-N list or a calendar.
    """
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_by, F.struct("*").alias("row")))
    )
    indexed_df = df.select(F.posexplode(sorted_rows["row"]))
    return indexed_df.select((F.col("pos") + 1).alias(output_col), "col.*")


def with_global_rank(df: DataFrame, count_col: str, id_col: str) -> DataFrame:
    """Add a 0-based rank, `place`, by descending `count_col`, without a global sort.

    Rows are numbered within buckets, and a histogram of bucket sizes gives each bucket its offset.
    Each low count, which many rows share, is hashed into `TIE_BUCKETS` by id; the rare high counts
    use logarithmic buckets. This bounds the size of the histogram and orders ties arbitrarily but
    deterministically.
    """
    is_low = F.col(count_col) < LOW_COUNTS
    tie_bucket = F.col(count_col) * TIE_BUCKETS + F.pmod(
        F.xxhash64(id_col), F.lit(TIE_BUCKETS)
    )
    log_bucket = LOW_COUNTS * TIE_BUCKETS + F.floor(
        F.log2(count_col) * BUCKETS_PER_DOUBLING
    )
    bucketed_df = df.withColumn(
        "bucket", F.when(is_low, tie_bucket).otherwise(log_bucket)
    )

    sizes = bucketed_df.groupBy("bucket").agg(F.count("*").alias("size")).toPandas()
    sizes = sizes.sort_values("bucket", ascending=False)
    offsets = pa.table(
        {"bucket": sizes["bucket"], "offset": sizes["size"].cumsum() - sizes["size"]}
    )
    offsets_df = F.broadcast(
        df.sparkSession.createDataFrame(offsets, "bucket bigint, offset bigint")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc(count_col), id_col)
    )
    global_rank = F.col("offset") + local_rank - 1
    return bucketed_df.join(offsets_df, "bucket").select(
        *df.columns, global_rank.alias("place")
    )
