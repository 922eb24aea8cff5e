"""Two-level tree aggregation of sketches, so that no single task has to merge them all."""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import get_parallelism


def merge_group_id(spark: SparkSession) -> Column:
    """Return the first-level merge group id, which is the same for all rows in a partition."""
    return F.spark_partition_id() % (math.isqrt(get_parallelism(spark)) + 1)
