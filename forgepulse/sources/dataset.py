"""Dataset directory I/O, with one `NAME.parquet` file or folder per `TABLE_SCHEMAS` entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.functions.dates import written_date
from forgepulse.operators.cleaning import clean_events, clean_timestamped_events
from forgepulse.periods import Period
from forgepulse.sources.raw_folder import RawFolder
from forgepulse.sources.schemas import TABLE_SCHEMAS

# Maximum micro-batch size, which limits how much is reprocessed after a stream is interrupted.
BATCH_BYTES = 1 << 40

# Parsed date column by which `write_dataset` clusters events. Other tables may omit it.
STORED_DATE = "stored_date"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_tables(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Read one or more tables with the same schema as a single stream."""
    pattern = "{" + ",".join(table_names) + "}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_names[0]]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(f"{data_dir}/{pattern}")


def read_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the events that have a type and a valid date."""
    return clean_events(read_table(spark, data_dir, "raw_events"))


def read_events_in(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Read a period's clean events, using predicate pushdown on `STORED_DATE` if present."""
    schema = StructType([*TABLE_SCHEMAS["raw_events"]]).add(STORED_DATE, "date")
    raw_events = spark.read.schema(schema).parquet(f"{data_dir}/raw_events.parquet")
    candidates = raw_events.filter(
        period.holds(STORED_DATE) | F.col(STORED_DATE).isNull()
    )
    return clean_events(candidates).filter(period.holds())


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the events that have a type and a full timestamp."""
    return clean_timestamped_events(read_table(spark, data_dir, "raw_events"))


def write_dataset(folder: RawFolder, data_dir: str, with_lines: bool = False) -> None:
    """Write a raw folder's events, file listing and optionally raw lines as new tables.

    Events are clustered by date, and skewed dates are split across several tasks.
    """
    events_with_date = folder.events().withColumn(
        STORED_DATE, written_date(F.col("created_at"))
    )
    events = events_with_date.hint("rebalance", STORED_DATE).sortWithinPartitions(
        STORED_DATE
    )
    tables = {"raw_events": events, "landed_files": folder.listing()}
    if with_lines:
        line_id = F.monotonically_increasing_id()
        tables["archive_lines"] = folder.lines().withColumn("line_id", line_id)
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
