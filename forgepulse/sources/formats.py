"""Output formats for published tables, written under a shared root or one root per format."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import DELTA_SETTINGS

# Either a shared root (`ROOT/FORMAT/TABLE`) or a mapping of format name to root (`ROOT/TABLE`).
Roots = str | Mapping[str, str]


class OutputFormat:
    """A Spark data source with the options needed for a lossless round trip."""

    # Whether readers keep seeing the previous snapshot while a table is overwritten.
    transactional = False

    def __init__(self, name: str) -> None:
        self.name = name

    def folder(self, root: Roots) -> str:
        """Return the output folder for this format."""
        return root[self.name] if isinstance(root, Mapping) else f"{root}/{self.name}"

    def path(self, root: Roots, table: str) -> str:
        """Return the output path of `table` in this format."""
        return f"{self.folder(root)}/{table}"

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether the session can write this format."""
        return True

    def write(self, df: DataFrame, root: Roots, table: str) -> None:
        """Overwrite the table, including any partial output from an interrupted run."""
        writer = (
            df.write.format(self.name)
            .mode("overwrite")
            .options(**self._write_options())
        )
        writer.save(self.path(root, table))

    def read(
        self, spark: SparkSession, root: Roots, table: str, schema: str
    ) -> DataFrame:
        """Read the table with the given `schema`."""
        reader = (
            spark.read.format(self.name).schema(schema).options(**self._read_options())
        )
        return reader.load(self.path(root, table))

    def _write_options(self) -> dict:
        return {}

    def _read_options(self) -> dict:
        return {}


class _Csv(OutputFormat):
    """UTF-8 CSV with a header and doubled quotes. Nulls are empty; empty strings are `""`."""

    _DIALECT = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
    }

    def _write_options(self) -> dict:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return {**self._DIALECT, **whitespace_options}

    def _read_options(self) -> dict:
        # An empty field is always null. The default `nullValue` would also read `""` as null.
        return {**self._DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}


class _Delta(OutputFormat):
    """Delta Lake output. Requires a session started with the Delta connector."""

    transactional = True

    def is_available(self, spark: SparkSession) -> bool:
        conf_key = "spark.sql.extensions"
        if DELTA_SETTINGS[conf_key] not in (spark.conf.get(conf_key, None) or ""):
            return False
        data_source = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
        try:
            data_source.lookupDataSource(
                self.name, spark._jsparkSession.sessionState().conf()
            )
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def read(
        self, spark: SparkSession, root: Roots, table: str, schema: str
    ) -> DataFrame:
        return spark.read.format(self.name).load(self.path(root, table))


CSV = _Csv("csv")
PARQUET = OutputFormat("parquet")
DELTA = _Delta("delta")
# The other formats are copied from the first, so Parquet comes first as the fastest to read.
ALL_FORMATS = (PARQUET, CSV, DELTA)
