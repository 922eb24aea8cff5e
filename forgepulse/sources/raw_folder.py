"""Batch and streaming readers for the raw folder of hourly gzipped JSON Lines files."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.functions.file_names import INPUT_SUFFIX, is_input_file
from forgepulse.functions.json_lines import is_blank, parse_json_object
from forgepulse.sources.filesystem import Location, new_run_partition
from forgepulse.sources.gzip_check import find_corrupt_gzip_files
from forgepulse.sources.schemas import EVENT_SCHEMA, RAW_EVENTS_SCHEMA, TABLE_SCHEMAS
from forgepulse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Lower and upper bounds on the compressed file size that triggers a repartition.
MIN_REPARTITION_BYTES = 1 << 20
SPREAD_ALWAYS_BYTES = 2 << 30

# Spark skips files with these prefixes, so they are read from copies named with an alias prefix.
_HIDDEN_PREFIXES = (".", "_")
_ALIAS_PREFIX = "copy-of-"

# Recursive lookup disables partition discovery, which would treat a `key=value` subfolder as the
# data. Files in subfolders are then pruned by path before they are opened.
_OPTIONS = {
    "pathGlobFilter": f"*{INPUT_SUFFIX}",
    "recursiveFileLookup": True,
    "lineSep": "\n",
    "ignoreCorruptFiles": False,
}


class RawFolder:
    """Reads the top-level `.json.gz` files in `path`, optionally limited to the names in `only`.

    Subfolders and other files are ignored. A malformed line never fails a read. A truncated gzip
    file does, unless it is first detected with `broken_files` and excluded.
    """

    def __init__(
        self, spark: SparkSession, path: str, only: Collection[str] | None = None
    ) -> None:
        self.spark = spark
        self._location = Location(spark, path)
        self._only = None if only is None else set(only)

    @cached_property
    def input_files(self) -> dict[str, int]:
        """The size of each input file by name; empty if the folder is missing."""
        return self._list_input()

    def just(self, names: Collection[str]) -> RawFolder:
        """Return a reader for the same folder that opens only the files in `names`."""
        return RawFolder(self.spark, self._location.path, names)

    def broken_files(self) -> DataFrame:
        """Return the `file_name` and `problem` of each input file that fails the gzip check."""
        names = self.listing().filter(
            is_input_file(F.col("file_name")) & self._is_chosen()
        )
        return find_corrupt_gzip_files(names, self._location.uri())

    def has_input(self) -> bool:
        """Return whether any input files exist, logging a warning if none do."""
        if not self.input_files:
            reason = (
                "holds no .json.gz files"
                if self._location.exists()
                else "does not exist"
            )
            log.warning("%s %s; fetch the archive first", self._location.path, reason)
        return bool(self.input_files)

    def listing(self) -> DataFrame:
        """Return an uncached listing of all top-level files: `file_name`, `size_bytes`."""
        sizes = list(self._location.file_sizes().items())
        return self.spark.createDataFrame(sizes, TABLE_SCHEMAS["landed_files"])

    def lines(self) -> DataFrame:
        """Read the input files as one row per line: `file_name`, `line`.

        Gzip is not splittable, but parsing costs several times as much as decompression. Lines
        from files larger than the average input size per core are therefore repartitioned.
        """
        reader, (threshold, num_partitions) = (
            self.spark.read.options(**_OPTIONS),
            self._spread(),
        )
        dfs = []
        for source, prefix in self._batch_sources:
            df = reader.text(source.path)
            is_large = F.col("_metadata.file_size") > threshold
            if num_partitions:
                large_df = self._named(df.filter(is_large), source, prefix)
                dfs.append(large_df.repartition(num_partitions))
            dfs.append(
                self._named(
                    df.filter(~is_large) if num_partitions else df, source, prefix
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def events(self) -> DataFrame:
        """Parse non-blank lines into raw events; malformed ones are null except for `file_name`."""
        return _parse_raw_events(self.lines())

    def event_stream(
        self, alias_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return `events` as a stream that processes each file once, regardless of its age.

        `alias_dir` holds the copies of hidden files and must stay the same across restarts. Call
        `copy_hidden` while the stream runs to pick up newly arrived hidden files.
        """
        reader = self.spark.readStream.options(**_OPTIONS, maxFileAge="36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        aliases = self.copy_hidden(alias_dir)
        visible_df = self._named(reader.text(self._location.path), self._location, "")
        df = visible_df.union(
            self._named(reader.text(aliases.path), aliases, _ALIAS_PREFIX)
        )
        # The checkpoint fixes the number of sources, so repartition either all lines or none.
        _, num_partitions = self._spread()
        return _parse_raw_events(
            df.repartition(num_partitions) if num_partitions else df
        )

    def copy_hidden(self, alias_dir: str) -> Location:
        """Copy hidden input files to visible names in `alias_dir`, skipping existing copies."""
        aliases = Location(self.spark, alias_dir)
        aliases.make_folder()
        for name in filter(_is_hidden, self._list_input()):
            alias = Location(self.spark, f"{alias_dir}/{_ALIAS_PREFIX}{name}")
            if not alias.exists():
                temp_file = Location(self.spark, f"{alias.path}.part")
                Location(self.spark, f"{self._location.path}/{name}").copy_to(temp_file)
                temp_file.move_to(alias)
        return aliases

    @cached_property
    def _batch_sources(self) -> list[tuple[Location, str]]:
        """The folders to scan, each paired with the prefix added to its file names."""
        if not any(map(_is_hidden, self.input_files)):
            return [(self._location, "")]
        aliases = self.copy_hidden(create_scratch_folder(self.spark, "hidden-files"))
        return [(self._location, ""), (aliases, _ALIAS_PREFIX)]

    def _list_input(self) -> dict[str, int]:
        return {
            name: size
            for name, size in self._location.file_sizes().items()
            if name.endswith(INPUT_SUFFIX)
            and (self._only is None or name in self._only)
        }

    def _spread(self) -> tuple[int, int]:
        """Return the large-file threshold and the partition count for such files (0 if none)."""
        sizes = self.input_files.values()
        cores = self.spark.sparkContext.defaultParallelism
        threshold = min(
            max(sum(sizes) // cores, MIN_REPARTITION_BYTES), SPREAD_ALWAYS_BYTES
        )
        large_file_bytes = sum(size for size in sizes if size > threshold)
        return threshold, (
            max(cores, 4 * large_file_bytes // threshold) if large_file_bytes else 0
        )

    def _named(self, text: DataFrame, location: Location, prefix: str) -> DataFrame:
        """Return the lines of the selected top-level files with their original `file_name`."""
        name = F.col("_metadata.file_name")
        folder = F.lit(location.uri().rstrip("/") + "/")
        original_name = F.substr(name, F.lit(len(prefix) + 1)) if prefix else name
        lines_df = text.filter(
            F.col("_metadata.file_path") == F.concat(folder, name)
        ).select(
            _url_decode(original_name).alias("file_name"), F.col("value").alias("line")
        )
        return lines_df.filter(self._is_chosen())

    def _is_chosen(self) -> Column:
        return (
            F.lit(True) if self._only is None else F.col("file_name").isin(self._only)
        )


def exclude_corrupt_files(
    folder: RawFolder, broken_list: str | None
) -> tuple[RawFolder, tuple[str, ...]]:
    """Return the folder with its corrupt files excluded, and the names of those files.

    Corrupt files are reported in a new run partition of the `broken_list` table. The check
    decompresses every file an extra time, so it is skipped when `broken_list` is None.
    """
    if broken_list is None:
        return folder, ()
    report_path = new_run_partition(broken_list)
    folder.broken_files().write.parquet(report_path)
    errors = dict(folder.spark.read.parquet(report_path).collect())
    for name, error in sorted(errors.items()):
        log.warning("%s is left out until a whole copy lands: %s", name, error)
    valid_folder = (
        folder.just(folder.input_files.keys() - errors.keys()) if errors else folder
    )
    return valid_folder, tuple(sorted(errors))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into an `event` struct, including `id`; null if it isn't one JSON object."""
    schema = StructType([*StructType().add("id", "string"), *EVENT_SCHEMA])
    # `explode` blocks predicate pushdown, so downstream filters don't parse the line again.
    event = F.explode(F.array(parse_json_object(F.col("line"), schema)))
    return lines_df.withColumn("event", event)


def _parse_raw_events(lines_df: DataFrame) -> DataFrame:
    return (
        parse_lines(lines_df.filter(~is_blank(F.col("line"))))
        .select(
            "file_name", "event.*", F.col("event.id").try_cast("long").alias("event_id")
        )
        .select(*RAW_EVENTS_SCHEMA.names)
    )


def _is_hidden(name: str) -> bool:
    return name.startswith(_HIDDEN_PREFIXES)


def _url_decode(name: Column) -> Column:
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
