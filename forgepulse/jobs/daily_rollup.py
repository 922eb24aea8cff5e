"""Main batch job: build both daily rollups from a raw folder and publish them in every format."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from forgepulse.jobs.publish import publish_rollups
from forgepulse.operators.cleaning import clean_events
from forgepulse.plans.rollups import computed_together
from forgepulse.session import session_scope
from forgepulse.sources.formats import ALL_FORMATS, OutputFormat, Roots
from forgepulse.sources.raw_folder import RawFolder, exclude_corrupt_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: input file count, formats written and corrupt files skipped."""

    input_files: int
    formats: tuple[str, ...] = ()
    broken_files: tuple[str, ...] = ()

    @property
    def status(self) -> str:
        """Return 'done', or 'skipped' if there was no input."""
        return "done" if self.input_files else "skipped"


def run_daily_rollup(
    raw_dir: str,
    output_root: Roots,
    spark: SparkSession | None = None,
    formats: Sequence[OutputFormat] = ALL_FORMATS,
    broken_list: str | None = None,
) -> RunReport:
    """Rebuild both rollups from the input files in `raw_dir`.

    All files are read once before any output is replaced. Every output is then fully overwritten,
    so rerunning recovers from an interrupted run. Nothing is written if there are no input files,
    which keeps a scheduled run from wiping valid output. A session passed in is left running; one
    created here is stopped.

    `output_root` is one folder or a folder per format. A corrupt gzip file fails the run unless
    `broken_list` is set; then it is recorded there and skipped entirely until a valid copy arrives.
    """
    with session_scope(spark) as session:
        folder = RawFolder(session, raw_dir)
        if not folder.has_input():
            return RunReport(input_files=0)
        folder, corrupt_files = exclude_corrupt_files(folder, broken_list)
        if not folder.input_files:
            return RunReport(input_files=0, broken_files=corrupt_files)
        log.info("rolling up %d files from %s", len(folder.input_files), raw_dir)
        with computed_together(clean_events(folder.events())) as tables:
            written_formats = publish_rollups(tables, output_root, formats)
        return RunReport(
            len(folder.input_files),
            tuple(fmt.name for fmt in written_formats),
            corrupt_files,
        )
