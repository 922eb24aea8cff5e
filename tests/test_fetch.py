"""Tests for resumable downloads. A local directory of synthetic files mocks the archive host."""

from __future__ import annotations

import io
import logging

import pytest
from pyarrow.fs import LocalFileSystem

from forgepulse.jobs.fetch import download_month
from forgepulse.sources import download
from tests.support import rows, write_raw_files

FIRST = "2024-02-01-0.json.gz"
SECOND = "2024-02-01-1.json.gz"
LEAP = "2024-02-29-23.json.gz"


def test_rerun_downloads_only_missing_files(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "forgepulse")
    host_dir = tmp_path / "host"
    raw_dir = tmp_path / "raw files"

    def fetch_available_files() -> list[tuple]:
        status_df = download_month(
            spark, host_dir.as_uri(), str(raw_dir), "2024-02", connections=2
        )
        assert status_df.count() == 29 * 24
        return rows(status_df.filter("status != 'failed'"))

    write_raw_files(host_dir, {FIRST: ["{}"], LEAP: ["{}"]})
    assert fetch_available_files() == [
        (FIRST, "fetched", 1, 1),
        (LEAP, "fetched", 1, 1),
    ]
    assert (raw_dir / FIRST).read_bytes() == (host_dir / FIRST).read_bytes()
    assert f"could not fetch {SECOND}" in caplog.text
    assert "2 of 696 files available" in caplog.text

    write_raw_files(host_dir, {SECOND: ["{}"]})
    assert fetch_available_files() == [
        (FIRST, "skipped", None, 0),
        (SECOND, "fetched", 1, 1),
        (LEAP, "skipped", None, 0),
    ]
    assert sorted(path.name for path in raw_dir.iterdir()) == [FIRST, SECOND, LEAP]


class TruncatedResponse(io.BytesIO):
    headers = {"Content-Length": "1000"}


class ConnectionResetResponse(TruncatedResponse):
    def read(self, size: int = -1) -> bytes:
        if self.tell():
            raise ConnectionResetError("connection reset")
        return super().read(size)


@pytest.mark.parametrize(
    "body, why",
    [(TruncatedResponse, "4 of 1000 bytes"), (ConnectionResetResponse, "reset")],
)
def test_failed_download_leaves_no_partial_file(tmp_path, monkeypatch, body, why):
    monkeypatch.setattr(download, "urlopen", lambda url, timeout: body(b"half"))
    error = download.fetch_file(
        "https://archive.example/a", LocalFileSystem(), f"{tmp_path}/a"
    )
    assert why in error
    assert not list(tmp_path.iterdir())
