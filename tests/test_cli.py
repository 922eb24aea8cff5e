"""End-to-end CLI tests, from download to dashboard. A local directory mocks the archive host."""

from __future__ import annotations

import pytest

from forgepulse.catalog import QUERIES, configure_query
from forgepulse.cli import STREAMS, main
from tests.support import event, rows, write_raw_files

pytestmark = pytest.mark.usefixtures("spark")

FILES = {
    "2024-01-05-10.json.gz": [event("star", 1, 10), event("pr", 2, 10), "not json"]
}


@pytest.fixture
def folders(tmp_path) -> list[str]:
    raw_dir = write_raw_files(tmp_path / "raw", FILES)
    return ["--raw-dir", raw_dir, "--output-dir", f"{tmp_path}/out"]


def test_fetch_then_rollup_then_dashboard(tmp_path, capsys):
    write_raw_files(tmp_path / "host", FILES)
    raw_args = ["--raw-dir", f"{tmp_path}/raw"]
    output_args = ["--output-dir", f"{tmp_path}/out"]
    assert main(["dashboard", *output_args]) == 1
    assert "run the rollup job first" in capsys.readouterr().err

    assert main(["fetch", "--base-url", (tmp_path / "host").as_uri(), *raw_args]) == 0
    assert main(["rollup", *raw_args, *output_args]) == 0
    assert (
        main(
            ["dashboard", *output_args, "--start", "2024-01-01", "--end", "2024-01-31"]
        )
        == 0
    )
    lines = [" ".join(line.split()) for line in capsys.readouterr().out.splitlines()]
    assert lines[:3] == [
        "Summary",
        "Total Stars Total Forks Issues Created PRs Created",
        "1 0 0 1",
    ]
    assert "User Stars Given Issues Opened PRs Opened Total" in lines
    assert {"org/repo10 1", "user2 0 0 1 1", "2024-01-05 1 0 0 1"} <= set(lines)


def read_printed_totals(dir_args: list[str], capsys) -> str:
    capsys.readouterr()
    assert main(["dashboard", *dir_args[2:]]) == 0
    return " ".join(capsys.readouterr().out.splitlines()[2].split())


def test_dashboard_reflects_latest_ingest_from_any_command(tmp_path, folders, capsys):
    commands = ["rollup", "merge", "stream rollups", "merge", "refresh", "refresh"]
    for index, command in enumerate(commands):
        late_events = [event("star", 1, 10), event("star", 10 + index, 10)]
        write_raw_files(tmp_path / "raw", {f"2024-01-05-{index}.json.gz": late_events})
        assert main([*command.split(), *folders]) == 0
        assert read_printed_totals(folders, capsys) == f"{2 + index} 0 0 1"


def test_output_root_can_be_overridden_per_format(tmp_path, folders, capsys):
    folders += ["--parquet-dir", f"{tmp_path}/lake"]
    assert main(["rollup", *folders]) == 0
    assert (tmp_path / "out/csv").exists() and not (tmp_path / "out/parquet").exists()
    assert read_printed_totals(folders, capsys) == "1 0 0 1"


def test_standalone_stream_resumes_with_late_file(spark, tmp_path, folders):
    assert main(["stream", "repo-daily", *folders]) == 0
    late_events = [event("star", 1, 10), event("star", 3, 10)]
    write_raw_files(tmp_path / "raw", {"2024-01-05-9.json.gz": late_events})
    assert main(["stream", "repo-daily", *folders]) == 0
    stored_df = STREAMS["repo-daily"](
        spark, f"{tmp_path}/out/streams/repo-daily"
    ).result()
    assert rows(stored_df.select("repo_id", "num_stars", "num_prs_created")) == [
        (10, 2, 1)
    ]


def test_corrupt_file_is_merged_after_valid_redelivery(tmp_path, folders, capsys):
    command = ["merge", *folders, "--broken-list", f"{tmp_path}/broken"]
    # A deliberately corrupted file.
    (tmp_path / "raw/2024-01-05-9.json.gz").write_text("not gzip at all")
    assert main(command) == 0
    write_raw_files(tmp_path / "raw", {"2024-01-05-9.json.gz": [event("fork", 3, 10)]})
    assert main(command) == 0
    assert read_printed_totals(folders, capsys) == "1 1 0 1"


def test_reports_preserve_existing_files_in_output_dirs(spark, tmp_path, folders):
    files_before = set((tmp_path / "raw").iterdir())
    for _ in range(2):
        assert main(["quarantine", *folders, "--broken-list", f"{tmp_path}/raw"]) == 0
    assert files_before < set((tmp_path / "raw").iterdir())
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine")
        .select("run")
        .distinct()
        .count()
        == 2
    )


def test_quarantine_prints_rejection_reasons(folders, capsys):
    assert main(["quarantine", *folders]) == 0
    assert "not_object" in capsys.readouterr().out


def test_loaded_raw_folder_can_be_queried(tmp_path, capsys):
    data_args = ["--data-dir", f"{tmp_path}/tables"]
    raw_dir = write_raw_files(tmp_path / "raw", FILES)
    assert main(["load", "--raw-dir", raw_dir, "--with-lines", *data_args]) == 0
    expected = {
        "repo_daily": "org/repo10",
        "rejected_lines": "not_object",
        "missing_hours": "no_file",
    }
    for name, text in expected.items():
        assert main(["query", name, *data_args]) == 0
        assert text in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        (
            "fetch --base-url https://archive.example --month 2024-13",
            "'2024-13' is not a month",
        ),
        ("query missing_hours --set month=2024-13", "'2024-13' is not a month"),
        ("query trending_repos --set n=-1", "must not be negative"),
        ("query daily_trend --set n=5", "no argument 'n'; it has ['period']"),
        ("query daily_trend --set period=2024-01-05", "Invalid isoformat"),
    ],
)
def test_invalid_arguments_fail_fast(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err


def test_missing_directory_is_reported_without_traceback(tmp_path, capsys):
    assert main(["query", "daily_trend", "--data-dir", f"{tmp_path}/nowhere"]) == 1
    assert "Path does not exist" in capsys.readouterr().err


def test_all_optional_query_arguments_can_be_set_from_strings():
    assert all(configure_query(name) for name in QUERIES)


@pytest.mark.parametrize(
    "chosen, days", [([], 16), (["--set=period=2024-01-01..2024-01-03"], 3)]
)
def test_query_result_can_be_saved(spark, small, tmp_path, chosen, days):
    command = [
        "query",
        "daily_trend",
        "--data-dir",
        small,
        "--save",
        f"{tmp_path}/trend",
        *chosen,
    ]
    assert main(command) == 0
    assert spark.read.parquet(f"{tmp_path}/trend").count() == days
