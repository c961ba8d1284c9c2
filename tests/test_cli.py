import pytest

from stridelake.cli import main
from tests.builders import logs, write_raw_files, make_raw_file, summary

LOG_TABLES = ("activity_feed", "detail_responses", "fit_downloads")


def test_commands_run_pipeline_end_to_end(lake, odd_folder, tmp_path, capsys):
    def run_cli(*args):
        assert main(["--root", lake.root, *args]) == 0
        return capsys.readouterr().out

    write_raw_files(
        lake,
        make_raw_file("activities", "2024-06-01", [summary(77, "2024-06-01 08:00:00")]),
    )
    assert run_cli("compact") == "activities: 1\nactivity_details: 0\nfit: 0\n"
    ingest_output = run_cli("ingest", "--logs", odd_folder, "--since", "2025-03-02")
    assert ingest_output == "activities: 2\nactivity_details: 1\nfit: 2\n"
    assert run_cli("rebuild") == "activities: 3\nfit_records: 1\nactivity_metrics: 2\n"
    assert "true" not in run_cli(
        "rebuild", "--table", "fit_records", "--changed-months"
    )
    assert run_cli("vacuum") == "activities: 0\nactivity_details: 0\nfit: 0\n"
    assert "|77 " in run_cli(
        "query", "SELECT activity_id FROM activities WHERE year = 2024"
    )
    run_cli("query", "SELECT * FROM activities", "--output", str(tmp_path / "result"))
    assert lake.spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_sync_prints_run_report(spark, lake, tmp_path, capsys):
    for name, df in zip(LOG_TABLES, vars(logs(spark, [summary(1), None])).values()):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert (
        main(["--root", lake.root, "--buckets", "2", "sync", "--logs", str(tmp_path)])
        == 0
    )
    report = (
        "run: 1, new_rows: 2, new_rejects: 1, pending_details: 1, pending_recordings: 1"
    )
    assert capsys.readouterr().out.splitlines() == report.split(", ")


def test_failure_prints_error_and_returns_exit_code_1(lake, capsys):
    assert main(["--root", lake.root, "query", "SELECT 1"]) == 1
    assert "no typed table" in capsys.readouterr().err


def test_malformed_date_exits_with_usage_error(lake):
    with pytest.raises(SystemExit, match="2"):
        main(["--root", lake.root, "ingest", "--logs", "logs", "--since", "yesterday"])
