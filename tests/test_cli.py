import csv

import pytest

from airside.cli import find_jobs, main


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out

    jobs = find_jobs()
    assert {"build_mart", "staffing_gap", "stream_flight_history"} <= jobs.keys()
    assert all(name in help_text and job.__doc__ for name, job in jobs.items())


def test_job_accepts_options_and_writes_csv(spark, tangled, tmp_path):
    output_dir = tmp_path / "result"
    args = [
        "--source",
        tangled,
        "--top",
        "2",
        "--output",
        str(output_dir),
        "--format",
        "csv",
    ]
    assert main(["costliest_scenarios", *args]) == 0

    (csv_file,) = output_dir.glob("*.csv")
    header, *rows = csv.reader(csv_file.read_text().splitlines())
    assert (
        header == ["scenario_id", "scenario_name", "npv_total_cost"] and len(rows) == 2
    )


def test_sql_command_queries_streaming_output(spark, tangled, tmp_path, capsys):
    assert (
        main(["stream_live_flights", "--source", tangled, "--target", str(tmp_path)])
        == 0
    )
    query = "SELECT min(flight_id) * 1000 AS lowest FROM current_flights"
    assert (
        main(["sql", "--target", str(tmp_path), "--statement", query, "--explain"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "-2000" in stdout and "Physical Plan" in stdout


def test_failed_strict_check_returns_nonzero_exit_code(spark, tangled, capsys):
    assert main(["check_not_null", "--source", tangled, "--strict"]) == 1
    assert "Required values are missing" in capsys.readouterr().err


def test_flight_versions_accepts_multiple_ids(spark, tangled, tmp_path):
    target_args = ["--target", str(tmp_path / "mart")]
    output_dir = str(tmp_path / "found")
    assert main(["scd2_history", "--source", tangled, *target_args]) == 0
    assert (
        main(
            [
                "flight_versions",
                *target_args,
                "--flight-ids",
                "1",
                "2",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert {row.flight_id for row in spark.read.parquet(output_dir).collect()} == {1, 2}
