"""Tests for the CLI, run in-process on the test Spark session."""

import json
from pathlib import Path

import pandas as pd
import pytest

from comeback import cli
from comeback.sources.tables import INPUT_TABLES
from comeback.streaming.log_tables import LOG_TABLES
from tests.support import write_tables


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory) -> Path:
    """Export the sample inputs to CSV with pandas, which writes ``500.0`` in columns with nulls."""
    output_dir = tmp_path_factory.mktemp("csv")
    for name in INPUT_TABLES:
        pdf = pd.read_parquet(f"{small_dir}/{name}.parquet")
        if name == "user_info":
            pdf = pdf.sort_values("line_no").drop(columns="line_no")
        pdf[pdf.columns[::-1]].to_csv(output_dir / f"{name}.csv", index=False)
    return output_dir


def test_split_preserves_all_lines(spark, csv_dir, tmp_path):
    cli.main(
        [
            "split",
            str(csv_dir / "user_log.csv"),
            str(tmp_path / "parts"),
            "--size-mib",
            "0.1",
        ]
    )
    header, *lines = (csv_dir / "user_log.csv").read_text().splitlines()
    parts = [
        path.read_text().splitlines() for path in (tmp_path / "parts").glob("*.csv")
    ]
    assert len(parts) > 2 and {part[0] for part in parts} == {header}
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines)


def test_received_files_can_be_ingested(spark, csv_dir, tmp_path):
    table_by_flag = dict(
        zip(["--user-log", "--user-info", "--train", "--test"], INPUT_TABLES)
    )
    cli.main(
        [
            "receive",
            str(tmp_path),
            *(f"{flag}={csv_dir}/{table}.csv" for flag, table in table_by_flag.items()),
        ]
    )
    cli.main(
        [
            "job",
            "ingest_log_csv",
            str(tmp_path),
            "--save-result",
            str(tmp_path / "typed"),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "typed")) == len(
        pd.read_csv(csv_dir / "user_log.csv")
    )


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox", user_log=[(1, 1, 1, 7, None, 501, 0)] * 2
    )
    cli.main(["stream", "events", input_dir, str(tmp_path / "out")])
    assert LOG_TABLES["events"](spark, str(tmp_path / "out")).read().count() == 2


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(cli.get_all_jobs())
        and "repeat_buyer_submission" in descriptions
    )
