"""Test that log scans use bounded input splits regardless of the session's split size."""

import pytest

from comeback.session import get_byte_setting
from comeback.sources.csv_files import resolve_input_paths, open_inputs
from comeback.sources.tables import LOG_SPLIT_SETTING, SPLIT_SETTING, read_table
from tests.support import assert_same_rows, write_tables

SPLIT_BYTES = 4096


@pytest.fixture
def folder(tmp_path, session_settings):
    events = [
        (n % 50, n, n % 11, n % 7, n % 13, 1001 + n % 30, n % 4) for n in range(5000)
    ]
    write_tables(tmp_path, user_log=events, user_info=[], train_pairs=[], test_pairs=[])
    with session_settings({LOG_SPLIT_SETTING: str(SPLIT_BYTES)}):
        yield tmp_path


def get_min_task_count(data_dir) -> int:
    return (data_dir / "user_log.parquet").stat().st_size // SPLIT_BYTES


def test_log_partition_count_scales_with_file_size(spark, folder):
    log = read_table(spark, str(folder), "user_log")
    assert log.rdd.getNumPartitions() >= get_min_task_count(folder) > 4
    assert_same_rows(log, spark.read.parquet(f"{folder}/user_log.parquet"))


def test_reading_log_leaves_session_unchanged(spark, folder):
    before = spark.conf.get(SPLIT_SETTING)
    assert read_table(spark, str(folder), "user_log").sparkSession is spark
    assert spark.conf.get(SPLIT_SETTING) == before


@pytest.mark.parametrize(
    "size, expected", [("7", 7), ("12b", 12), ("2k", 2048), ("3MB", 3 << 20)]
)
def test_byte_setting_accepts_optional_unit(spark, session_settings, size, expected):
    with session_settings({LOG_SPLIT_SETTING: size}):
        assert get_byte_setting(spark, LOG_SPLIT_SETTING) == expected


def test_open_inputs_applies_log_split_size(spark, folder):
    inputs, _ = open_inputs(spark, resolve_input_paths(spark, str(folder)))
    assert inputs.user_log.rdd.getNumPartitions() >= get_min_task_count(folder)
