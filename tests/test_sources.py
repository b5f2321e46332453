"""Test CSV I/O, ingestion, matrices, predictions, materialized tables and the shared folder."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from comeback.concurrency import run_concurrently
from comeback.jobs import activity, audit, feature_tables, ingestion
from comeback.operators.cleaning import clean_profiles
from comeback.operators.frames import create_small_table
from comeback.sources import csv_files, files, matrices, workspace
from comeback.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def assert_file_sizes_near_target(
    manifest, output_dir: Path, header: str, target_bytes: int
) -> None:
    entries = manifest.collect()
    assert {row.file_name for row in entries} == {
        path.name for path in output_dir.glob("*.csv")
    }
    for row in entries:
        content = (output_dir / row.file_name).read_bytes()
        assert content.startswith(header.encode() + b"\n")
        assert (row.size_bytes, row.row_count) == (
            len(content),
            content.count(b"\n") - 1,
        )
        assert row.size_bytes <= 1.1 * target_bytes
    assert (
        1
        < len(entries)
        <= math.ceil(1.5 * sum(row.size_bytes for row in entries) / target_bytes)
    )


def test_sized_csv_export_round_trips(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "user_log")
    manifest = audit.sized_csv_export(
        spark, small_dir, str(tmp_path / "new"), target_bytes=50_000
    )
    output_dir = tmp_path / "new" / "user_log.csv"
    assert_file_sizes_near_target(manifest, output_dir, ",".join(log.columns), 50_000)
    assert_same_rows(
        csv_files.read_csv_input(spark, str(output_dir), "user_log").table, log
    )


def test_sized_csv_export_handles_increasing_row_sizes(spark, tmp_path):
    df = spark.range(4000).selectExpr(
        "id", """repeat(' é,"', CAST(id / 100 AS INT) + 1) AS note"""
    )
    manifest = csv_files.write_sized_csv(df, str(tmp_path / "out"), 100_000)
    assert_file_sizes_near_target(manifest, tmp_path / "out", "id,note", 100_000)
    assert_same_rows(csv_files.scan_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1,2.5,x\n")
    assert collect_sorted_rows(csv_files.scan_csv(spark, str(tmp_path / "t.csv"))) == [
        (1, 2.5, "x")
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    def parse_csv(table_name: str, content: str) -> list[tuple]:
        path = tmp_path / f"{len(content)}.csv"
        path.write_text(content)
        return collect_sorted_rows(
            csv_files.read_csv_input(spark, str(path), table_name).table
        )

    # Synthetic CSV data with inconsistent formatting.
    train = "label,note,merchant_id,user_id\r\n1.7,x,500.0,1\r\nyes,y,0508,2\r\n"
    assert parse_csv("train_pairs", train) == [(1, 500, 1), (2, 508, None)]
    assert parse_csv("test_pairs", "merchant_id,user_id\n2,1\n") == [(1, 2, None)]
    with pytest.raises(Exception, match="user_id is not a whole number: 1.5"):
        parse_csv("test_pairs", "merchant_id,user_id\n2,1.5\n")
    with pytest.raises(FileNotFoundError, match="user_log"):
        csv_files.resolve_input_paths(spark, str(tmp_path))


def test_part_files_use_own_headers_and_malformed_lines_are_rejected(spark, tmp_path):
    # Synthetic CSV data with malformed lines.
    parts = {
        "a b.csv": "user_id,merchant_id,label\n1,2,1\n7\n,5,1\n8,9,1,99\n\n3,4,\n",
        "b.csv": '\ufefflabel,note,merchant_id,user_id\n0,"x,y",20,10\n1,z,,11\n',
        "c.csv": "merchant_id,user_id,label\n",
    }
    for name, content in parts.items():
        (tmp_path / name).write_text(content)
    parsed = csv_files.read_csv_input(spark, str(tmp_path), "train_pairs")
    assert collect_sorted_rows(parsed.table) == [(1, 2, 1), (3, 4, None), (10, 20, 0)]
    assert collect_sorted_rows(parsed.rejected.drop("file_name")) == [
        ("no_id", ",5,1"),
        ("no_id", "1,z,,11"),
        ("wrong_width", "7"),
        ("wrong_width", "8,9,1,99"),
    ]
    (tmp_path / "d.csv").write_text("user_id,label\n1,1\n")
    with pytest.raises(ValueError, match="lacks the column merchant_id"):
        csv_files.read_csv_input(spark, str(tmp_path), "train_pairs")


def test_dropped_duplicate_profiles_are_reported(spark, odd_dir, tmp_path):
    ingestion.clean_profiles(spark, odd_dir, str(tmp_path))
    user_ids = [
        row.user_id for row in read_table(spark, odd_dir, "user_info").collect()
    ]
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["dropped_repeats"] == len(user_ids) - len(set(user_ids)) > 0


def test_observation_filter_writes_both_outputs_and_row_counts(
    spark, odd_dir, tmp_path
):
    flagged = collect_sorted_rows(
        feature_tables.short_observation_filter(spark, odd_dir, str(tmp_path))
    )
    test, train = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("test", "train")
    )
    assert test + train == [row[:-1] for row in flagged if not row[-1]]
    before, after = json.loads((tmp_path / "report.json").read_text()).values()
    assert len(flagged) - len(test) == before > after == len(train)


def test_profile_deduplication_keeps_first_row_across_files_and_splits(
    spark, tmp_path, session_settings
):
    lines = "".join(f"{line % 150},{1 if line < 150 else 2},0\n" for line in range(600))
    (tmp_path / "a.csv").write_text("user_id,age_range,gender\n" + lines)
    (tmp_path / "b.csv").write_text("user_id,age_range,gender\n7,3,0\n")
    with session_settings(SMALL_SPLITS_CONF):
        profiles = clean_profiles(
            csv_files.read_csv_input(spark, str(tmp_path), "user_info").table
        )
        assert [row.age_range for row in profiles.collect()] == [1] * 150


def test_rejected_lines_are_written_with_their_reason(spark, odd_dir, tmp_path):
    accepted = ingestion.ingest_pair_csv(spark, odd_dir, str(tmp_path))
    labels = [
        label
        for *_, origin, _, _, label in collect_sorted_rows(accepted)
        if origin == "train"
    ]
    assert labels == [1, 1, 0, 3, -2, 0, 0, 0, 0, 0, 0, 0]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pairs_rejected"))
    ) == [
        ("test", "headless.csv", 2, "bad_header", "1,2"),
        ("test", "test_a.csv", 4, "wrong_width", "1,2"),
        ("train", "train_a.csv", 14, "missing_value", "1,,2"),
        ("train", "train_b.csv", 2, "bad_header", "1,2,1"),
    ]


def test_matrix_export_preserves_labels_for_duplicate_keys(spark, tmp_path):
    ddl = "user_id long, merchant_id long, label int, `a b` double, only_train int, note string"
    train = create_small_table(
        spark, [(1, 1, label, 1e-7, 0, "x") for label in (0, 1, 1)], ddl
    )
    exported = matrices.export_matrices(
        train, train.drop("label", "only_train"), str(tmp_path)
    )
    assert exported["train_x"].columns == exported["test_x"].columns
    assert exported["train_x"].columns == ["user_id", "merchant_id", "a_b"]
    vectors, names = matrices.read_training_vectors(spark, str(tmp_path))
    assert (collect_sorted_rows(vectors), names) == (
        [(1, 1, label, [1e-7]) for label in (0, 1, 1)],
        ["a_b"],
    )


def test_scratch_scope_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace.scratch_scope() as scratch:
        (intermediate,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3), "inner")
        )
        result = scratch.result(intermediate, "result")
    assert result.count() == 3
    assert not any(files.exists(spark, path) for path in intermediate.inputFiles())


def test_rerun_overwrites_user_feature_store(spark, odd_dir, empty_dir, tmp_path):
    assert not activity.user_feature_store(spark, odd_dir, str(tmp_path)).isEmpty()
    assert activity.user_feature_store(spark, empty_dir, str(tmp_path)).isEmpty()


def test_scratch_tables_are_written_to_configured_shared_folder(
    spark, tmp_path, session_settings
):
    workspace.resolve_shared_folder(spark)
    with session_settings(
        {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings({workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized = workspace.materialize(spark.range(3), "numbers")
    assert materialized.count() == 3 and all(
        str(tmp_path) in path for path in materialized.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
