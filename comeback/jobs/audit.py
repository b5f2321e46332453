"""Jobs that profile, downcast and export the input tables."""

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.operators import cleaning, narrowing, profiling
from comeback.operators.frames import create_small_table, union_with_source
from comeback.sources import csv_files
from comeback.sources.tables import read_inputs, read_table
from comeback.sources.workspace import resolve_output_folder, write_table


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, duplicate rows and duplicate keys per input table, without deduplicating.

    Profiles are keyed by user, and train and test by user-merchant pair. The log has no key.
    """
    inputs = read_inputs(spark, data_dir)
    log_counts_df = union_with_source(
        {"user_log": profiling.count_repeats(inputs.user_log)}, "table_name"
    )
    return log_counts_df.unionByName(profiling.keyed_input_repeats(inputs))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each training label to show the class imbalance."""
    return profiling.label_distribution(read_table(spark, data_dir, "train_pairs"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, non-null count and value range of every raw input column."""
    tables = read_inputs(spark, data_dir).by_name()
    profiles = {name: profiling.profile_columns(df) for name, df in tables.items()}
    return union_with_source(profiles, "table_name")


def narrow_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned inputs downcast to their smallest numeric types; return old and new types.

    Integer values and nulls are preserved exactly. Fractional doubles become 32-bit floats.
    """
    output_dir = resolve_output_folder(spark, output_dir, "narrow-tables")
    inputs = read_inputs(spark, data_dir)
    tables = {
        "clean_log": cleaning.clean_log(inputs.user_log),
        "clean_profiles": cleaning.clean_profiles(inputs.user_info).drop("line_no"),
        "train_pairs": inputs.train_pairs,
        "test_pairs": inputs.test_pairs,
    }

    def downcast_and_write(name: str) -> list[tuple]:
        df = tables[name]
        new_types = narrowing.fit_downcast_types(df)
        row_count = write_table(
            narrowing.cast_columns(df, new_types), f"{output_dir}/{name}"
        ).count()
        return [
            (name, column, dtype, new_types[column], row_count)
            for column, dtype in df.dtypes
        ]

    changes = [
        row
        for rows in map_concurrently(spark, downcast_and_write, tables)
        for row in rows
    ]
    ddl = "table_name string, column_name string, old_type string, new_type string, row_count long"
    return create_small_table(spark, changes, ddl)


def csv_rows_per_file(
    spark: SparkSession, data_dir: str, target_bytes: int = csv_files.TARGET_FILE_BYTES
) -> DataFrame:
    """Estimate how many rows of each input table fit in one CSV file of the target size."""
    tables = read_inputs(spark, data_dir).by_name()
    sizes = map_concurrently(spark, csv_files.measure_csv, tables.values())
    rows = [
        (name, size.header_bytes, size.mean_row_bytes, size.rows_per_file(target_bytes))
        for name, size in zip(tables, sizes)
    ]
    ddl = "table_name string, header_bytes bigint, mean_row_bytes double, rows_per_file bigint"
    return create_small_table(spark, rows, ddl)


def sized_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = csv_files.TARGET_FILE_BYTES,
) -> DataFrame:
    """Export the raw log as CSV files of about the target size, with headers, and list the files.

    Intended for downstream systems with a file size limit.
    """
    output_dir = resolve_output_folder(spark, output_dir, "log-export")
    log_df = read_table(spark, data_dir, "user_log")
    return csv_files.write_sized_csv(log_df, f"{output_dir}/user_log.csv", target_bytes)
