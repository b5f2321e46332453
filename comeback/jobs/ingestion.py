"""Jobs that ingest and clean raw CSV files and source tables."""

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import run_concurrently
from comeback.operators import cleaning
from comeback.sources import delivery
from comeback.sources.tables import read_table
from comeback.sources.workspace import resolve_output_folder, write_report, write_table


def _write_ingested(
    ingested: delivery.Ingested, name: str, output_dir: str | None
) -> DataFrame:
    spark = ingested.table.sparkSession
    output_dir = resolve_output_folder(spark, output_dir, "ingested")
    valid_df, _ = run_concurrently(
        spark,
        lambda: write_table(ingested.table, f"{output_dir}/{name}"),
        lambda: write_table(ingested.rejected, f"{output_dir}/{name}_rejected"),
    )
    return valid_df


def ingest_log_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest log CSVs into one typed table and write rejected lines with their reasons."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return _write_ingested(delivery.ingest_log(lines_df), "log", output_dir)


def ingest_profile_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest profile CSVs into one cleaned row per user and write rejected lines separately."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return _write_ingested(delivery.ingest_profiles(lines_df), "profiles", output_dir)


def ingest_pair_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest train and test CSVs into one table tagged by origin and write rejected lines."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return _write_ingested(delivery.ingest_pairs(lines_df), "pairs", output_dir)


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's accepted line count and rejected line counts by reason.

    A rejected line is counted under the first reason that applies: required column missing from the
    header, blank line, field count different from the header's, invalid number, or missing required
    value.
    """
    return delivery.delivery_report(read_table(spark, data_dir, "csv_lines"))


def clean_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log events from May through November, adding day number and month columns."""
    output_dir = resolve_output_folder(spark, output_dir, "clean-log")
    events_df = cleaning.clean_log(read_table(spark, data_dir, "user_log"))
    return write_table(events_df, f"{output_dir}/clean_log")


def clean_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write each user's first profile row and report the number of duplicates dropped."""
    output_dir = resolve_output_folder(spark, output_dir, "clean-profiles")
    raw_df = read_table(spark, data_dir, "user_info")
    cleaned_df = write_table(
        cleaning.clean_profiles(raw_df).drop("line_no"), f"{output_dir}/profiles"
    )
    write_report(
        spark, output_dir, {"dropped_repeats": raw_df.count() - cleaned_df.count()}
    )
    return cleaned_df


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all train and test pairs, tagged by origin, with each user's age range and gender."""
    pairs_df = cleaning.union_train_test_pairs(
        read_table(spark, data_dir, "train_pairs"),
        read_table(spark, data_dir, "test_pairs"),
    )
    profiles_df = cleaning.clean_profiles(read_table(spark, data_dir, "user_info"))
    return cleaning.join_profiles(pairs_df, profiles_df)
