"""Read CSV files by header column name, and write CSV part files of a target size."""

import csv
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit
from pyspark.sql.types import IntegralType, StructType

from comeback.concurrency import map_concurrently
from comeback.functions.parsing import trimmed_field, whole_number
from comeback.functions.sql import alias_expressions, quoted, text
from comeback.operators.frames import aggregate, union_all, union_with_source
from comeback.schemas import TABLE_SCHEMAS
from comeback.sources import files
from comeback.sources.delivery import Ingested
from comeback.sources.tables import (
    INPUT_TABLES,
    RawInputs,
    read_parquet_input,
    resolve_source_columns,
)

TARGET_FILE_BYTES = 99 * 1024 * 1024

# Rows per file when the table is empty and the row size cannot be measured.
FALLBACK_ROWS_PER_FILE = 1_000_000

# A sized export may exceed the target file size and the ideal file count by these factors.
_SIZE_TOLERANCE_FACTOR = 1.1
_FILE_COUNT_TOLERANCE_FACTOR = 1.5

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ID_COLUMNS = ("user_id", "seller_id", "merchant_id")

# Sort key that orders input lines without numbering them: file, split offset, then read order.
_LINE_POSITION = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on a header mismatch, since Spark binds columns by position."""
    return spark.read.options(header=True, enforceSchema=False, **_CSV_OPTIONS)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header row, inferring the schema unless one is given."""
    return _csv_reader(spark).csv(path, schema, inferSchema=schema is None)


def scan_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row, keeping every column as a string."""
    return _csv_reader(spark).csv(path)


def _cast_field_sql(name: str, field: str, dtype: str) -> str:
    value = trimmed_field(field)
    if name in ("label", "prob"):
        return f"try_cast(try_cast({value} AS DOUBLE) AS {dtype})"
    error_expr = (
        f"raise_error(concat({text(f'{name} is not a whole number: ')}, {value}))"
    )
    return f"IF({value} IS NULL, NULL, coalesce({whole_number(value, dtype)}, {error_expr}))"


def _group_files_by_header(lines: DataFrame) -> dict[str, list[str]]:
    """Group file paths by header, taken as the first line of each file's first split."""
    first_splits_df = lines.filter("_metadata.file_block_start = 0").selectExpr(
        "_metadata.file_path AS file",
        "value",
        "monotonically_increasing_id() AS read_no",
    )
    paths_by_header = defaultdict(list)
    for path, header in aggregate(
        first_splits_df, ["file"], {"header": "min_by(value, read_no)"}
    ).collect():
        paths_by_header[header].append(path)
    return paths_by_header


def _parse_lines(lines: DataFrame, header: str, table: str) -> Ingested:
    """Parse lines from files that share a header into valid rows and rejected lines."""
    header_cols = [name.strip() for name in next(csv.reader([header]))]
    ddl = ", ".join(
        f"{name} string"
        for name in (*(f"f{i}" for i in range(len(header_cols))), "misfit")
    )
    options = _CSV_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    parsed_df = lines.filter(col("value") != header).select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
        from_csv("value", lit(ddl), options).alias("fields"),
        *(
            [expr(_LINE_POSITION).alias("position")]
            if "line_no" in TABLE_SCHEMAS[table]
            else []
        ),
    )
    fields = {name: f"fields.f{header_cols.index(name)}" for name in header_cols}
    source_cols = resolve_source_columns({"line_no": "position"} | fields, table)
    cast_exprs = {
        name: (
            "position"
            if source_cols[name] == "position"
            else _cast_field_sql(name, source_cols[name], dtype)
        )
        for name, dtype in TABLE_SCHEMAS[table].items()
    }
    is_missing_id = " OR ".join(
        f"{trimmed_field(source_cols[c])} IS NULL"
        for c in source_cols
        if c in _ID_COLUMNS
    )
    reason_expr = f"IF(fields.misfit IS NOT NULL, 'wrong_width', IF({is_missing_id}, 'no_id', NULL))"
    # explode() blocks pushdown of the filters below, which would reparse each line per field used.
    validated_df = parsed_df.selectExpr("*", f"explode(array({reason_expr})) AS reason")
    return Ingested(
        validated_df.filter("reason IS NULL").selectExpr(
            *alias_expressions(cast_exprs)
        ),
        validated_df.filter("reason IS NOT NULL").select(
            "file_name", "reason", "line_text"
        ),
    )


def read_csv_input(spark: SparkSession, path: str, table: str) -> Ingested:
    """Read an input table from a CSV file or a folder of part files, using each file's own header.

    Lines with the wrong field count or a missing id are rejected; blank lines are skipped. ``500.0``
    is accepted as 500. An unparseable ``label`` or ``prob`` becomes null, and any other unparseable
    number fails the job; use :mod:`comeback.sources.delivery` for dirtier files. If a profile file
    has no ``line_no`` column, it gets a sort key that preserves file order, not a line number.
    """
    lines = spark.read.text(path).filter("trim(value) <> ''")
    paths_by_header = _group_files_by_header(lines)
    if not paths_by_header:
        raise ValueError(f"{path} holds no header line for {table}.")
    parts = [
        _parse_lines(
            lines.filter(col("_metadata.file_path").isin(file_paths)), header, table
        )
        for header, file_paths in sorted(paths_by_header.items())
    ]
    return Ingested(
        union_all(p.table for p in parts), union_all(p.rejected for p in parts)
    )


def resolve_input_paths(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = INPUT_TABLES
) -> dict[str, str]:
    """Map each table to its path in ``data_dir``, preferring ``<table>.parquet`` to ``<table>.csv``."""

    def resolve_path(table: str) -> str:
        for path in (f"{data_dir}/{table}.parquet", f"{data_dir}/{table}.csv"):
            if files.exists(spark, path):
                return path
        raise FileNotFoundError(
            f"{data_dir} has neither {table}.parquet nor {table}.csv."
        )

    return {table: resolve_path(table) for table in tables}


def open_inputs(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[RawInputs, DataFrame | None]:
    """Return the four input tables and the rejected CSV lines (None if no input is CSV).

    A path is read as Parquet if it, or a file in it, ends in ``.parquet``, and as CSV otherwise.
    """

    def read_input(table: str) -> tuple[DataFrame, DataFrame | None]:
        path = paths[table].rstrip("/")
        if path.endswith(".parquet") or files.glob_paths(spark, f"{path}/*.parquet"):
            return read_parquet_input(spark, path, table), None
        parsed = read_csv_input(spark, path, table)
        return parsed.table, parsed.rejected

    input_dfs, rejected_dfs = zip(*map_concurrently(spark, read_input, INPUT_TABLES))
    rejected_by_table = {
        name: df for name, df in zip(INPUT_TABLES, rejected_dfs) if df is not None
    }
    return RawInputs(*input_dfs), (
        union_with_source(rejected_by_table, "input") if rejected_by_table else None
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write UTF-8 CSV files with headers to a new folder and return the rows read back from it."""
    writer = df.write.options(maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS)
    writer.csv(path, header=True, lineSep="\n")
    return scan_csv(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class CsvSize:
    """Size statistics for a table serialized as CSV. Byte counts include line feeds."""

    header_bytes: int
    rows: int
    data_bytes: int
    longest_row_bytes: int

    @property
    def mean_row_bytes(self) -> float | None:
        """Mean size of a data row in bytes, or None if there are no rows."""
        return self.data_bytes / self.rows if self.rows else None

    def rows_per_file(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Return how many average-sized rows fit in ``target_bytes`` after the header (at least 1)."""
        if not self.rows:
            return FALLBACK_ROWS_PER_FILE
        return max(
            1, math.floor((target_bytes - self.header_bytes) / self.mean_row_bytes)
        )


def measure_csv(df: DataFrame) -> CsvSize:
    """Measure CSV size over all rows, since the head of a table sorted by date or id is biased."""
    if all(isinstance(field.dataType, IntegralType) for field in df.schema):
        length_exprs = (
            f"coalesce(octet_length(CAST({quoted(c)} AS STRING)), 0)"
            for c in df.columns
        )
        row_bytes_expr = f"{' + '.join(length_exprs)} + {len(df.columns)}"
    else:
        options_sql = ", ".join(
            text(item) for option in _CSV_OPTIONS.items() for item in option
        )
        row_bytes_expr = f"octet_length(to_csv(struct(*), map({options_sql}))) + 1"
    row_sizes_df = df.selectExpr(f"{row_bytes_expr} AS bytes")
    stats_df = row_sizes_df.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)", "coalesce(max(bytes), 0)"
    )
    return CsvSize(len(",".join(df.columns).encode()) + 1, *stats_df.first())


def _partition_for_file_size(
    df: DataFrame, size: CsvSize, target_bytes: int
) -> tuple[DataFrame, int]:
    """Return the DataFrame partitioned for writing, and the maximum number of rows per file."""
    max_data_bytes = (
        math.floor(target_bytes * _SIZE_TOLERANCE_FACTOR) - size.header_bytes
    )
    safe_rows_per_file = max(
        1,
        min(size.rows_per_file(target_bytes), max_data_bytes // size.longest_row_bytes),
    )
    max_files = math.ceil(_FILE_COUNT_TOLERANCE_FACTOR * size.data_bytes / target_bytes)
    spare_files = max_files - math.ceil(size.rows / safe_rows_per_file)
    if spare_files >= 0:
        # No shuffle is needed. Each task writes one undersized file, so cap the number of tasks.
        coalesced_df = df.coalesce(spare_files + 1)
        # Spark writes a file for the first partition even if it is empty.
        if not coalesced_df.filter("spark_partition_id() = 0").isEmpty():
            return coalesced_df, safe_rows_per_file
    # Round-robin repartitioning evens out file sizes when row sizes vary widely.
    rows_per_file = size.rows_per_file(target_bytes)
    max_rows_per_file = max(1, math.floor(max_data_bytes / size.mean_row_bytes))
    return df.repartition(math.ceil(size.rows / rows_per_file)), max_rows_per_file


def write_sized_csv(
    df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write CSV files of about ``target_bytes``; return each non-empty file's row count and size."""
    size = measure_csv(df)
    partitioned_df, rows_per_file = (
        _partition_for_file_size(df, size, target_bytes) if size.rows else (df, 0)
    )
    written_df = write_csv(partitioned_df, path, rows_per_file).selectExpr(
        "_metadata.file_name AS file_name", "_metadata.file_size AS file_size"
    )
    return aggregate(
        written_df,
        ["file_name"],
        {"row_count": "count(*)", "size_bytes": "max(file_size)"},
    )
