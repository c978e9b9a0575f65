"""Read CSV tables in parallel without data loss.

A table is a file ``<name>.csv``, or a folder of that name whose files are concatenated in path order.
All files must have the same header after name normalization.

Spark's CSV reader is the fastest, but it can't split a file with quoted line breaks, supports only one line
ending, and lets an unclosed quote consume the rest of a file. It is used only for small files that pass an initial
validation. All others are read line by line. Only the line-based reader reports errors, so file size affects
the choice of reader but never the result. Compressed files can expand to any size, so they never count as small.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_csv, lit, when, xxhash64

from cartlake.functions import csv_sql
from cartlake.functions.text import (
    concat_matching_labels,
    normalize_name,
    normalize_name_sql,
    quoted,
    text_sql,
)
from cartlake.functions.times import parse_timestamp_sql
from cartlake.operators.frames import union_all
from cartlake.operators.joins import lookup
from cartlake.operators.running import Slicing, running_totals
from cartlake.schemas import LINE_NO
from cartlake.scratch import materialize
from cartlake.session import get_conf_bytes
from cartlake.sources import files
from cartlake.sources.csv_lines import assemble_records

SUFFIX = ".csv"
BAD_COLUMNS, BAD_VALUE = "_bad_columns", "_bad_value"

_LINE_NO_SPLIT_STRIDE = 2**33
_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
# Validating a file as one string takes several times its size in memory, so limit it to a fraction of a split.
_WHOLE_FILES_PER_SPLIT = 4
# This many paths fit in any task or query plan. Once this many files fail validation, all files are read line by line.
_FILE_COUNT_THRESHOLD = 1000
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
# Spark's parser drops a quoted NUL. ``from_csv`` also drops a leading byte-order mark and stops at U+FFFF.
_UNSAFE_TEXT_CONDITION = "contains(value, char(0))"
_UNSAFE_FROM_CSV_CONDITION = f"{_UNSAFE_TEXT_CONDITION} OR startswith(value, '\ufeff') OR contains(value, '\uffff')"


def find_csv_tables(spark: SparkSession, folder: str) -> list[files.Entry]:
    """List the CSV tables directly under ``folder``. Raise ``FileNotFoundError`` if there are none."""
    tables = [
        entry
        for entry in files.list_entries(spark, folder)
        if entry.name.endswith(SUFFIX)
    ]
    if not tables:
        raise FileNotFoundError(f"No CSV table in {folder}")
    return tables


@dataclass(frozen=True)
class CsvRecords:
    """A table's raw string fields and ``line_no`` (``text``), with each column's expected type (``types``)."""

    text: DataFrame
    types: Mapping[str, str]

    def typed(self) -> DataFrame:
        """Cast columns to their expected types, with missing-value markers as null. Invalid values raise on evaluation."""

        def cast_sql(name: str) -> str:
            dtype, field = self.types.get(name), quoted(name)
            if dtype in (None, "string"):
                return csv_sql.null_if_missing_sql(field) if dtype else field
            error_expr = (
                f"raise_error({text_sql(f'Column {name} is not {dtype}: ')} || {field})"
            )
            return f"IF({csv_sql.null_if_missing_sql(field)} IS NULL, NULL, coalesce({_try_cast_sql(field, dtype)}, {error_expr}))"

        return self.text.selectExpr(
            *[f"{cast_sql(name)} AS {quoted(name)}" for name in self.text.columns]
        )

    def is_misfit(self) -> Column:
        """Return a predicate matching records with a value that can't be cast to its expected type."""
        return expr(" OR ".join(["false", *self._misfit_conditions().values()]))

    def misfits(self) -> DataFrame:
        """Return the raw records that fail casting, with the failing column names and the first invalid value."""
        conditions = self._misfit_conditions()
        invalid_values = [
            when(expr(condition), col(quoted(name)))
            for name, condition in conditions.items()
        ]
        error_columns = {
            BAD_COLUMNS: concat_matching_labels(conditions),
            BAD_VALUE: coalesce(*invalid_values, lit("")),
        }
        return self.text.where(self.is_misfit()).withColumns(error_columns)

    def _misfit_conditions(self) -> dict[str, str]:
        return {
            name: f"{csv_sql.null_if_missing_sql(quoted(name))} IS NOT NULL AND {_try_cast_sql(quoted(name), dtype)} IS NULL"
            for name, dtype in self.types.items()
            if dtype != "string"
        }


def read_csv_records(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    scratch_folder: str | None = None,
) -> CsvRecords:
    """Read one table, with a ``line_no`` column that preserves record order.

    ``types`` maps normalized column names to Spark types. Other column types are inferred, which costs a pass over the
    table and drops leading zeros. Malformed quoting, mismatched headers and records with more fields than the
    header raise an error rather than silently lose data.

    Small intermediate tables are written to ``scratch_folder``, which must exist for as long as the result is in use.
    """
    table = _CsvTable(spark, path, scratch_folder)
    raw_df = table.read_text()
    declared_types = {LINE_NO: "bigint", **(types or {})}
    column_types = {
        name: declared_types.get(normalize_name(name)) for name in table.names
    }
    return CsvRecords(
        raw_df,
        column_types
        | _infer_types(
            raw_df, [name for name, dtype in column_types.items() if dtype is None]
        ),
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    scratch_folder: str | None = None,
) -> DataFrame:
    """Read a table with ``read_csv_records`` and cast each column to its declared or inferred type."""
    return read_csv_records(spark, path, types, scratch_folder).typed()


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    values_df = raw_df.selectExpr(
        *[
            f"{csv_sql.null_if_missing_sql(quoted(name))} AS {quoted(name)}"
            for name in columns
        ]
    )
    record_count, *dtypes = values_df.selectExpr(
        "count(*)", *map(csv_sql.inferred_type, map(quoted, columns))
    ).first()
    return (
        dict(zip(columns, dtypes)) if record_count else dict.fromkeys(columns, "string")
    )


def _try_cast_sql(field: str, dtype: str) -> str:
    """Return SQL that casts a field to a non-string type, yielding null if the cast fails."""
    if dtype == "timestamp_ntz":
        return parse_timestamp_sql(field)
    if dtype in _INTEGER_TYPES:
        # DataFrame libraries write integers as "7.0" when the column contains nulls.
        field = rf"IF(contains({field}, '.'), regexp_replace({field}, r'\.0+\z', ''), {field})"
    return f"try_cast({field} AS {dtype})"


def _max_text_bytes_sql(path: str, length: str) -> str:
    """Return SQL for an upper bound on a file's uncompressed size in bytes."""
    return f"IF(lower({path}) RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}', {2**63 - 1}, {length})"


class _CsvTable:
    """The files and header of one table. Filters on ``_metadata`` prune files before any are opened."""

    def __init__(self, spark: SparkSession, path: str, scratch_folder: str | None):
        self.spark = spark
        self.path = path
        self.scratch_folder = scratch_folder
        split_sizes = [
            get_conf_bytes(spark, key)
            for key in (_SPLIT_SIZE_CONF, "spark.sql.files.openCostInBytes")
        ]
        self.small_file = split_sizes[0] // _WHOLE_FILES_PER_SPLIT
        self.smallest_split = max(1, min(split_sizes))

        files_df = (
            self._reader().load(files.literal(path), "binaryFile").where("length > 0")
        )
        self.listing = files_df.selectExpr(
            "path", "length", "_metadata.file_path AS _file"
        ).coalesce(spark.sparkContext.defaultParallelism)
        size_expr = _max_text_bytes_sql("path", "length")
        self.first_file, self.file_count, self.smallest, self.largest = (
            self.listing.selectExpr(
                "min(path)", "count(*)", f"min({size_expr})", f"max({size_expr})"
            ).first()
        )

        self.header, self.header_line = self._read_header()
        self.line_end = "\r\n" if self.header_line.endswith("\r") else "\n"
        self.names = _sanitize_column_names(self.header)
        self.schema = ", ".join(f"{quoted(name)} string" for name in self.names)

    def read_text(self) -> DataFrame:
        """Read all fields as strings, adding ``line_no`` unless the table already has that column."""
        is_small = (
            expr(_max_text_bytes_sql("_metadata.file_path", "_metadata.file_size"))
            <= self.small_file
        )
        unsafe_paths = (
            self._troubled_files(is_small) if self.smallest <= self.small_file else []
        )
        if self.smallest > self.small_file or len(unsafe_paths) in (
            self.file_count,
            _FILE_COUNT_THRESHOLD,
        ):
            dfs = [self._read_by_line(lit(True))]
        elif self.largest <= self.small_file and not unsafe_paths:
            dfs = [self._read_whole(lit(True))]
        else:
            use_native_reader = is_small & ~col("_metadata.file_path").isin(
                unsafe_paths
            )
            dfs = [
                self._read_whole(use_native_reader),
                self._read_by_line(~use_native_reader),
            ]
        records_df = union_all(dfs)
        columns = list(map(quoted, self.names))
        if LINE_NO in map(normalize_name, self.names):
            return records_df.select(columns)
        return self._in_table_order(records_df).selectExpr(
            *columns, f"_position AS {LINE_NO}"
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _read_header(self) -> tuple[list[str], str]:
        """Return the first file's header fields and the header's last line, fetching lines until it is complete."""
        line = ""

        def iter_lines() -> Iterator[str]:
            nonlocal line
            lines_df, fetched_count = (
                self.spark.read.text(files.literal(self.first_file), lineSep="\n"),
                0,
            )
            while batch := lines_df.head(16 * fetched_count + 1)[fetched_count:]:
                fetched_count += len(batch)
                for (line,) in batch:
                    yield line + "\n"

        try:
            header = self.file_count and next(
                filter(None, csv.reader(iter_lines())), None
            )
        except csv.Error as error:
            raise ValueError(
                f"CSV table {self.path} has no header that can be read"
            ) from error
        if not header:
            raise ValueError(f"CSV table {self.path} has no header")
        return header, line

    def _is_the_header(self, record: str) -> str:
        """Return SQL that checks whether a file's first record matches the table header after name normalization."""
        actual = csv_sql.fields(record)
        expected = f"array({', '.join(map(text_sql, self.header))})"
        return " = ".join(
            f"transform({fields}, name -> {normalize_name_sql('name')})"
            for fields in (actual, expected)
        )

    def _troubled_files(self, file_filter: Column) -> list[str]:
        """Return the paths of up to ``_FILE_COUNT_THRESHOLD`` files that Spark's CSV reader might misparse."""
        is_well_formed = csv_sql.is_well_formed_sql(
            "value", len(self.names), self.line_end
        )
        is_safe = f"{is_well_formed} AND NOT {_UNSAFE_TEXT_CONDITION} AND {self._is_the_header(csv_sql.first_record_sql('value'))}"
        contents_df = (
            self._reader()
            .text(files.literal(self.path), wholetext=True)
            .where(file_filter)
        )
        unsafe_df = contents_df.where(f"NOT ({is_safe})").select("_metadata.file_path")
        return [
            path
            for (path,) in unsafe_df.orderBy("file_path").take(_FILE_COUNT_THRESHOLD)
        ]

    def _read_whole(self, file_filter: Column) -> DataFrame:
        df = self._reader().csv(
            files.literal(self.path),
            schema=self.schema,
            header=True,
            multiLine=True,
            lineSep=self.line_end,
            escape='"',
        )
        return self._located(df.where(file_filter)).drop("_split")

    def _read_by_line(self, file_filter: Column) -> DataFrame:
        lines_df = self._located(
            self._reader()
            .text(files.literal(self.path), lineSep="\n")
            .where(file_filter)
        )
        is_safe_data_line = (col("value") != self.header_line) & ~expr(
            _UNSAFE_FROM_CSV_CONDITION
        )
        is_standalone = is_safe_data_line & expr(
            csv_sql.is_standalone_record_sql("value", len(self.names))
        )
        standalone_df, assembled_df = assemble_records(
            _with_fixed_splits(lines_df), is_standalone, self.scratch_folder
        )
        parsed_df = standalone_df.withColumn(
            "fields", from_csv("value", self.schema, {"escape": '"'})
        )
        return parsed_df.select("fields.*", "_file", "_position").union(
            self._checked_fields(assembled_df)
        )

    def _checked_fields(self, records_df: DataFrame) -> DataFrame:
        """Validate records and split them into fields, dropping headers. The first malformed record fails the read."""
        error_reason_expr = f"""
            CASE WHEN NOT {csv_sql.is_complete_record_sql("value")} THEN 'an unclosed quote or text after a closing quote'
                 WHEN is_header AND NOT {self._is_the_header("value")} THEN 'another header than the first file'
                 WHEN {csv_sql.field_count_sql("value")} > {len(self.names)} THEN 'a record longer than the header' END
        """
        error_expr = f"raise_error(format_string('%s has %s: %.200s', _file, {error_reason_expr}, value))"
        data_df = records_df.where(
            f"IF({error_reason_expr} IS NULL, NOT is_header, {error_expr})"
        )
        fields_df = data_df.selectExpr(
            f"{csv_sql.raw_fields_sql('value')} AS fields", "_file", "_position"
        )
        field_exprs = [
            f"{csv_sql.unquote_sql(f'get(fields, {index})')} AS {quoted(name)}"
            for index, name in enumerate(self.names)
        ]
        return fields_df.selectExpr(*field_exprs, "_file", "_position")

    def _located(self, scan_df: DataFrame) -> DataFrame:
        """Add each row's ``_file``, the starting byte offset of its ``_split``, and its ``_position`` in the file.

        Spark assigns file splits to tasks by size, so a task's row counter only orders rows within a split.
        """
        split_index = f"_metadata.file_block_start DIV {self.smallest_split}"
        return scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _split",
            f"{split_index} * {_LINE_NO_SPLIT_STRIDE} + monotonically_increasing_id() % {_LINE_NO_SPLIT_STRIDE} AS _position",
        )

    def _in_table_order(self, records_df: DataFrame) -> DataFrame:
        """Offset each file's positions so that they follow those of the preceding files.

        The join key is a hash of the file path, which keeps the offset table broadcastable for half a million files.
        """
        if self.file_count == 1:
            return records_df
        split_count = f"length DIV {self.smallest_split} + 1"
        slicing = (
            Slicing.RANGES if self.file_count > _FILE_COUNT_THRESHOLD else Slicing.NONE
        )
        totals_df = running_totals(
            self.listing, ["path"], {"through": split_count}, slice_by=slicing
        )
        offsets_df = totals_df.selectExpr(
            "xxhash64(_file) AS _file",
            f"(through - ({split_count})) * {_LINE_NO_SPLIT_STRIDE} AS _start",
        )
        hashed_df = records_df.withColumn("_file", xxhash64("_file"))
        joined_df = lookup(
            hashed_df,
            materialize(offsets_df, self.scratch_folder),
            "_file",
            spread_by="_position",
        )
        return joined_df.withColumn("_position", expr("_start + _position"))


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's split boundaries across evaluations without materializing the data.

    Spark recomputes splits for each query based on the available cores, which would renumber the lines.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Convert header fields to non-empty, case-insensitively unique column names, as required for Parquet."""
    names: list[str] = []
    for position, field in enumerate(header, start=1):
        name = field or f"column_{position}"
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return names
