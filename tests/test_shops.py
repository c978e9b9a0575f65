"""Jobs over archived shop files match a plain Python reference that reads one file at a time."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from cartlake.schemas import EXPORT_SCHEMAS
from cartlake.shops import columns, history, scans, verdicts
from cartlake.sources.lake import QUARANTINE
from tests.made_up import format_csv, write_export
from tests.plain_csv import read_records, get_padded_rows
from tests.support import assert_rows, assert_scalable_plan

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
REQUIRED_TABLES = ("orders", "customers", "order_items", "payments", "products")


class Snapshot(NamedTuple):
    folder: str
    table: str
    landed_at: datetime
    file_id: int
    header: list[str]
    records: list[tuple]

    @property
    def names(self) -> list[str]:
        return [re.sub("[ -]", "_", field.strip().lower()) for field in self.header]

    def field(self, record: tuple, name: str) -> str | None:
        return record[self.names.index(name)] if name in self.names else None


def read_archived_files(export_dir: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/csv_exports.parquet").to_pylist()


@pytest.fixture
def snapshots(any_export) -> list[Snapshot]:
    """Return the well-formed table files, sorted oldest first within each shop and table."""
    return sorted(
        Snapshot(
            file["folder"],
            file["file_name"][:-4],
            file["landed_at"],
            file["file_id"],
            parsed[0],
            get_padded_rows(parsed),
        )
        for file in read_archived_files(any_export)
        if re.fullmatch(r"[^/]*\.csv", file["file_name"])
        and (parsed := read_records(file["content"]))
    )


def group_snapshots(snapshots):
    return [
        list(files)
        for _, files in groupby(snapshots, key=lambda file: (file.folder, file.table))
    ]


def integer(field):
    return (
        int(field)
        if field
        and re.fullmatch(" *[+-]?[0-9]+ *", field)
        and -(2**63) <= int(field) < 2**63
        else None
    )


def strip_field(field):
    return field and field.strip()


def check(result, expected):
    assert_scalable_plan(result)
    assert_rows(result, expected)


def test_review_columns_are_resolved_by_name(spark, any_export, snapshots):
    expected = []
    for file in (file for file in snapshots if file.table == "reviews"):
        for record_no, record in enumerate(file.records, 1):
            review_id, order_id, score, message, created_at = (
                file.field(record, name) for name in scans.REVIEW_COLUMNS
            )
            expected.append(
                (
                    file.file_id,
                    record_no,
                    review_id,
                    order_id,
                    integer(score),
                    message,
                    created_at,
                )
            )
    check(scans.csv_review_scan(spark, any_export), expected)


def test_unions_products_and_quarantines_files_without_key_column(
    spark, any_export, snapshots, lake
):
    schema_columns = list(EXPORT_SCHEMAS["products"])
    expected = []
    product_files = [file for file in snapshots if file.table == "products"]
    for file in (file for file in product_files if "product_id" in file.names):
        for record_no, record in enumerate(file.records, 1):
            fields = [strip_field(file.field(record, name)) for name in schema_columns]
            matched_count = len(set(schema_columns) & set(file.names))
            expected.append(
                (
                    file.file_id,
                    record_no,
                    *fields[:2],
                    *map(integer, fields[2:]),
                    matched_count,
                )
            )
    check(scans.product_schema_union(spark, any_export, lake.root), expected)
    quarantined_ids = [
        (file.file_id,) for file in product_files if "product_id" not in file.names
    ]
    assert_rows(
        lake.read(QUARANTINE, "product_files").select("file_id"), quarantined_ids
    )


def infer_column_type(values):
    if values and all(integer(value) is not None for value in values):
        return "bigint"
    if all(map(DECIMAL_PATTERN.fullmatch, values)):
        return "double"
    return (
        "boolean"
        if all(value.lower() in ("true", "false") for value in values)
        else "string"
    )


def test_types_are_inferred_per_file_and_column(spark, any_export, snapshots):
    expected = []
    for file in snapshots:
        for position, name in enumerate(file.header):
            values = [
                record[position]
                for record in file.records
                if record[position] is not None
            ]
            data_type = infer_column_type(values) if file.records else "string"
            expected.append(
                (
                    file.file_id,
                    position + 1,
                    name,
                    data_type,
                    len(file.records) - len(values),
                )
            )
    check(columns.csv_type_inference(spark, any_export), expected)


def test_names_are_normalized_and_collisions_flagged(spark, any_export, snapshots):
    expected = [
        (file.file_id, position, raw_name, name, file.names.count(name) > 1)
        for file in snapshots
        for position, (raw_name, name) in enumerate(zip(file.header, file.names), 1)
    ]
    check(columns.column_name_normalization(spark, any_export), expected)


def test_selects_latest_snapshot_per_table(spark, any_export, snapshots):
    expected = [
        (
            latest.folder,
            latest.table,
            len(older) + 1,
            latest.file_id,
            f"{latest.landed_at:%Y%m%d_%H%M%S}",
        )
        + (len(latest.header), len(latest.records))
        for *older, latest in group_snapshots(snapshots)
    ]
    check(history.latest_snapshot_choice(spark, any_export), expected)


def test_detects_schema_drift_between_consecutive_snapshots(
    spark, any_export, snapshots
):
    expected = [
        (
            new.folder,
            new.table,
            new.file_id,
            old.file_id,
            name,
            "added" if name in new.names else "removed",
        )
        for files in group_snapshots(snapshots)
        for old, new in pairwise(files)
        for name in set(old.names) ^ set(new.names)
    ]
    check(history.schema_drift_report(spark, any_export), expected)


def get_expected_verdict(tables: dict[str, Snapshot]) -> tuple:
    for table in REQUIRED_TABLES:
        if table not in tables:
            return "missing_table", table, None
    for table in REQUIRED_TABLES:
        if not tables[table].records:
            return "empty_table", table, None
    required_columns = {
        "orders": "order_id",
        "customers": "customer_id",
        "products": "product_id",
        "payments": "payment_value",
    }
    for table, name in required_columns.items():
        if name not in tables[table].names:
            return "missing_column", table, None
        values = [
            strip_field(tables[table].field(record, name))
            for record in set(tables[table].records)
        ]
        if table != "payments" and len(values) > len(set(values)):
            return "repeated_key", table, len(values) - len(set(values))
    negative_count = sum(
        float(value) < 0 for value in values if DECIMAL_PATTERN.fullmatch(value or "")
    )
    return (
        ("negative_value", "payments", negative_count)
        if negative_count
        else ("passed", None, None)
    )


@pytest.fixture
def exports(any_export, snapshots) -> dict[tuple, dict[str, Snapshot]]:
    tables_by_export = {
        (file["folder"], file["landed_at"]): {}
        for file in read_archived_files(any_export)
    }
    for file in snapshots:
        tables_by_export[file.folder, file.landed_at][file.table] = file
    return tables_by_export


def test_reports_first_failed_check_per_export(spark, any_export, exports):
    expected = [
        (*export_key, *get_expected_verdict(tables))
        for export_key, tables in exports.items()
    ]
    check(verdicts.export_gate_verdicts(spark, any_export), expected)


def to_raw_rows(file: Snapshot) -> list[tuple]:
    """Return a file's distinct records as typed rows, with order IDs prefixed by export and padded to stay distinct."""
    parsers = {"string": lambda text: text, "bigint": integer}
    parsers["double"] = lambda text: (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text or "") and abs(float(text)) < 1e16
        else None
    )
    rows = []
    for index, record in enumerate(dict.fromkeys(file.records)):
        schema = EXPORT_SCHEMAS[file.table]
        row = {
            name: parsers[data_type](strip_field(file.field(record, name)))
            for name, data_type in schema.items()
        }
        if row["order_id"] is not None or file.table == "orders":
            id_suffix = "" if row["order_id"] is None else f"/{row['order_id']}"
            row["order_id"] = f"{file.folder}/{file.landed_at}{id_suffix}" + " " * index
        rows.append(tuple(row.values()))
    return rows


def test_large_file_with_large_field_is_not_truncated(spark, tmp_path):
    message = 'it said "fragile",\r\n' * 50_000
    text = format_csv(
        [
            ["review_id", "review_comment_message"],
            *[["r", "fine"]] * 100_000,
            ["last", message],
        ]
    )
    export_dir = write_export(
        tmp_path, csv_exports=[(1, "shop", datetime(2018, 1, 1), "reviews.csv", text)]
    )
    last_review_df = scans.csv_review_scan(spark, export_dir).where(
        "review_id = 'last'"
    )
    assert_rows(
        last_review_df.select("record_no", "review_comment_message"),
        [(100_001, message)],
    )
