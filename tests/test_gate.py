"""Unit tests for the individual data quality checks."""

import pytest

from cartlake.extracts import gate_checks
from cartlake.quality import gate
from cartlake.sources.lake import SILVER
from tests.support import assert_rows

RULES = gate.Rules(
    ["stock"], unique_keys=[("stock", "sku")], non_negative=[("stock", "units")]
)


def store(lake, rows, schema="sku string, units double"):
    lake.replace(SILVER, "stock", lake.spark.createDataFrame(rows, schema))


def test_accepts_single_null_key_case_distinct_keys_and_zero_or_null_amounts(lake):
    store(lake, [(None, 0.0), ("a", None), ("A", -0.0), ("b", float("nan"))])
    gate.enforce(lake, RULES)


@pytest.mark.parametrize(
    ("rows", "check_name", "observed"),
    [
        ([], "min_rows", 0),
        ([(None, 1.0), (None, 2.0), (None, 3.0)], "unique_key", 2),
        ([("a", -0.001), ("b", -5.0)], "non_negative", 2),
        ([("a", -1.0), ("a", 1.0)], "unique_key", 1),
    ],
)
def test_raises_first_failed_check_with_observed_count(
    lake, rows, check_name, observed
):
    store(lake, rows)
    with pytest.raises(ValueError) as exc_info:
        gate.enforce(lake, RULES)
    assert (exc_info.value.check.check_name, exc_info.value.observed) == (
        check_name,
        observed,
    )


def test_missing_table_raises_file_not_found_instead_of_value_error(lake):
    with pytest.raises(FileNotFoundError) as exc_info:
        gate.enforce(lake, RULES)
    assert not isinstance(exc_info.value, ValueError)


def test_report_includes_all_checks_when_column_is_missing(lake):
    store(lake, [(1.0,)], "units double")
    assert_rows(
        gate.report(lake, RULES.checks()),
        [
            (1, "table_exists", "stock", None, 1, True),
            (2, "min_rows", "stock", None, 1, True),
            (3, "column_exists", "stock", "sku", 0, False),
            (4, "unique_key", "stock", "sku", None, False),
            (5, "column_exists", "stock", "units", 1, True),
            (6, "non_negative", "stock", "units", 0, True),
        ],
    )


@pytest.mark.parametrize("job", [gate_checks.table_checks, gate_checks.column_checks])
def test_table_and_column_checks_are_metadata_only(spark, small_export, job):
    results_df = job(spark, small_export)
    assert not results_df.inputFiles() and all(
        row.passed for row in results_df.collect()
    )
