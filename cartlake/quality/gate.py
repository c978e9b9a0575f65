"""Data quality checks that Silver must pass before Gold is built."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartlake.functions.text import quoted, text_sql
from cartlake.operators.frames import union_all
from cartlake.operators.sifting import split_duplicate_candidates
from cartlake.operators.sizing import is_broadcastable
from cartlake.scratch import temporary_folder
from cartlake.session import map_concurrently
from cartlake.sources.lake import SILVER, Lake
from cartlake.sources.tables import Export, write_silver_tables

TABLE_EXISTS = "table_exists"
MIN_ROWS = "min_rows"
COLUMN_EXISTS = "column_exists"
UNIQUE_KEY = "unique_key"
NON_NEGATIVE = "non_negative"
NOT_NULL = "not_null"


class Check(NamedTuple):
    """A single data quality check on a table or column."""

    check_name: str
    table_name: str
    column_name: str | None = None


@dataclass(frozen=True)
class Rules:
    """Constraints enforced by the quality gate. Columns are specified as (table, column) pairs."""

    required_tables: Sequence[str] = ()
    unique_keys: Sequence[tuple[str, str]] = ()
    non_negative: Sequence[tuple[str, str]] = ()
    not_null: Sequence[tuple[str, str]] = ()

    def checks(self) -> list[Check]:
        """Return all checks in failure reporting order. A column's existence is checked before its values."""
        checks = [
            Check(name, table)
            for name in (TABLE_EXISTS, MIN_ROWS)
            for table in self.required_tables
        ]
        columns_by_check = {
            UNIQUE_KEY: self.unique_keys,
            NON_NEGATIVE: self.non_negative,
            NOT_NULL: self.not_null,
        }
        for name, columns in columns_by_check.items():
            for column_ref in columns:
                checks += [Check(COLUMN_EXISTS, *column_ref), Check(name, *column_ref)]
        return checks


# The tables, keys and amounts that the star schema depends on, in check order.
MARKETPLACE_RULES = Rules(
    required_tables=("orders", "customers", "order_items", "payments", "products"),
    unique_keys=(
        ("orders", "order_id"),
        ("customers", "customer_id"),
        ("products", "product_id"),
    ),
    non_negative=(("payments", "payment_value"),),
)


class GateError(Exception):
    """Quality gate failure that holds the first failed check and its ``observed`` value."""

    def __init__(self, check: Check, observed: int | None):
        target = ".".join(filter(None, (check.table_name, check.column_name)))
        super().__init__(
            f"Check {check.check_name} failed on {target}: observed {observed}"
        )
        self.check = check
        self.observed = observed


class AbsentTableError(GateError, FileNotFoundError):
    """Raised when a required table does not exist."""


class FailedCheckError(GateError, ValueError):
    """Raised when a table exists but fails a schema or data check."""


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    checks: Sequence[Check],
    folder: str | None = None,
) -> DataFrame:
    """Return one row per check, numbered from 1, with its observed value and whether it passed.

    All checks on a table share one aggregation, which reads only the checked columns. A data check on a
    missing table or column fails with a null observed value.

    With a scratch ``folder``, key uniqueness on large tables is checked separately, using only rows with duplicate
    hashes. The folder must exist for as long as the result is read.
    """

    def get_scope(check: Check) -> tuple[str, str | None]:
        df = tables.get(check.table_name)
        is_key_check = (
            check.check_name == UNIQUE_KEY
            and df is not None
            and check.column_name in df.columns
        )
        return check.table_name, (
            check.column_name
            if folder and is_key_check and not is_broadcastable(df)
            else None
        )

    def evaluate_scope(scope: tuple[str, str | None]) -> DataFrame:
        table, key = scope
        df = (
            _count_candidate_duplicates(tables[table], key, folder)
            if key
            else tables.get(table)
        )
        outcome_exprs = [
            _outcome_sql(
                check_no,
                check,
                "zeroifnull(sum(copies - 1))" if key else _observation_sql(check, df),
            )
            for check_no, check in checks_by_scope[scope].items()
        ]
        check_names = {check.check_name for check in checks_by_scope[scope].values()}
        source_df = (
            spark.range(0)
            if df is None or check_names <= {TABLE_EXISTS, COLUMN_EXISTS}
            else df
        )
        return source_df.agg(
            expr(f"array({', '.join(outcome_exprs)}) AS outcomes")
        ).selectExpr("inline(outcomes)")

    checks_by_scope: dict[tuple[str, str | None], dict[int, Check]] = {}
    for check_no, check in enumerate(checks, 1):
        checks_by_scope.setdefault(get_scope(check), {})[check_no] = check
    return union_all(map_concurrently(spark, evaluate_scope, checks_by_scope))


def _count_candidate_duplicates(df: DataFrame, key: str, folder: str) -> DataFrame:
    """Count the occurrences of each potentially duplicated key, including null."""
    _, candidate_dfs = split_duplicate_candidates(df, [key], folder)
    return union_all(
        part.groupBy(quoted(key)).count().toDF("key", "copies")
        for part in candidate_dfs
    )


def _outcome_sql(check_no: int, check: Check, metric_sql: str) -> str:
    observed = f"bigint({metric_sql})"
    passed = (
        f"{observed} = 0"
        if check.check_name in (UNIQUE_KEY, NON_NEGATIVE, NOT_NULL)
        else f"{observed} >= 1"
    )
    fields = ", ".join(
        f"{text_sql(value)} AS {field}" for field, value in check._asdict().items()
    )
    return f"struct({check_no} AS check_no, {fields}, {observed} AS observed, coalesce({passed}, false) AS passed)"


def _observation_sql(check: Check, df: DataFrame | None) -> str:
    has_column = df is not None and check.column_name in df.columns
    column = quoted(check.column_name or "")
    if check.check_name == TABLE_EXISTS:
        return str(int(df is not None))
    if check.check_name == COLUMN_EXISTS:
        return str(int(has_column))
    if check.check_name == MIN_ROWS and df is not None:
        return "count(*)"
    if check.check_name == UNIQUE_KEY and has_column:
        # Treat null as one distinct key value.
        return f"count(*) - count(DISTINCT {column}) - int(count({column}) < count(*))"
    if check.check_name == NON_NEGATIVE and has_column:
        return f"count_if(try_cast({column} AS double) < 0)"
    if check.check_name == NOT_NULL and has_column:
        return f"count_if({column} IS NULL)"
    return "NULL"


def report(
    lake: Lake,
    checks: Sequence[Check] = tuple(MARKETPLACE_RULES.checks()),
    folder: str | None = None,
) -> DataFrame:
    """Run checks on a lake's stored Silver tables without modifying them."""
    table_names = sorted({check.table_name for check in checks})
    tables = map_concurrently(
        lake.spark, lambda table: lake.read_optional(SILVER, table), table_names
    )
    return run_checks(lake.spark, dict(zip(table_names, tables)), checks, folder)


def enforce(lake: Lake, rules: Rules = MARKETPLACE_RULES) -> None:
    """Validate the Silver tables and raise a ``GateError`` for the first failure in check order, if any."""
    if checks := rules.checks():
        with temporary_folder(lake.spark) as folder:
            _raise_first_failure(report(lake, checks, folder), checks)


def enforce_on_batch(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Rules = MARKETPLACE_RULES,
) -> None:
    """Enforce only the column existence and row-level checks on a cleaned batch before it is merged."""
    batch_checks = (COLUMN_EXISTS, NON_NEGATIVE, NOT_NULL)
    if checks := [
        check
        for check in rules.checks()
        if check.table_name in tables and check.check_name in batch_checks
    ]:
        _raise_first_failure(run_checks(spark, tables, checks), checks)


def _raise_first_failure(outcomes: DataFrame, checks: Sequence[Check]) -> None:
    for outcome in sorted(outcomes.collect(), key=lambda row: row.check_no):
        if not outcome.passed:
            error_cls = (
                AbsentTableError
                if outcome.check_name == TABLE_EXISTS
                else FailedCheckError
            )
            raise error_cls(checks[outcome.check_no - 1], outcome.observed)


def quality_gate(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the export tables required by the quality gate to Silver and return all check results."""
    lake = Lake(spark, lake_root)
    export = Export(spark, data_dir)
    write_silver_tables(
        lake, export, filter(export.has, MARKETPLACE_RULES.required_tables)
    )
    return report(lake)
