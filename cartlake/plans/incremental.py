"""Upsert batches of changed orders into Silver orders and the Gold fact table without a full reload.

Both tables are partitioned by purchase month. Changes mostly affect recent orders, so a batch reads and rewrites
only a few partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cartlake.functions.times import year_month
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.sizing import null_safe_isin
from cartlake.plans import gold, star
from cartlake.quality import gate
from cartlake.schemas import LINE_NO, ORDER_COLUMNS, ORDER_TIMES, PURCHASED_AT
from cartlake.scratch import materialize, temporary_folder
from cartlake.sources import files
from cartlake.sources.lake import GOLD, SILVER, Lake
from cartlake.sources.merge_table import MergeTable, Partitions
from cartlake.sources.tables import SilverTables, Tables, open_tables

MONTH = "purchase_month"
NEWEST_FIRST = f"exported_at DESC NULLS LAST, {LINE_NO}"

# Salt column for each child table. Its value varies across the rows of a single order.
SALT_COLUMNS = {
    "order_items": LINE_NO,
    "payments": "payment_value",
    "reviews": "review_id",
}


def update_version() -> Column:
    """Return the version sort key: latest batch ranks highest, then lowest line number. The full export ranks lowest."""
    return expr(f"struct(exported_at, -{LINE_NO} AS earliness)")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each order from standardized updates."""
    return first_per_key(
        drop_null_keys(updates_df, "order_id"), "order_id", NEWEST_FIRST
    )


def split_into_batches(updates_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into batches in arrival order, so an interruption loses only one batch of work."""
    min_line, max_line = updates_df.agg(F.min(LINE_NO), F.max(LINE_NO)).first()
    if min_line is not None:
        batch_size = (max_line - min_line) // num_batches + 1
        for start in range(min_line, max_line + 1, batch_size):
            yield updates_df.where(
                col(LINE_NO).between(start, min(start + batch_size - 1, max_line))
            )


def _with_merge_metadata(orders_df: DataFrame) -> DataFrame:
    """Add the purchase month, and missing timestamp columns as null. A null ``exported_at`` means never updated."""
    missing_columns = [
        name for name in (*ORDER_TIMES, "exported_at") if name not in orders_df.columns
    ]
    aligned_df = orders_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("timestamp_ntz"))
    )
    return aligned_df.withColumn(MONTH, year_month(PURCHASED_AT))


class CurrentOrders:
    """The Silver ``orders`` table, holding the latest version of each order."""

    def __init__(self, lake: Lake):
        self.table = MergeTable(
            lake.spark, lake.path(SILVER, "orders"), "order_id", MONTH, update_version()
        )

    def create(self, orders_df: DataFrame) -> None:
        """Initialize the table from a full export with one row per order ID, keeping all columns."""
        self.table.create(_with_merge_metadata(orders_df))

    def apply(self, updates_df: DataFrame) -> Partitions:
        """Upsert one batch of standardized updates and return the rewritten month partitions."""
        return self.table.merge(_with_merge_metadata(get_latest_updates(updates_df)))

    def read(self) -> DataFrame:
        return self.table.read().select(*ORDER_COLUMNS, "exported_at")


class CurrentFact:
    """The Gold ``fato_pedidos`` table, kept equivalent to a full rebuild from the latest version of each order.

    If the lake has a date dimension, it is kept in sync with the fact table.
    """

    def __init__(self, lake: Lake, tables: Tables):
        self.lake, self.tables = lake, tables
        path = lake.path(GOLD, star.FACT)
        self.table = MergeTable(
            lake.spark, path, "order_id", MONTH, update_version(), self._replace_dates
        )

    def create(self, rollups: Iterable[DataFrame] | None = None) -> None:
        """Initialize the table from all orders, using ``rollups`` or else aggregating the child tables."""
        orders_df = first_per_key(self.tables.standardized("orders"), "order_id")
        joined_df = star.join_rollups(
            self._own_columns(orders_df),
            *(rollups or gold.build_order_rollups(self.tables)),
        )
        self.table.create(
            joined_df.select(*star.FACT_COLUMNS, "exported_at", LINE_NO, MONTH)
        )

    def apply(self, updates_df: DataFrame) -> Partitions:
        """Upsert one batch and return the rewritten month partitions. Child tables are read only for new orders."""
        with temporary_folder(self.lake.spark) as scratch_folder:

            def with_rollups(new_df: DataFrame) -> DataFrame:
                return star.join_rollups(
                    new_df,
                    *self._rollups(
                        gold.ROLLUPS, new_df.select("order_id"), scratch_folder
                    ),
                )

            return self.table.merge(
                self._own_columns(get_latest_updates(updates_df)), with_rollups
            )

    def recount(self, child_tables: Iterable[str], order_ids: DataFrame) -> Partitions:
        """Recompute the rollups of ``child_tables`` for ``order_ids``, which must be distinct."""
        with temporary_folder(self.lake.spark) as scratch_folder:
            order_ids = materialize(order_ids, scratch_folder)
            return self.table.amend(
                star.join_rollups(
                    order_ids, *self._rollups(child_tables, order_ids, scratch_folder)
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*star.FACT_COLUMNS)

    def _rollups(
        self, child_tables: Iterable[str], order_ids: DataFrame, scratch_folder: str
    ) -> list[DataFrame]:
        """Build the rollups to join to ``order_ids``. The results may also include other orders."""
        salt_columns = {table: SALT_COLUMNS[table] for table in child_tables}
        child_dfs = self.tables.cleaned_around(salt_columns, order_ids, scratch_folder)
        return [gold.ROLLUPS[table](df) for table, df in child_dfs.items()]

    @staticmethod
    def _own_columns(orders_df: DataFrame) -> DataFrame:
        """Return the fact columns derived from the order row alone, plus the merge metadata."""
        order_columns = [
            name for name in star.FACT_COLUMNS if name not in star.ROLLUP_COLUMNS
        ]
        return star.with_order_measures(_with_merge_metadata(orders_df)).select(
            *order_columns, "exported_at", LINE_NO, MONTH
        )

    def _replace_dates(self, months: Partitions) -> None:
        """Refresh the date dimension for ``months``, or rebuild it fully if the previous write was incomplete."""
        spark = self.lake.spark
        path = self.lake.path(GOLD, star.DATES)
        if not files.exists(spark, path):
            return
        dates_df = self.table.read().selectExpr(f"data_pedido AS {PURCHASED_AT}", MONTH)
        if files.is_complete(spark, path):
            unchanged_df = (
                self.lake.read(GOLD, star.DATES)
                .where(~null_safe_isin("ano_mes", months))
                .select("data", "ano_mes")
            )
            dates_df = dates_df.where(null_safe_isin(MONTH, months)).union(unchanged_df)
        with temporary_folder(spark) as scratch_folder:
            self.lake.replace(
                GOLD,
                star.DATES,
                materialize(star.build_dates(dates_df), scratch_folder),
            )


def prepare_for_batches(lake: Lake, rules: gate.Rules) -> None:
    """Ensure Silver has been promoted to Gold, so batches never build on a load that failed the quality gate.

    The first batch after a full refresh also rewrites the orders and fact tables once to partition them by month.
    """
    if not gold.is_gold_current(lake):
        gate.enforce(lake, rules)
        gold.promote_silver_to_gold(lake)
    orders = CurrentOrders(lake)
    fact = CurrentFact(lake, SilverTables(lake))
    with temporary_folder(lake.spark) as scratch_folder:
        if not orders.table.exists():
            orders.create(
                materialize(
                    first_per_key(lake.read(SILVER, "orders"), "order_id"),
                    scratch_folder,
                )
            )
        if not fact.table.exists():
            fact.create(
                [
                    materialize(
                        lake.read(GOLD, star.FACT).select(
                            "order_id", *star.ROLLUP_COLUMNS
                        ),
                        scratch_folder,
                    )
                ]
            )
    gold.mark_silver_promoted(lake)


def apply_updates(
    lake: Lake, updates_df: DataFrame, rules: gate.Rules = gate.MARKETPLACE_RULES
) -> Partitions:
    """Upsert standardized updates into a refreshed lake's orders, fact and date tables. Return the rewritten months.

    If the batch or the stored Silver data fails the quality gate, nothing is changed.
    """
    with temporary_folder(lake.spark) as scratch_folder:
        latest_df = materialize(get_latest_updates(updates_df), scratch_folder)
        gate.enforce_on_batch(lake.spark, {"orders": latest_df}, rules)
        prepare_for_batches(lake, rules)
        CurrentOrders(lake).apply(latest_df)
        return CurrentFact(lake, SilverTables(lake)).apply(latest_df)


def order_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the exported orders to Silver, upsert the backlog of updates in batches and return the table."""
    tables = open_tables(spark, data_dir, "orders", "order_updates")
    orders = CurrentOrders(Lake(spark, lake_root))
    orders.create(tables.entities("orders"))
    for batch_df in split_into_batches(tables.standardized("order_updates"), batches):
        orders.apply(batch_df)
    return orders.read()


def order_fact_incremental(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the order fact table partitioned by purchase month, apply the order updates and return the table."""
    tables = gold.open_star_inputs(spark, data_dir, *gold.FACT_INPUTS, "order_updates")
    fact = CurrentFact(Lake(spark, lake_root), tables)
    fact.create()
    fact.apply(tables.standardized("order_updates"))
    return fact.read()
