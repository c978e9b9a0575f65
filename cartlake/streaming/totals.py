"""Incremental aggregates grouped by a label that is looked up by key in a static table.

The stream itself only deduplicates. Each micro-batch of new rows is then aggregated by key and joined as a regular
batch job, because a streaming join would send a hot order or customer key to a single task. Subtotals for keys
missing from the static table are stored under the key and reassigned to their label once a load supplies it.

The static tables default to the lake's Gold tables, which contain only data that passed the quality gate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.money import to_money_sql, sum_rounded_amounts
from cartlake.functions.times import hour_start, year_month
from cartlake.operators.cleaning import nan_as_null, standardize, trim_text
from cartlake.operators.frames import replace_columns, union_all, drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.plans import star
from cartlake.schemas import PURCHASED_AT
from cartlake.scratch import materialize, temporary_folder
from cartlake.sources import files
from cartlake.sources.lake import GOLD, Lake
from cartlake.sources.releases import open_lake
from cartlake.streaming.plumbing import (
    BATCH_ID_COLUMN,
    AVAILABLE_NOW_TRIGGER,
    MergeOnReadTable,
    Trigger,
    deduplicate_stream,
    start_foreach_batch,
)
from cartlake.streaming.standing import (
    BucketedCopy,
    StaticTableLoader,
    get_table_fingerprint,
)


@dataclass(frozen=True)
class _EnrichedAggregateTable:
    """A Gold table of ``sums`` (Spark SQL aggregates, the last being a row count) grouped by ``groups`` and ``label``.

    ``key`` is null except in unmatched rows, whose label lookup is still pending.
    """

    lake: Lake
    table: str
    key: str
    label: str
    groups: Sequence[str]
    sums: Mapping[str, str]
    labels: StaticTableLoader

    def add(
        self, subtotals_df: DataFrame, batch_id: int, lookup_copy: BucketedCopy
    ) -> None:
        """Enrich and store a batch's per-key subtotals, retrying unmatched keys if the static table has changed."""
        if self._live().holds(batch_id):
            return
        version = lookup_copy.refresh()
        has_changed = version != self._last_tried()
        retry_dfs = [self._waiting()] if batch_id and has_changed else []
        with temporary_folder(self.lake.spark) as temp_dir:
            pending_df = materialize(union_all([subtotals_df, *retry_dfs]), temp_dir)
            changes_df = self._labelled(pending_df, lookup_copy.rows_for(pending_df))
            for unmatched_df in retry_dfs:
                retractions_df = replace_columns(
                    unmatched_df, {name: f"-{name}" for name in self.sums}
                )
                changes_df = changes_df.unionByName(
                    retractions_df, allowMissingColumns=True
                )
            self._live().store(
                self._added_up(changes_df.withColumn(BATCH_ID_COLUMN, lit(batch_id))),
                batch_id,
            )
        if has_changed:
            files.touch(self.lake.spark, f"{self._trials}/{batch_id:020}-{version}")

    def read(self) -> DataFrame:
        """Read the totals, applying any labels loaded since the last batch."""
        totals_df = self._live().read()
        labels_df = self.labels()
        if get_table_fingerprint(labels_df) == self._last_tried():
            return totals_df
        return totals_df.where(isnull(self.key)).unionByName(
            self._labelled(self._waiting(), labels_df)
        )

    def new_copy(self) -> BucketedCopy:
        return BucketedCopy(
            self.labels, self.key, self.lake.path("_lookups", self.table)
        )

    def _live(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.lake, GOLD, self.table, self._added_up)

    def _added_up(self, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{agg_sql} AS {name}") for name, agg_sql in self.sums.items()
        ]
        totals_df = changes_df.groupBy(self.key, self.label, *self.groups).agg(
            *agg_exprs, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )
        return totals_df.where(f"{list(self.sums)[-1]} != 0")

    def _waiting(self) -> DataFrame:
        return drop_null_keys(self._live().read(), self.key).drop(self.label)

    def _labelled(self, subtotals_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            subtotals_df,
            labels_df.withColumn("_known", lit(True)),
            self.key,
            [self.key, *self.groups][-1],
        )
        return replace_columns(
            joined_df, {self.key: f"IF(_known, NULL, {self.key})"}
        ).drop("_known")

    @property
    def _trials(self) -> str:
        return f"{self.lake.path(GOLD, self.table)}/_tried"

    def _last_tried(self) -> str | None:
        """Return the static table version that all unmatched keys were last checked against."""
        markers = files.list_entries(self.lake.spark, self._trials)
        return markers[-1].name.partition("-")[2] if markers else None


def _read_gold_table(lake: Lake, table: str) -> DataFrame:
    return open_lake(lake.spark, lake.root).read(GOLD, table)


def _monthly_revenue_table(
    lake: Lake, load_orders: StaticTableLoader | None
) -> _EnrichedAggregateTable:
    def load_order_months() -> DataFrame:
        orders_df, purchase_col = (
            (load_orders(), PURCHASED_AT)
            if load_orders
            else (_read_gold_table(lake, star.FACT), "data_pedido")
        )
        return orders_df.select("order_id", year_month(purchase_col).alias("ano_mes"))

    sums = {
        "receita": to_money_sql("sum(receita)"),
        "payment_count": "sum(payment_count)",
    }
    return _EnrichedAggregateTable(
        lake, "live_monthly_revenue", "order_id", "ano_mes", [], sums, load_order_months
    )


def track_monthly_revenue(
    lake: Lake,
    payments_df: DataFrame,
    load_orders: StaticTableLoader | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate distinct payments by their order's purchase month. ``load_orders`` must return one row per ID."""
    totals = _monthly_revenue_table(lake, load_orders)
    lookup_copy = totals.new_copy()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revenue = sum_rounded_amounts("payment_value").alias("receita")
        totals.add(
            batch_df.groupBy("order_id").agg(
                revenue, count("*").alias("payment_count")
            ),
            batch_id,
            lookup_copy,
        )

    new_payments_df = deduplicate_stream(
        nan_as_null(drop_null_keys(payments_df, "order_id"))
    ).select("order_id", "payment_value")
    return start_foreach_batch(
        trim_text(new_payments_df), lake, GOLD, totals.table, trigger, process_batch
    )


def live_monthly_revenue(
    lake: Lake, load_orders: StaticTableLoader | None = None
) -> DataFrame:
    """Return revenue and payment count per purchase month as of the last committed batch, for orders loaded so far."""
    by_month = (
        _monthly_revenue_table(lake, load_orders)
        .read()
        .where("order_id IS NULL")
        .groupBy("ano_mes")
    )
    return by_month.agg(
        F.sum("receita").cast("double").alias("receita"),
        F.sum("payment_count").alias("payment_count"),
    )


def _hourly_orders_table(
    lake: Lake, load_customers: StaticTableLoader | None
) -> _EnrichedAggregateTable:
    def load_customer_states() -> DataFrame:
        return (
            load_customers()
            if load_customers
            else _read_gold_table(lake, star.CUSTOMERS)
        ).select("customer_id", "customer_state")

    sums = {"order_count": "sum(order_count)"}
    return _EnrichedAggregateTable(
        lake,
        "live_hourly_orders",
        "customer_id",
        "customer_state",
        ["hour_start"],
        sums,
        load_customer_states,
    )


def track_hourly_orders(
    lake: Lake,
    orders_df: DataFrame,
    load_customers: StaticTableLoader | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count distinct purchases by event-time hour, however late. ``load_customers`` must return one row per ID."""
    totals = _hourly_orders_table(lake, load_customers)
    lookup_copy = totals.new_copy()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_customer_hour = batch_df.groupBy(
            "customer_id", hour_start(PURCHASED_AT).alias("hour_start")
        )
        totals.add(
            by_customer_hour.agg(count("*").alias("order_count")), batch_id, lookup_copy
        )

    purchases_df = standardize(
        orders_df.select("order_id", "customer_id", PURCHASED_AT), [PURCHASED_AT]
    )
    new_purchases_df = deduplicate_stream(
        drop_null_keys(purchases_df, "order_id", PURCHASED_AT)
    ).drop("order_id")
    return start_foreach_batch(
        new_purchases_df, lake, GOLD, totals.table, trigger, process_batch
    )


def live_hourly_orders(
    lake: Lake, load_customers: StaticTableLoader | None = None
) -> DataFrame:
    """Return order counts by purchase hour and state as of the last committed batch. Unmatched customers get a null state."""
    by_hour_state = (
        _hourly_orders_table(lake, load_customers)
        .read()
        .groupBy("hour_start", "customer_state")
    )
    return by_hour_state.agg(F.sum("order_count").alias("order_count"))
