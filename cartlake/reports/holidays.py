"""Holiday revenue and business-day delivery reports. Daily tables scale with the date range, not the data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, least, size, try_divide, when, zeroifnull

from cartlake.functions.money import to_money_or_zero
from cartlake.functions.text import concat_distinct_labels, trim_whitespace_sql
from cartlake.functions.times import parse_timestamp_sql, count_weekdays_through
from cartlake.operators.frames import drop_null_keys
from cartlake.reports.orders import daily_totals, paid_orders
from cartlake.schemas import DELIVERED_AT, PURCHASED_AT
from cartlake.sources.tables import HOLIDAYS, open_tables

BASELINE_WEEKS = 4


def holiday_dates(records: DataFrame) -> DataFrame:
    """Return one row per valid ``holiday_date`` in the feed, with its ``holiday_names``."""
    valid_records = drop_null_keys(
        records.selectExpr(
            f"date({parse_timestamp_sql('date')}) AS holiday_date", "name"
        ),
        "holiday_date",
    )
    return valid_records.groupBy("holiday_date").agg(
        concat_distinct_labels(trim_whitespace_sql("name")).alias("holiday_names")
    )


def revenue_effect(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday's revenue with the same-weekday mean of the previous four weeks, excluding holidays.

    Days without orders have no row, so the mean divides by the number of non-holiday days rather than the row count.
    """
    daily = (
        daily_totals(orders)
        .withColumnRenamed("purchase_date", "holiday_date")
        .join(holidays, "holiday_date", "full")
    )
    baseline_window = f"""(
        PARTITION BY weekday(holiday_date) ORDER BY unix_date(holiday_date)
        RANGE BETWEEN {7 * BASELINE_WEEKS} PRECEDING AND 7 PRECEDING
    )"""
    baseline_total = (
        f"zeroifnull(sum(IF(holiday_names IS NULL, revenue, 0)) OVER {baseline_window})"
    )
    baseline_days = f"{BASELINE_WEEKS} - count(holiday_names) OVER {baseline_window}"
    with_baseline = daily.select(
        "holiday_date",
        "holiday_names",
        expr("zeroifnull(order_count) AS order_count"),
        to_money_or_zero("revenue").alias("revenue"),
        expr(
            f"try_divide(double({baseline_total}), {baseline_days}) AS baseline_revenue"
        ),
    )
    return drop_null_keys(with_baseline, "holiday_names").withColumn(
        "revenue_ratio", try_divide("revenue", "baseline_revenue")
    )


def _weekday_holiday_index(holidays: DataFrame) -> Column:
    """Build a scalar subquery with the ``first`` weekday holiday and their cumulative count ``through`` each day.

    The array has one entry per day from the first weekday holiday to the last, and is sent to each task once.
    """
    weekday_holidays = holidays.where("weekday(holiday_date) < 5")
    sorted_days = weekday_holidays.selectExpr(
        "sort_array(collect_list(unix_date(holiday_date))) AS days"
    )
    cumulative_sql = "flatten(transform(days, (day, at) -> array_repeat(at + 1, coalesce(get(days, at + 1) - day, 1))))"
    return sorted_days.selectExpr(
        f"struct(get(days, 0) AS first, {cumulative_sql} AS through)"
    ).scalar()


def working_days_to_deliver(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute calendar and business days to delivery; business days are null if delivery predates the purchase.

    Business days are the difference between the cumulative business-day counts at the two dates, which
    avoids exploding each order into one row per day.
    """
    holiday_index = _weekday_holiday_index(holidays)

    def count_business_days_through(time_column: str) -> Column:
        offset = least(
            expr(f"unix_date(date({time_column}))") - holiday_index["first"],
            size(holiday_index["through"]) - 1,
        )
        return count_weekdays_through(time_column) - zeroifnull(
            get(holiday_index["through"], offset)
        )

    calendar_days = expr(f"datediff(date({DELIVERED_AT}), date({PURCHASED_AT}))")
    business_days = count_business_days_through(
        DELIVERED_AT
    ) - count_business_days_through(PURCHASED_AT)
    return drop_null_keys(orders, PURCHASED_AT, DELIVERED_AT).select(
        "order_id",
        calendar_days.alias("calendar_days"),
        when(calendar_days >= 0, business_days).cast("int").alias("business_days"),
    )


def holiday_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each holiday's revenue relative to a non-holiday baseline for the same weekday."""
    tables = open_tables(spark, data_dir, "orders", "payments", HOLIDAYS)
    return revenue_effect(paid_orders(tables), holiday_dates(tables.holidays()))


def business_day_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's delivery time in business days, excluding weekends and holidays."""
    tables = open_tables(spark, data_dir, "orders", HOLIDAYS)
    return working_days_to_deliver(
        tables.entities("orders"), holiday_dates(tables.holidays())
    )
