"""Gap filling for daily series. Four-digit years span under 3.7 million days, which bounds every table here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartlake.scratch import materialize_with_metrics


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, spanning: str = "true"
) -> DataFrame:
    """Join a table with one row per date to a continuous date spine, filling the gaps with zeros.

    The spine runs from the first to the last date of the rows matching the Spark SQL predicate ``spanning``.
    """
    epoch_day_sql = f"IF({spanning}, unix_date({date_col}), NULL)"
    materialized, bounds = materialize_with_metrics(
        daily_df, first=f"min({epoch_day_sql})", last=f"max({epoch_day_sql})"
    )
    epoch_days = (
        daily_df.sparkSession.range(0)
        if bounds.first is None
        else daily_df.sparkSession.range(bounds.first, bounds.last + 1)
    )
    date_spine = epoch_days.select(expr(f"date_from_unix_date(int(id)) AS {date_col}"))
    return date_spine.join(materialized, date_col, "left").fillna(0)
