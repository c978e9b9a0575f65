"""Streaming ingestion into Bronze and Silver. Tables are stored under ``streams`` so full loads never overwrite them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, url_decode
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.times import current_run_timestamp
from cartlake.operators.cleaning import nan_as_null, trim_text
from cartlake.schemas import INGESTION_TS, SOURCE_FILE
from cartlake.sources.lake import BRONZE, QUARANTINE, SILVER, Lake
from cartlake.streaming.plumbing import (
    AVAILABLE_NOW_TRIGGER,
    BatchTable,
    Trigger,
    start_append_stream,
    deduplicate_stream,
    start_foreach_batch,
)

PAYMENTS_TABLE = "streams/payments"


def ingest_to_bronze(
    lake: Lake, table: str, df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append raw incoming rows to Bronze ``streams/<table>`` with their source file and ingestion timestamp."""
    # Spark URL-encodes the file name but leaves plus signs unescaped.
    file_name = url_decode(regexp_replace("_metadata.file_name", r"\+", "%2B"))
    with_lineage = df.withColumns(
        {SOURCE_FILE: file_name, INGESTION_TS: current_run_timestamp()}
    )
    return start_append_stream(with_lineage, lake, BRONZE, f"streams/{table}", trigger)


def read_ingested_rows(lake: Lake, table: str) -> DataFrame:
    """Read the rows that ``ingest_to_bronze`` has written so far."""
    return lake.read(BRONZE, f"streams/{table}")


def get_payments_table(lake: Lake, layer: str = SILVER) -> BatchTable:
    """Return the table of payments that ``clean_payments`` accepted or, for the quarantine layer, rejected."""
    return BatchTable(lake, layer, PAYMENTS_TABLE)


def clean_payments(
    lake: Lake, payments: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate payments and append them to Silver ``streams/payments``, quarantining negative amounts."""
    is_negative = coalesce(col("payment_value") < 0, lit(False))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_payments_table(lake, QUARANTINE).store(
            batch_df.where(is_negative), batch_id
        )
        get_payments_table(lake, SILVER).store(batch_df.where(~is_negative), batch_id)

    return start_foreach_batch(
        trim_text(deduplicate_stream(nan_as_null(payments))),
        lake,
        SILVER,
        PAYMENTS_TABLE,
        trigger,
        route_batch,
    )
