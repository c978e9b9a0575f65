"""Read and parse saved API responses from the yearly holiday feed.

A response has ``response_id``, ``feed_year``, ``fetched_at``, ``api_url``, ``http_status`` and ``body``.
It is valid if its status is below 400 and its body is a well-formed JSON array of objects.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cartlake.functions.text import quoted, text_sql
from cartlake.functions.times import format_run_timestamp, format_run_timestamp_column
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import literal_rows
from cartlake.schemas import API_URL, INGESTION_TS
from cartlake.sources import files

HOLIDAY_FIELDS = ("date", "name", "type")

# A record's extra fields. Keys may differ only in case and are unbounded in number, so they go in a map, not columns.
OTHER_FIELDS = "other_fields"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_saved_response(
    spark: SparkSession,
    path: str,
    year: int,
    fetched_at: datetime,
    url: str | None = None,
) -> DataFrame:
    """Read one year's response from a JSON file into a single-row DataFrame."""
    return spark.read.text(files.literal(path), wholetext=True).selectExpr(
        "monotonically_increasing_id() AS response_id",
        f"{year:d} AS feed_year",
        f"to_timestamp_ntz('{format_run_timestamp(fetched_at)}', 'yyyyMMdd_HHmmss') AS fetched_at",
        f"{text_sql(url or path)} AS api_url",
        "200 AS http_status",
        "value AS body",
    )


def _with_parsed_objects(responses: DataFrame) -> DataFrame:
    """Parse the body into ``objects``, an array of string maps that is null if the response is invalid.

    ``from_json`` ignores trailing content after the closing bracket. To detect it, the body is parsed as
    the first element of a pair, whose second element, a digest of the body, is reached only if the body is well-formed.
    """
    sentinel_sql = "to_json(array(map('digest', md5(body))))"
    pair_sql = f"from_json('[' || body || ',' || {sentinel_sql} || ']', 'array<array<map<string, string>>>', {_STRICT_JSON_OPTIONS})"
    is_well_formed = """
        size(_pair) = 2 AND get(get(_pair, 1), 0)['digest'] = md5(body)
        AND forall(get(_pair, 0), record -> record IS NOT NULL)
    """
    parsed = responses.selectExpr(
        "*", f"IF(http_status < 400, {pair_sql}, NULL) AS _pair"
    )
    return parsed.selectExpr(
        "*", f"IF({is_well_formed}, get(_pair, 0), NULL) AS objects"
    ).drop("_pair")


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses, each with its body parsed into a ``records`` array.

    Strings are kept as is, and other values are serialized as compact JSON. Duplicate keys keep their last value.
    """
    is_last_occurrence = (
        "NOT array_contains(slice(map_keys(fields), at + 2, size(fields)), entry.key)"
    )
    deduplicated_sql = f"transform(objects, fields -> map_from_entries(filter(map_entries(fields), (entry, at) -> {is_last_occurrence})))"
    known_fields_sql = ", ".join(
        f"fields[{text_sql(name)}] AS {quoted(name)}" for name in HOLIDAY_FIELDS
    )
    other_fields_sql = f"map_filter(fields, (key, value) -> key NOT IN {HOLIDAY_FIELDS}) AS {OTHER_FIELDS}"
    records_sql = f"transform({deduplicated_sql}, fields -> struct({known_fields_sql}, {other_fields_sql})) AS records"
    return (
        _with_parsed_objects(responses)
        .where("objects IS NOT NULL")
        .selectExpr("* EXCEPT (body, objects)", records_sql)
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, each with its failure ``reason``."""
    failed = _with_parsed_objects(responses).where("objects IS NULL").drop("objects")
    return failed.selectExpr(
        "*", "IF(http_status < 400, 'malformed_body', 'http_error') AS reason"
    )


def get_latest_response_per_year(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each year."""
    return first_per_key(
        parse_valid_responses(responses),
        "feed_year",
        "fetched_at DESC, response_id DESC",
    )


def explode_feed_records(valid_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per raw record, with its position and lineage columns."""
    exploded = valid_responses.selectExpr(
        "*", "posexplode(records) AS (position, record)"
    )
    return exploded.select(
        "feed_year",
        expr("position + 1 AS record_no"),
        "record.*",
        col("api_url").alias(API_URL),
        format_run_timestamp_column("fetched_at").alias(INGESTION_TS),
    )


def explode_field_values(records: DataFrame) -> DataFrame:
    """Unpivot the output of ``explode_feed_records`` into one row per non-null field."""
    known_fields_sql = ", ".join(
        f"{text_sql(name)}, {quoted(name)}" for name in HOLIDAY_FIELDS
    )
    explode_sql = f"explode(map_concat(map({known_fields_sql}), coalesce({OTHER_FIELDS}, map()))) AS (field_name, field_value)"
    return records.selectExpr("feed_year", "record_no", explode_sql).where(
        "field_value IS NOT NULL"
    )


def empty_feed_records(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``explode_feed_records``."""
    field_types = {
        **dict.fromkeys(HOLIDAY_FIELDS, "string"),
        OTHER_FIELDS: "map<string, string>",
    }
    lineage_types = {API_URL: "string", INGESTION_TS: "string"}
    return literal_rows(
        spark,
        [],
        {"feed_year": "int", "record_no": "int", **field_types, **lineage_types},
    )
