"""Tests for holiday feed response validation and bronze ingestion."""

from datetime import datetime, timedelta

import pytest

from cartlake.plans import bronze
from cartlake.sources import holiday_feed
from tests.support import assert_rows

SCHEMA = "response_id bigint, fetched_at timestamp_ntz, api_url string, feed_year int, http_status int, body string"

# Synthetic response bodies, most of them intentionally malformed.
VALID_BODIES = [
    "[]",
    " [ {} ]\n",
    '[{"date": 5, "name": {"pt": "x"}, "extra": [1]}]',
    '[{"name": "a", "name": "b"}]',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    '"[]"',
    "[",
    '[{"date": "x"}',
    "[{},]",
    "[1]",
    '[{}, "x"]',
    '[{}, ""]',
    "[null]",
    "[[]]",
    "[{'date': 'x'}]",
    '[{"n": NaN}]',
    "[] x",
    "[][]",
    "[],[]",
    "[{}]]",
    "[],[{}]]",
    "<html></html>",
]


def make_responses(spark, *responses):
    start = datetime(2018, 1, 1)
    rows = [
        (i, start + timedelta(days=i), "url", *response)
        for i, response in enumerate(responses)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_well_formed_json_arrays_of_objects_are_valid(spark):
    responses = make_responses(
        spark,
        *[(2018, 200, body) for body in VALID_BODIES + MALFORMED_BODIES],
        (2018, 400, "[]")
    )
    assert_rows(
        holiday_feed.parse_valid_responses(responses).select("response_id"),
        [(n,) for n in range(len(VALID_BODIES))],
    )
    failed_df = holiday_feed.get_failed_responses(responses).select("body", "reason")
    assert_rows(
        failed_df,
        [(body, "malformed_body") for body in MALFORMED_BODIES]
        + [("[]", "http_error")],
    )


def test_bronze_ingestion_preserves_all_fields_under_original_keys(spark, lake):
    body = '[{"name": "a", "name": " b ", "Name": "c", "_api_url": 7, "at": {"x": [1, true]}, "none": null}, {}]'
    bronze.ingest_holidays(lake, make_responses(spark, (2017, 200, body)))
    bronze.ingest_holidays(
        lake, make_responses(spark, (2018, 200, '[{}, {"region": "north"}]'))
    )
    fields = [
        ("name", " b "),
        ("Name", "c"),
        ("_api_url", "7"),
        ("at", '{"x":[1,true]}'),
    ]
    expected = [(2017, 1, *field) for field in fields] + [(2018, 2, "region", "north")]
    assert_rows(
        holiday_feed.explode_field_values(bronze.read_all_holidays(lake)), expected
    )
