"""Test column expressions on edge cases where they differ from the Spark built-ins."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr, struct

from cartlake.functions import geo, money, text, times
from cartlake.operators.cleaning import parse_timestamps
from tests.made_up import MALFORMED_TIMESTAMPS
from tests.support import settings

pytestmark = pytest.mark.usefixtures("foreign_session")


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_trim_removes_exactly_unicode_whitespace(spark):
    padded = [
        f"{character}a{character}b{character}"
        for character in text.WHITESPACE + "\u200b\ufeff\x00"
    ]
    assert len(text.WHITESPACE) == 29
    assert evaluate(spark, text.trim_whitespace("t"), zip(padded), "t string") == [
        value.strip() for value in padded
    ]


def test_name_normalization_matches_in_python_and_spark(spark):
    names = ["A - b", "\tORDER ID\u00a0", "Observação-LOJA", "", "a.b"]
    expected = ["a___b", "order_id", "observação_loja", "", "a.b"]
    assert list(map(text.normalize_name, names)) == expected
    assert (
        evaluate(spark, expr(text.normalize_name_sql("t")), zip(names), "t string")
        == expected
    )


def test_parse_timestamp_accepts_only_valid_dates_and_datetimes(spark):
    valid = {
        " 2016-02-29\n": datetime(2016, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    parsed = evaluate(
        spark,
        expr(times.parse_timestamp_sql("t")),
        zip([*valid, *MALFORMED_TIMESTAMPS]),
        "t string",
    )
    assert parsed == [*valid.values(), *[None] * len(MALFORMED_TIMESTAMPS)]


def test_parse_timestamps_supports_per_column_formats(spark):
    values = [
        " 04/11/2018 00:30\t",
        "30/02/2018 10:00",
        "04/11/2018 00:30 or so",
        "4/11/2018 0:30",
        "2018-11-04",
        None,
    ]
    df = spark.createDataFrame(zip(values, values), "own string, usual string")
    parsed = parse_timestamps(
        df, {"own": "dd/MM/yyyy HH:mm", "usual": None, "absent": "yyyy"}
    ).collect()
    assert [row.own for row in parsed] == [datetime(2018, 11, 4, 0, 30), *[None] * 5]
    assert [row.usual for row in parsed] == [*[None] * 4, datetime(2018, 11, 4), None]


@pytest.mark.parametrize(
    ("start", "hours", "days"),
    [
        (datetime(2018, 1, 1, 23), 2, 0),
        (datetime(2018, 1, 1, 23), -1, -1),
        (datetime(2018, 11, 3, 12), 24, 1),
    ],
)
def test_elapsed_days_floors_to_24_hour_periods(spark, start, hours, days):
    rows = [(start, start + timedelta(hours=hours))]
    assert evaluate(
        spark, times.elapsed_days("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz"
    ) == [days]


def test_timestamp_formatting_and_truncation_ignore_dst_gap(spark):
    expression = struct(
        times.format_run_timestamp_column("t"),
        times.hour_start("t"),
        times.year_month("t"),
    )
    [actual] = evaluate(
        spark, expression, [(datetime(2018, 11, 4, 0, 30, 5),)], "t timestamp_ntz"
    )
    assert tuple(actual) == ("20181104_003005", datetime(2018, 11, 4), "2018-11")


def test_current_run_timestamp_is_utc(spark):
    (run_timestamp,) = spark.range(1).select(times.current_run_timestamp()).first()
    parsed = datetime.strptime(run_timestamp, "%Y%m%d_%H%M%S").replace(
        tzinfo=timezone.utc
    )
    assert abs(parsed - datetime.now(timezone.utc)) < timedelta(minutes=5)


def test_weekday_count_increments_monday_through_friday(spark):
    days = [date(2018, 12, 20) + timedelta(days=offset) for offset in range(22)]
    counts = evaluate(spark, times.count_weekdays_through("d"), zip(days), "d date")
    assert [after - before for before, after in zip(counts, counts[1:])] == [
        day.weekday() < 5 for day in days[1:]
    ]


def test_amounts_are_rounded_before_summing(spark):
    total = money.sum_rounded_amounts("m")
    assert evaluate(spark, total, zip([0.125, 0.125, -0.375, None]), "m double") == [
        Decimal("-0.12")
    ]
    assert evaluate(spark, total, [(None,)], "m double") == [0]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "amounts", [[1.0, 1e17], [9e15] * 2, [9.223372036854776e15] * 20]
)
def test_amount_or_total_overflow_raises(spark, ansi, amounts):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit"
    ):
        evaluate(spark, money.sum_rounded_amounts("m"), zip(amounts), "m double")


def test_to_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    amounts = [1.005, -2.675, 0.1 + 0.2, 1e13, 99999999999999.9, 5e-324]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 13), rng.randint(0, 4))
        for _ in range(3000)
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))
        for amount in amounts
    ]
    assert (
        evaluate(spark, expr(money.to_cents_sql("m")), zip(amounts), "m double")
        == expected
    )


def test_ratios_round_half_away_from_zero(spark):
    cases = [
        ("2.01", 2),
        ("-2.01", 2),
        ("10049999999.99", 10**10),
        ("-0.01", 3),
        ("5", 0),
    ]
    rows = [(Decimal(amount), count) for amount, count in cases]
    ratios = evaluate(
        spark,
        expr(money.rounded_ratio_sql("a", "n")),
        rows,
        "a decimal(28,2), n bigint",
    )
    assert list(map(repr, ratios)) == ["1.01", "-1.01", "1.0", "0.0", "None"]


def test_haversine_handles_zero_distance_antimeridian_antipodes_and_nulls(spark):
    rows = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 0.0, -12.0, 180.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances = evaluate(
        spark, geo.haversine_km(*"abcd"), rows, "a double, b double, c double, d double"
    )
    assert distances == [
        0,
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-2),
        None,
    ]
