import datetime

import pytest
from pyspark.sql.functions import expr

from barframe.functions import dates
from barframe.functions.windows import Series
from barframe.operators import calendar, cleaning, quality, views
from barframe.operators.features import with_volatility
from barframe.operators.interpolation import interpolate
from barframe.operators.labels import with_label
from barframe.queries import inputs
from tests.builders import make_bar, columns, day, series, table
from tests.comparison import assert_same_rows

JANUARY_BARS = [
    make_bar(1, "2024-01-09", 10),
    make_bar(2, "2024-01-06", 99),
    make_bar(3, "2024-01-09", 77),
    make_bar(4, "2024-01-10", None),
    make_bar(5, "2024-01-10", 55),
    make_bar(6, "2024-01-11", 66, volume=0),
    make_bar(7, "2024-01-12", 16, volume=200),
    make_bar(8, "2024-01-16", 20, volume=300),
    make_bar(9, "2024-01-20", 88),
]


@pytest.fixture
def january(spark):
    return table(spark, JANUARY_BARS, "raw_bars")


def test_gaps_are_interpolated_by_row_position_between_weekday_bars(january):
    clean = columns(with_label(cleaning.clean_bars(january)))
    assert [date.day for date in clean["date"]] == [9, 10, 11, 12, 15, 16, 17, 18, 19]
    assert clean["close"] == [10, 12, 14, 16, 18, 20, 20, 20, 20]
    assert clean["adj_close"] == [10, None, None, 16, None, 20, None, None, None]
    assert clean["volume"] == [100, 0, 0, 200, 0, 300, 0, 0, 0]
    assert clean["target_up"] == [1, 1, 1, 1, 1, 0, 0, 0, 0]


def test_period_summaries_include_filled_days_and_use_period_end_date(january):
    daily_df = with_volatility(cleaning.clean_bars(january))
    weekly = columns(views.weekly_summary(daily_df))
    monthly = columns(views.monthly_summary(daily_df))
    assert weekly["date"] == [day("2024-01-14"), day("2024-01-21")]
    assert (weekly["close_first"], weekly["close_last"]) == ([10, 18], [16, 20])
    assert (weekly["close_mean"], weekly["volume_sum"]) == ([13, 19.6], [300, 300])
    assert monthly["date"] == [day("2024-01-31")]
    assert monthly["close_mean"] == pytest.approx([150 / 9])


def test_rejected_rows_are_quarantined_with_first_matching_reason(january):
    rejected = columns(quality.find_rejected_rows(january), "seq")
    assert rejected["seq"] == [2, 3, 4, 5, 6, 9]
    assert rejected["reason"] == [
        "weekend",
        "duplicate",
        "incomplete",
        "duplicate",
        "not_traded",
        "weekend",
    ]
    assert list(rejected) == [*january.columns, "reason"]


def test_single_pass_fill_matches_stepwise_fill(spark, odd_dir):
    valid_df = inputs.valid(spark, odd_dir)
    stepwise_df = calendar.drop_unpriced(
        calendar.fill_volume(interpolate(calendar.align_to_calendar(valid_df)))
    )
    assert_same_rows(
        calendar.fill_calendar(valid_df), stepwise_df.select(*valid_df.columns)
    )


def test_fill_calendar_with_last_days_returns_series_tail(january):
    tail = columns(calendar.fill_calendar(cleaning.valid_bars(january), last_days=7))
    assert tail["close"] == [14, 16, 18, 20, 20, 20, 20]


def test_parse_trading_date_ignores_time_and_offset(spark):
    expected = {
        "2024-03-08 00:00:00-05:00": day("2024-03-08"),
        "2024-03-11 00:00:00-04:00": day("2024-03-11"),
        "2024-01-02T00:00:00+08:00": day("2024-01-02"),
        "2024-02-29": day("2024-02-29"),
        "2023-02-29": None,
        "2024-3-7": None,
        "2024": None,
        " 2024-03-08": None,
    }
    df = table(spark, [(text,) for text in expected], "text STRING")
    assert (
        dict(df.select("text", dates.parse_trading_date("text")).collect()) == expected
    )


def test_business_day_numbers_are_contiguous_and_round_trip(spark):
    dates_df = spark.range(-800, 800).selectExpr("date_from_unix_date(int(id)) AS date")
    numbered = columns(
        dates_df.filter(dates.is_business_day())
        .withColumn("number", dates.business_day_number())
        .withColumn("back", dates.business_day_from_number("number"))
    )
    assert numbered["back"] == numbered["date"]
    first = numbered["number"][0]
    assert numbered["number"] == list(range(first, first + len(numbered["date"])))


def test_week_can_span_year_boundary(spark):
    df = table(spark, [(day("2024-12-31"),), (day("2025-01-05"),)], "date DATE")
    parts = columns(
        df.withColumns({**dates.calendar_parts(), "week_end": dates.week_end()})
    )
    assert parts["week_end"] == [day("2025-01-05")] * 2
    assert (parts["day_of_year"], parts["weekday"]) == ([366, 5], [1, 6])


def test_pre_epoch_timestamps_map_to_correct_date(spark):
    timestamp = datetime.datetime(
        1969, 12, 31, 23, 59, 59, 999999, tzinfo=datetime.timezone.utc
    )
    df = table(spark, [(timestamp,)], "date TIMESTAMP")
    assert columns(cleaning.with_trading_date(df))["date"] == [day("1969-12-31")]


def test_string_measures_are_cast_and_invalid_rows_are_dropped(spark):
    close_by_date = {
        "2024-01-02": "10",
        "2024-01-03": "abc",
        "2024-01-04": "NaN",
        "2024-01-05": "13",
    }
    raw_df = table(
        spark, close_by_date.items(), "date STRING, close STRING"
    ).selectExpr(
        "*",
        "'A' AS symbol",
        "date AS seq",
        "1 AS open",
        "1 AS high",
        "1 AS low",
        "'5' AS volume",
    )
    clean = columns(cleaning.clean_bars(raw_df))
    assert (clean["close"], clean["volume"]) == ([10, 11, 12, 13], [5, 0, 0, 5])


def test_single_series_requires_no_key_and_preserves_extra_columns(january):
    raw_df = january.drop("symbol").selectExpr("*", "concat('n', seq) AS `my note`")
    clean = columns(cleaning.clean_bars(raw_df, series=Series(keys=())))
    assert clean["my note"] == ["n1", None, None, "n7", None, "n8", None, None, None]


def test_arrival_order_supports_multiple_columns(january):
    raw_df = january.selectExpr("*", "IF(seq = 3, 0, 1) AS file_id")
    assert (
        columns(cleaning.clean_bars(raw_df, order=("file_id", "seq")))["close"][0] == 77
    )


def test_midnight_timestamps_east_of_utc_keep_local_trading_date(spark):
    raw_df = table(spark, series(range(1, 11)), "raw_bars")
    timestamped_df = raw_df.withColumn(
        "date", expr("timestamp(date || ' 00:00:00+08:00')")
    )
    local_df = cleaning.clean_bars(timestamped_df, time_zone="Asia/Taipei")
    assert_same_rows(local_df, cleaning.clean_bars(raw_df))
