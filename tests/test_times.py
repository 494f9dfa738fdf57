from __future__ import annotations

from datetime import date

import pytest

from sojourn.config import previous_month
from sojourn.functions import times
from sojourn.operators.report import table_name, table_name_of
from tests.builders import at, make_df


def apply_to_values(spark, column_func, data_type, values):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_func("value")).collect())


def test_parse_wall_clock_preserves_local_time(spark):
    expected = {
        "2023-04-03T10:15:30.250+0300": at("2023-04-03 10:15:30.250"),
        "2023-04-03T10:15:30.123456-0430": at("2023-04-03 10:15:30.123456"),
        "2023-04-03T10:15:30.5": at("2023-04-03 10:15:30.500"),
        "2023-03-12T02:30:00": at("2023-03-12 02:30:00"),
        "2024-02-29T00:00:00+0000": at("2024-02-29 00:00:00"),
    }
    assert (
        apply_to_values(spark, times.parse_wall_clock, "STRING", expected) == expected
    )


def test_parse_wall_clock_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "n/a",
        "2023-04-03",
        "2023-04-03 10:15:30",
        " 2023-04-03T10:15:30",
        "2023-04-03T10:15:30\n",
    ]
    inputs += [
        "2023-02-29T10:00:00",
        "2023-04-03T24:00:00",
        "2023-04-03T10:15:60",
        "0000-01-01T00:00:00",
    ]
    inputs += [
        "2023-04-03T10:15:30.",
        "2023-04-03T10:15:30.1234567",
        "2023-04-03T10:15:30Z",
        "٢٠٢٣-04-03T10:15:30",
    ]
    assert apply_to_values(
        spark, times.parse_wall_clock, "STRING", inputs
    ) == dict.fromkeys(inputs)


def test_round_to_second_rounds_half_up_across_midnight_and_before_epoch(spark):
    expected = {
        at("2023-04-03 10:00:00.499999"): at("2023-04-03 10:00:00"),
        at("2022-12-31 23:59:59.500"): at("2023-01-01 00:00:00"),
        at("2023-03-12 01:59:59.500"): at("2023-03-12 02:00:00"),
        at("1969-12-31 23:59:58.500"): at("1969-12-31 23:59:59"),
        at("1969-12-31 23:59:58.400"): at("1969-12-31 23:59:58"),
        None: None,
    }
    assert (
        apply_to_values(spark, times.round_to_second, "TIMESTAMP_NTZ", expected)
        == expected
    )


def test_format_duration_does_not_wrap_at_24_hours(spark):
    expected = {
        0: "00:00:00",
        59: "00:00:59",
        35999: "09:59:59",
        426600: "118:30:00",
        -61: "-00:01:01",
        None: None,
    }
    assert apply_to_values(spark, times.format_duration, "BIGINT", expected) == expected


def test_format_timestamp_preserves_time_in_dst_gap(spark):
    expected = {at("2023-03-12 02:30:00"): "2023-03-12 02:30:00", None: None}
    assert (
        apply_to_values(spark, times.format_timestamp, "TIMESTAMP_NTZ", expected)
        == expected
    )


def test_day_series_is_empty_for_reversed_or_open_period(spark):
    periods = [
        (at("2023-02-28 23:00"), at("2023-03-01 01:00")),
        (at("2023-03-02"), at("2023-03-01")),
        (None, at("2023-03-01")),
    ]
    series_df = make_df(
        spark, periods, "start TIMESTAMP_NTZ, stop TIMESTAMP_NTZ"
    ).select(times.day_series("start", "stop"))
    assert [row[0] for row in series_df.collect()] == [
        [date(2023, 2, 28), date(2023, 3, 1)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("as_of", "name"),
    [
        (date(2023, 5, 15), "full_result_april_2023"),
        (date(2023, 1, 1), "full_result_december_2022"),
        (date(2024, 3, 31), "full_result_february_2024"),
    ],
)
def test_table_name_uses_previous_month(spark, as_of, name):
    assert table_name(previous_month(as_of)[0]) == name
    assert apply_to_values(
        spark, lambda day: table_name_of(times.month_before(day)), "DATE", [as_of]
    ) == {as_of: name}
