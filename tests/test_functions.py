from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millbook.functions.accounts import split_account
from millbook.functions.dates import (
    parse_iso_date,
    parse_legacy_date,
    get_month_bounds,
    format_month_label,
)
from millbook.functions.filters import (
    equal_to,
    is_effective_on,
    in_range,
    in_date_range,
)
from millbook.functions.money import format_dollars, extended_cost, format_thousands
from millbook.functions.rules import Rule, failed_rule_codes, error_text
from millbook.functions.text import (
    format_fixed_width,
    concat_null_as_empty,
    quote_csv_field,
    surrogate_key,
    trim_to_null,
)


@pytest.fixture
def check(spark):
    """Return a function that asserts a column expression maps each input to its expected output."""

    def assert_column_values(column, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        actual = [
            row[0]
            for row in spark.createDataFrame(inputs, schema).select(column).collect()
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_column_values


def test_parse_legacy_date(check):
    valid = {
        "01-JAN-2024": date(2024, 1, 1),
        "29-fEb-00": date(2000, 2, 29),
        "31-dec-49": date(2049, 12, 31),
        "01-Jan-50": date(1950, 1, 1),
    }
    invalid = [
        "29-FEB-23",
        "00-JAN-24",
        "1-JAN-24",
        "01-JAN-024",
        "01-ANF-24",
        "01-JAN-0000",
        "01-JAN-24\n",
        "",
        None,
    ]
    check(parse_legacy_date("v"), "v string", valid | dict.fromkeys(invalid))


def test_parse_iso_date_is_strict(check):
    invalid = ["2023-02-29", "2024-2-9", "2024", "2024-02-29 10:00", "n/a"]
    check(
        parse_iso_date("v"),
        "v string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_month_labels_and_bounds(check):
    check(format_month_label("v"), "v date", {date(2024, 5, 31): "MAY-24", None: None})
    assert get_month_bounds("feb-24") == (date(2024, 2, 1), date(2024, 2, 29))
    with pytest.raises(ValueError, match="not a month"):
        get_month_bounds("2024-02")


def test_extended_cost_preserves_nine_decimal_places_for_large_quantities(check):
    cases = {
        (Decimal("-0.001"), Decimal("0.000001")): Decimal("-0.000000001"),
        (Decimal("100000000000000000000.001"), Decimal("3.000001")): Decimal(
            "300000100000000000000.003000001"
        ),
        (None, Decimal(1)): None,
    }
    check(extended_cost("q", "c"), "q decimal(38,3), c decimal(18,6)", cases)


def test_number_formatting(check):
    amounts = [Decimal("1234.5"), Decimal("-0.25"), Decimal("0"), Decimal("0.125")]
    check(
        format_thousands("v", 2),
        "v decimal(18,6)",
        dict(zip(amounts, ["1,234.50", "-.25", ".00", ".13"])),
    )
    check(
        format_dollars("v", 2),
        "v decimal(18,6)",
        dict(zip(amounts, ["$1,234.50", "$-0.25", "$0.00", "$0.13"])),
    )


def test_text_formatting(check):
    check(trim_to_null("v"), "v string", {" a b ": "a b", "  ": None, "\t": "\t"})
    check(quote_csv_field("v"), "v string", {'say "hi"': '"say ""hi"""', None: '""'})
    check(
        concat_null_as_empty("-", "a", "b"),
        "a string, b int",
        {(None, 1): "-1", ("x", None): "x-"},
    )
    check(
        format_fixed_width({"a": 3, "b": 2}),
        "a string, b int",
        {("青磁crème", None): "青磁c  ", (None, 123): "   12"},
    )


def test_surrogate_key_distinguishes_values_shifted_across_columns(spark):
    pairs = [("1", "23"), ("12", "3"), (None, "1"), ("1", None), ("1", "23")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(surrogate_key("a", "b")).distinct().count() == 4


def test_split_account_skips_empty_segments_and_keeps_first_eight(check):
    check(
        split_account("v"),
        "v string",
        {"a..b": ["a", "b"], "1.2.3.4.5.6.7.8.9": list("12345678"), ".": []},
    )


def test_date_range_includes_entire_end_date(check):
    cases = {
        datetime(2024, 5, 31, 23, 59, 59, 999999): True,
        datetime(2024, 6, 1): False,
        datetime(2024, 4, 30): False,
    }
    check(
        in_date_range("v", date(2024, 5, 1), date(2024, 5, 31)),
        "v timestamp_ntz",
        cases,
    )


def test_unset_filters_match_all_rows_including_nulls(check):
    check(equal_to(v=None) & in_range("v"), "v string", {None: True, "a": True})
    check(in_range("v", high="b"), "v string", {"b": True, "ba": False})


def test_is_effective_on_checks_enabled_flag_and_dates(check):
    day = date(2024, 6, 30)
    previous_day = date(2024, 6, 29)
    cases = {
        ("Y", None, None): True,
        ("Y", day, day): True,
        ("Y", None, previous_day): False,
        ("N", None, None): False,
    }
    check(is_effective_on(day), "enabled string, start_date date, end_date date", cases)


def test_rule_failures_accumulate_in_order_unless_a_precheck_fails(check):
    rules = [Rule("ODD", "v % 2 = 1", "is odd"), Rule("BIG", "v > 2", "is big")]
    codes = failed_rule_codes(rules, screens=[Rule("HUGE", "v > 10", "is huge")])
    check(codes, "v int", {2: [], 3: ["ODD", "BIG"], 11: ["HUGE"], None: []})
    check(
        error_text(F.slice(codes, 1, 2), rules), "v int", {2: None, 3: "is odd; is big"}
    )
