"""Table-driven tests for the text, date and numeric SQL expressions. Malformed inputs are synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support import settings
from tests.tables import make_csv_line
from tillstar.functions import dates, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression: str, cases: dict, dtype: str = "string") -> None:
        input_df = spark.createDataFrame([(value,) for value in cases], f"x {dtype}")
        assert (
            dict(
                zip(
                    cases, [row[0] for row in input_df.selectExpr(expression).collect()]
                )
            )
            == cases
        )

    return assert_expression


def test_missing_markers_match_exactly(check):
    cases = {
        None: True,
        "": True,
        "N/A": True,
        "nan": True,
        " ": False,
        "Na": False,
        " NULL": False,
        "0": False,
    }
    check(text.is_missing("x"), cases)


def test_labels_are_trimmed_and_title_cased(check):
    check(
        text.normalize_label("x"),
        {
            "home-office": "Home-Office",
            "o'neil": "O'Neil",
            "2nd class": "2Nd Class",
            "4-NOT SPECIFIED": "4-Not Specified",
            "\t østmere\xa0": "Østmere",
            "far  reach": "Far  Reach",
            " \t": "",
            "N/A": None,
            " N/A": "N/A",
        },
    )


def test_normalize_label_fast_path_matches_strip_and_title(check):
    rng = random.Random(1)
    labels = {
        "".join(rng.choices("ABbbÉéØøßΩω2 -'×_\t\xa0", k=rng.randint(1, 5)))
        for _ in range(4000)
    }
    check(text.normalize_label("x"), {label: label.strip().title() for label in labels})


def test_normalize_header_replaces_each_separator_with_underscore(check):
    check(
        text.normalize_header("x"),
        {" Sub-Category ": "sub_category", "A - B": "a___b", "": ""},
    )


def test_folding_normalizes_only_case_and_accents(check):
    cases = {
        "Café": "cafe",
        "CAFÉ": "cafe",
        "Ñ-a ": "n-a ",
        "Øre": "øre",
        "Tiệm": "tiem",
        None: None,
    }
    check(text.fold_case_and_accents("x"), cases)


def test_folding_handles_sharp_s_and_non_latin_scripts(check):
    cases = {
        **dict.fromkeys(["Straße", "STRASSE", "STRAẞE"], "strasse"),
        "\u30ac": "\u30ab",
        "\u30ab\u3099": "\u30ab",
    }
    check(
        text.fold_case_and_accents("x"),
        {**cases, "한": "한", "\U0001109a": "\U00011099"},
    )


def test_sql_literals_escape_special_characters(check):
    values = ["it's", "back\\slash", '"', ""]
    check(f"array({text.to_sql_literals(values)})", {"": values})


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_fields_round_trips_csv_writer_output(check, quoting):
    rng = random.Random(2)
    fields = ["".join(rng.choices('a ,"\\é', k=rng.randint(0, 4))) for _ in range(999)]
    rows = [rng.choices(fields, k=rng.randint(1, 5)) for _ in range(999)]
    rows.append(['",' * 50_000, "after a very long field"])
    check(
        text.parse_csv_fields("x"),
        {make_csv_line(row, quoting).decode("latin-1"): row for row in rows},
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_parse_date_accepts_only_valid_day_first_dates(spark, check, policy):
    invalid_inputs = [
        "31/02/2020",
        "11/25/2020",
        "01/02/20",
        "2020-02-01",
        " 1/2/2020",
        "1/2/2020\n",
        "1/1/0000",
        None,
    ]
    valid_cases = {
        "1/2/2020": date(2020, 2, 1),
        "01/02/2020": date(2020, 2, 1),
        "29/2/2020": date(2020, 2, 29),
    }
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        check(dates.parse_date("x"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_utc_date_ignores_session_time_zone(spark, check):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        check(dates.utc_date("timestamp_micros(x)"), cases, "bigint")


def test_parse_number_accepts_only_decimal_literals(check):
    invalid_inputs = [
        "$12.5",
        "3,75",
        "20%",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        ".",
        "",
        None,
    ]
    check(
        numbers.parse_number("x"),
        {
            " 4 ": 4,
            "5e-2": 0.05,
            "-.5": -0.5,
            "+2.": 2,
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_to_exact_int_returns_null_for_fractions_and_overflow(check):
    cases = {2.0: 2, 1.5: None, -(2.0**31): -(2**31), 2.0**31: None, float("inf"): None}
    check(numbers.to_exact_int("x"), cases, "double")


def test_round_measure_uses_floating_point_half_even_rounding(check):
    ties = {0.125: 0.12, -0.125: -0.12, 1.015: 1.01, 2.675: 2.68, 8.345: 8.35}
    numpy_cases = {
        n / 1000: float(np.round(n / 1000, 2)) for n in range(-5000, 5000, 5)
    }
    check(numbers.round_measure("x"), {**numpy_cases, **ties}, "double")
    check(f"string({numbers.round_measure('x')})", {-0.001: "0.0"}, "double")


def test_profit_margin_is_zero_when_sales_are_zero(check):
    cases = {
        (1.0, 3.0): 33.33,
        (-5.0, 0.0): 0,
        (None, 0.0): 0,
        (None, 1.0): None,
        (1.0, None): None,
    }
    check(
        numbers.profit_margin("x.profit", "x.sales"),
        cases,
        "struct<profit double, sales double>",
    )


def test_ratios_round_half_away_from_zero_without_double_rounding(check):
    just_under_half = ("4999999999999999.99", "1000000000000000000")
    cases = {
        ("1", "8"): 0.13,
        ("-1", "8"): -0.13,
        ("1", "-8"): -0.13,
        ("1", "0"): None,
        just_under_half: 0,
    }
    decimal_cases = {
        tuple(map(Decimal, operands)): ratio for operands, ratio in cases.items()
    }
    check(
        numbers.rounded_ratio("x.a", "x.b"),
        decimal_cases,
        "struct<a decimal(38,2), b decimal(38,2)>",
    )
