from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from cardtide import Rules
from cardtide.functions import csv, labels, numbers, text

RULES = Rules()


@pytest.fixture
def check(spark):
    """Assert that an expression over the columns of ``schema`` maps each key of ``expected`` to its value."""

    def assert_expression(expression, schema: str, expected: dict) -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        results = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_expression


def test_parses_only_valid_iso_dates(check):
    # The malformed dates are synthetic test data.
    unparseable = [
        None,
        "",
        " ",
        "tbd",
        "2023-02-29",
        "2024-2-3",
        " 2024-02-03",
        "2024-02-03\n",
        "0000-01-01",
    ]
    unparseable += ["2024-02-03T10:00", "+12024-02-03", "17/03/2024"]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date.max,
    } | dict.fromkeys(unparseable)
    check(text.parse(F.col("v"), DateType()), "v string", expected)


def test_decimal_parsing_rounds_half_away_from_zero_and_rejects_overflow(check):
    parseable = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        "0.004": "0",
        " 7.5 ": "7.5",
        "+.5": "0.5",
        "1.": "1",
    }
    parseable |= {
        "1E+2": "100",
        "25e-3": "0.03",
        "9999999999999.994": "9999999999999.99",
    }
    # The malformed amounts are synthetic test data.
    unparseable = [
        None,
        "",
        " ",
        ".",
        "1.2.3",
        "1e",
        "1,249.50",
        "$84.10",
        "NaN",
        "\t1",
        "١٢",
        "1e13",
    ]
    unparseable += ["9999999999999.995", "1e999999999"]
    expected = {
        raw: Decimal(value) for raw, value in parseable.items()
    } | dict.fromkeys(unparseable)
    check(text.parse(F.col("v"), DecimalType(15, 2)), "v string", expected)


def test_decimal_parsing_handles_exponents_of_any_length(check):
    expected = {
        "1e00002": 100,
        "1e-10000": 0,
        "0e50": 0,
        "1e-999999999": 0,
        " -0.0E+99999999999 ": 0,
    }
    expected |= {
        "5e-" + "9" * 400: 0,
        "0." + "0" * 80 + "7e81": 7,
        "7" + "0" * 80 + "e-80": 7,
        "5e-3": Decimal("0.01"),
    }
    expected |= dict.fromkeys(
        ["1e" + "9" * 400, ".e5", "e5", "0.0.0e1", "1e1.5", "1e+"]
    )
    check(text.parse(F.col("v"), DecimalType(15, 2)), "v string", expected)


def test_missing_values_are_not_flagged_as_unparseable(check):
    expected = {None: False, "": False, " ": True, "2024-01-01": False}
    check(text.is_unparseable(F.col("v"), DateType()), "v string", expected)


def test_normalize_name_uppercases_and_trims_only_outer_spaces(check):
    expected = {"  é  straße ": "É  STRASSE", "\ta ": "\tA ", "": "", None: None}
    check(text.normalize_name(F.col("v")), "v string", expected)


def test_name_match_key_keeps_only_letters_and_digits(check):
    expected = {"A-1, Ltd.": "A1LTD", "é лавка": "ÉЛАВКА", "½ --": None, None: None}
    check(text.name_match_key(F.col("v")), "v string", expected)


def test_ratios_round_half_up_exactly(check):
    expected = {
        (57, 200): Decimal("0.29"),
        (1, 8): Decimal("0.13"),
        (1, 3): Decimal("0.33"),
        (1, 0): None,
    }
    expected[(285 * 10**12 - 1, 10**15)] = Decimal("0.28")
    check(numbers.rounded_ratio("a", "b", 2), "a bigint, b bigint", expected)


def test_csv_fields_are_unquoted_but_not_trimmed(check):
    long_text = 'x"' * 100_000
    expected = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","",c\\': ["a,b", "", "c\\"],
        '"say ""hi""",""""': ['say "hi"', '"'],
        '"' + long_text.replace('"', '""') + '"': [long_text],
    }
    check(csv.split_fields(F.col("v")), "v string", expected)


def test_detects_misplaced_csv_quotes(check):
    # The malformed lines are synthetic test data.
    expected = dict.fromkeys(
        ['"a,b', 'a"b,c', '"a"b,c', 'a, "b"', 'a,"b""', '"'], False
    ) | {'a,"b"': True}
    check(csv.split_fields(F.col("v")).isNotNull(), "v string", expected)


def test_flags_churn_after_thirty_inactive_days(check):
    expected = {0: "unchurned", 30: "unchurned", 31: "churned", None: "not_activated"}
    check(labels.churn_flag(F.col("v"), RULES), "v int", expected)


def test_life_cycle_bucket_bounds_are_inclusive(check):
    expected = {
        0: "0-14",
        14: "0-14",
        15: "15-30",
        30: "15-30",
        31: "31-45",
        45: "31-45",
        46: "46-60",
    }
    expected |= {60: "46-60", 61: None, -1: None, None: None}
    check(
        labels.life_cycle_bucket(labels.life_cycle_stage(F.col("v"), RULES), RULES),
        "v int",
        expected,
    )


def test_engagement_thresholds(check):
    label = labels.engagement_label(
        F.col("n"), F.lit(Decimal("10.00")), F.col("u").cast("decimal(3,2)"), RULES
    )
    expected = {
        (10, "0.71"): "High Engagement",
        (10, "0.70"): "Medium Engagement",
        (9, "1.00"): "Medium Engagement",
        (5, "0.40"): "Medium Engagement",
        (4, "1.00"): "Low Engagement",
        (99, "0.39"): "Low Engagement",
        (99, None): "Medium Engagement",
        (4, None): "Low Engagement",
    }
    check(label, "n bigint, u string", expected)


def test_risk_thresholds(check):
    expected = {
        (7, 8, 10): "Healthy",
        (8, 8, 10): "Medium Risk",
        (7, 7, 10): "Medium Risk",
        (14, 6, 10): "Medium Risk",
        (15, 99, 10): "High Risk",
        (0, 5, 10): "High Risk",
        (0, 99, None): "Medium Risk",
        (15, 99, None): "High Risk",
    }
    check(
        labels.risk_label(RULES),
        "days_since_last_txn int, transactions bigint, benchmark bigint",
        expected,
    )


@pytest.mark.parametrize("windows", [(), (30, 14), (14, 14), (-1, 14)])
def test_rejects_invalid_activation_windows(windows):
    with pytest.raises(ValueError):
        Rules(activation_windows=windows)
