"""Test scalar expressions against Python and NumPy arithmetic, parsing and formatting."""

import csv
import io
from datetime import date
from decimal import Decimal
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from overstrata.functions import cells, text
from overstrata.functions.bands import (
    DEPOSIT_BANDS,
    FREQUENCY_BANDS,
    NSF_BANDS,
    Bands,
    Vintages,
)
from overstrata.functions.csv_fields import split_fields, unescape
from overstrata.functions.formats import STYLES, NumberKind, NumberFormat, period_labels
from overstrata.functions.numeric import DivisionGuard, ratio, round_even
from overstrata.functions.sql import literal, is_in, quoted
from tests.support import make_dataframe

SPLIT_FIELDS_EXPR = f"transform({split_fields('x')}, field -> {unescape('field')})"
few_examples = settings(max_examples=15, deadline=None, database=None)


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate a SQL expression with each value as column ``x`` and return the results."""
    result_df = make_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    ).selectExpr(expression)
    return [row[0] for row in result_df.collect()]


def assert_evaluates_to(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "--",
        "/*",
        "é\n\t😀",
        "",
        None,
        True,
        -7,
        0.1,
    ]
    values += [1e-300, -inf, date(1900, 1, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_escapes_special_characters_in_column_names(spark):
    df = spark.range(1).toDF("# of `odd`. items")
    assert df.selectExpr(quoted(df.columns[0])).first()[0] == 0


def test_is_in_returns_false_for_empty_list(spark):
    assert_evaluates_to(spark, is_in("x", []), "string", {"a": False, None: False})


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_round_even_matches_numpy(spark, digits):
    values = [
        numerator / denominator * 100
        for denominator in (8, 40, 160, 800, 4000)
        for numerator in range(-60, 400)
    ]
    rounded = evaluate_expression(spark, round_even("x", digits), values, "double")
    assert rounded == np.round(values, digits).tolist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("guard", "expected"),
    [
        (DivisionGuard.NULL_IF_ZERO, {4: 1.5, 0: None, -3: -2.0}),
        (DivisionGuard.ZERO_IF_ZERO, {4: 1.5, 0: 0.0, -3: -2.0}),
        (DivisionGuard.NULL_UNLESS_POSITIVE, {4: 1.5, 0: None, -3: None}),
        (DivisionGuard.ZERO_UNLESS_POSITIVE, {4: 1.5, 0: 0.0, -3: 0.0}),
        (DivisionGuard.AT_LEAST_ONE, {4: 1.5, 0: 6.0, -3: 6.0}),
    ],
)
def test_ratio_applies_division_guard(spark, configure, ansi, guard, expected):
    configure("spark.sql.ansi.enabled", ansi)
    assert_evaluates_to(spark, ratio("2 + 4", "x", guard), "bigint", expected)


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            NSF_BANDS,
            {None: None, -1: None, 0: "0", 6: "1–6", 7: "7–12", 48: "37–48", 49: "49+"},
        ),
        (
            DEPOSIT_BANDS,
            {-2: None, 0: "0", 2: "2", 3: "3–5", 5: "3–5", 10: "6–10", 11: "10+"},
        ),
        (FREQUENCY_BANDS, {-9: "0", 0: "0", 3: "1–3", 6: "4–6", 12: "7–12", 13: "13+"}),
    ],
)
def test_band_upper_bounds_are_inclusive(spark, bands, expected):
    assert_evaluates_to(spark, bands.label("x"), "bigint", expected)


def test_out_of_range_value_has_null_band_label_with_codegen(spark):
    labels_df = spark.range(-1, 1).selectExpr(
        f"coalesce({NSF_BANDS.label('id')}, 'none')"
    )
    assert [row[0] for row in labels_df.collect()] == ["none", "0"]


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 1), "ab"), ((0, 2, 2), "ab"), ((0,), "")]
)
def test_invalid_bands_raise_value_error(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels))


def test_vintage_labels(spark):
    vintages = Vintages()
    expected = {
        date(1900, 1, 1): "<2010",
        date(2009, 12, 31): "<2010",
        date(2010, 1, 1): "2010",
        date(2025, 12, 31): "2025",
        date(2026, 1, 1): "2025+",
        None: "Unknown",
    }
    assert_evaluates_to(
        spark, vintages.label_of(vintages.number("x")), "date", expected
    )


NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "NA",
    "1,024",
    "$5",
    "12d",
    "7f",
    "inf",
    "NaN",
    "0x1A",
    "１２",
    ".",
]
NON_NUMERIC_VALUES += ["-", "e5", "1e", "1 2", "5\t", "5\n", "1e999"]


def test_parse_double(spark):
    valid_cases = {
        "+5": 5.0,
        ".5": 0.5,
        "750.": 750.0,
        "1e1": 10.0,
        " -1.5E3 ": -1500.0,
        "1e-999": 0,
    }
    assert_evaluates_to(
        spark,
        cells.parse_double("x"),
        "string",
        valid_cases | dict.fromkeys(NON_NUMERIC_VALUES),
    )


def test_parse_long_truncates_toward_zero_without_precision_loss(spark):
    expected = {
        " 007 ": 7,
        "2.9": 2,
        " -2.9 ": -2,
        "-.5": 0,
        "1.55e1": 15,
        "0.99999999999999999999": 0,
        ".99999999999999999999": 0,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.3e18": None,
    }
    assert_evaluates_to(
        spark,
        cells.parse_long("x"),
        "string",
        expected | dict.fromkeys(NON_NUMERIC_VALUES),
    )


@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,18}(\.[0-9]{0,25})?", fullmatch=True), min_size=20
    )
)
def test_parse_long_matches_python_decimal(spark, numbers):
    parsed = evaluate_expression(spark, cells.parse_long("x"), numbers, "string")
    assert parsed == [int(Decimal(number)) for number in numbers]


def test_parse_date(spark):
    valid_dates = [
        "2019-03-07",
        " 2019-03-07 ",
        "3/7/2019",
        "03/07/2019 09:05",
        " 3/7/2019 23:59 ",
    ]
    invalid_dates = [
        None,
        "2019",
        "2019-3-7",
        "3/7/19",
        "2/29/2023",
        "31/12/2018",
        "3/7/2019 24:00",
    ]
    invalid_dates += ["0000-01-01", "43831", "2019-03-07T00:00", "2019-03-07\n"]
    expected = dict.fromkeys(valid_dates, date(2019, 3, 7)) | dict.fromkeys(
        invalid_dates
    )
    assert_evaluates_to(spark, cells.parse_date("x"), "string", expected)


def test_parse_text_matches_null_markers_exactly(spark):
    expected = {"NA": None, "": None, "None": None, " NA": " NA", "na": "na", " ": " "}
    assert_evaluates_to(spark, cells.parse_text("x"), "string", expected)


def test_parse_opt_in(spark):
    expected = {
        "Y\xa0": True,
        "\tyes\n": True,
        "OPT IN": True,
        " Default Opt Out": False,
    }
    expected |= {"n": False, "optin": None, "opt  in": None, "": None, None: None}
    assert_evaluates_to(spark, text.parse_opt_in("x"), "string", expected)


def test_extract_client_id_from_file_name(spark):
    expected = {
        "in/0180 list.csv": "0180",
        "979202.csv": "9792",
        "2026/x 1234.csv": "0000",
    }
    expected |= {"094_a.csv": "0000", "１２３４.csv": "0000", "1234/": "0000"}
    assert_evaluates_to(spark, text.extract_client_id("x"), "string", expected)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\\té', max_size=6), min_size=2, max_size=6), min_size=20
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate_expression(
            spark, SPLIT_FIELDS_EXPR, buffer.getvalue().splitlines(), "string"
        )
        == records
    )


def test_split_fields_returns_null_for_malformed_quotes(spark):
    lines = ['"', 'a,"b', 'a"b', '"a"b', ' "a"', '"a" ,b', 'a,"b""', '"a"",b']
    assert_evaluates_to(spark, SPLIT_FIELDS_EXPR, "string", dict.fromkeys(lines))


def test_split_fields_handles_very_long_lines(spark):
    long_field = 'x""' * 100_000
    (fields,) = evaluate_expression(
        spark, SPLIT_FIELDS_EXPR, [f'"{long_field}"' + ',""' * 20_000], "string"
    )
    assert fields == ['x"' * 100_000] + [""] * 20_000


@pytest.mark.parametrize(
    ("pattern", "spec"), [("#,##0", "z,.0f"), ("0.0", "z.1f"), ("0.00", "z.2f")]
)
def test_number_format_matches_python_format(spark, pattern, spec):
    values = [n / 200 for n in range(-700, 700)] + [
        1e7,
        1234567.5,
        -0.0,
        1e-9,
        0.15,
        2.675,
    ]
    large_values = [
        2.0**power + n / 32 for power in range(41, 54) for n in range(-32, 32)
    ]
    large_values += [
        2.0**62,
        2.0**63,
        1e22,
        1e23,
        *(1.7**power for power in range(60, 162)),
    ]
    values += [*large_values, *(-value for value in large_values)]
    formatted = evaluate_expression(
        spark, NumberFormat(pattern).text("x"), values, "double"
    )
    assert formatted == [format(value, spec) for value in values]


@pytest.mark.parametrize(
    ("style", "kind", "expected"),
    [
        (
            "deck",
            NumberKind.MONEY,
            {1250.0: "$1,250", -45.5: "$-45.50", 99.999: "$100.00", None: ""},
        ),
        ("deck", NumberKind.OTHER, {9.5: "9.50", -1234.5: "-1,234"}),
        ("executive", NumberKind.COUNT, {1999.9: "1,999", -0.9: "0"}),
        ("executive", NumberKind.PAY_RATE, {0.8012: "80%", 1.0: "100%", 95.5: "96%"}),
        (
            "executive",
            NumberKind.MONEY,
            {0.001: "$0.00", 999.99: "$999.99", 1.5e6: "$1,500,000"},
        ),
        ("screen", NumberKind.PERCENT, {0.0001: "0.00%", 95.5: "95.50%"}),
        ("screen", NumberKind.PAY_RATE, {1.5: "150%"}),
        ("sheet", NumberKind.COUNT, {1999.9: "2,000"}),
        ("sheet", NumberKind.MEAN, {1234.5: "1,234.50"}),
        ("plain", NumberKind.PERCENT, {1234.5: "1,234.50"}),
    ],
)
def test_number_format_styles(spark, style, kind, expected):
    assert_evaluates_to(spark, STYLES[style][kind].text("x"), "double", expected)


def test_every_style_covers_all_number_kinds():
    assert all(set(formats) == set(NumberKind) for formats in STYLES.values())


def test_period_labels(spark):
    labels = (
        spark.range(1).selectExpr(*period_labels("DATE '2026-09-04'").values()).first()
    )
    assert list(labels) == ["September 04, 2026", "September 2026", "SEP 2026", "SEP26"]


def test_parse_long_handles_scientific_notation_without_rounding(spark):
    expected = {
        "0.99999999999999999999999e0": 0,
        "99999999.9999999999999999999999999999999999e3": 99_999_999_999,
        "1." + "9" * 60: 1,
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "-9223372036854775808.9E+0": -(2**63),
        " -00.0120e3 ": -12,
        "+1500e-2": 15,
        "5.e1": 50,
        ".5e-999999999999999999999": 0,
        "0e999999999999999999999": 0,
        "1e999999999999999999999": None,
    }
    assert_evaluates_to(spark, cells.parse_long("x"), "string", expected)


def test_parse_date_as_is_case_insensitive_and_requires_four_digit_year(spark):
    expected = dict.fromkeys(["March 7, 2019", " MARCH 07, 2019 "], date(2019, 3, 7))
    expected |= dict.fromkeys(
        ["March 7, 19", "March 7, +12019", "February 30, 2019", "7", None]
    )
    assert_evaluates_to(
        spark, cells.parse_date_as("x", "MMMM d, yyyy"), "string", expected
    )
