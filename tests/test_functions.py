"""Tests for column functions on valid and deliberately malformed values. All data is synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crowdlens.functions import dates, text, values, vectors
from crowdlens.functions.statistics import chi_square_p_value
from tests.support import assert_rows_equal


def assert_expression_results(table, data_type, expression, cases):
    assert_rows_equal(
        table([(value,) for value, _ in cases], f"x {data_type}").select(
            "x", expression
        ),
        cases,
    )


def test_day_formatters_apply_calendar_day_offsets():
    assert dates.format_iso_day("20210912", -1) == "2021-09-11"
    assert dates.format_compact_day("2020-02-28", 2) == "20200301"
    assert dates.format_iso_days("20210714", (0, -46)) == ["2021-07-14", "2021-05-29"]


@pytest.mark.parametrize(
    "day", ["2021-5-1", "20210230", "2021-0501", "", "../20210501"]
)
def test_malformed_day_arguments_are_rejected(day):
    with pytest.raises(ValueError):
        dates.format_iso_day(day)


def test_parse_strict_date_accepts_only_valid_iso_dates(table):
    malformed = [
        "2021-02-29",
        "2021-5-01",
        "2021-05-01 ",
        "2021-05-01\n",
        "0000-01-01",
        "20210501",
        "",
        None,
    ]
    cases = [("2020-02-29", date(2020, 2, 29)), *((value, None) for value in malformed)]
    assert_expression_results(table, "string", dates.parse_strict_date("x"), cases)


def test_date_formatting_ignores_session_time_zone(table, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Apia"})
    cases = [(datetime(2011, 12, 30, 23, 59), "20111230"), (None, None)]
    assert_expression_results(
        table, "timestamp_ntz", dates.format_compact_date(F.col("x")), cases
    )


def test_account_number_validation(table):
    valid = ["1", "007", str(2**63 - 1)]
    invalid = [
        "0",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "１２",
        "guest_1",
        "",
        str(2**63),
        None,
    ]
    df = table([(value,) for value in valid + invalid], "x string").filter(
        values.is_account_number("x")
    )
    assert_rows_equal(df, [(value,) for value in valid])


def test_is_finite_excludes_nan_infinity_and_null(table):
    df = table([(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)], "x double")
    assert_rows_equal(df.filter(values.is_finite("x")), [(1.5,)])


def test_undefined_ratios_are_zero(table):
    df = table([(3, 2), (3, 0), (None, 2), (3, None)], "a bigint, b bigint")
    assert_rows_equal(
        df.select(values.ratio_or_zero("a", "b")), [(1.5,), (0.0,), (0.0,), (0.0,)]
    )


def test_split_tokens_preserves_whitespace_and_drops_empty_tokens(table):
    assert_expression_results(
        table,
        "string",
        text.split_tokens("x", "|"),
        [("a|| b|a|", ["a", " b", "a"]), ("", []), (None, [])],
    )


def test_split_code_points_preserves_emoji(table):
    assert_expression_results(
        table,
        "string",
        text.split_code_points("x"),
        [("a😀é|", ["a", "😀", "e", "́", "|"])],
    )


def test_vector_arithmetic(table):
    df = table(
        [([3.0, 4.0], [4.0, 3.0]), ([3.0, 4.0], [0.0, 0.0])],
        "a array<double>, b array<double>",
    )
    a, b = F.col("a"), F.col("b")
    result_df = df.select(
        vectors.dot(a, b, 2),
        vectors.cosine_similarity(a, b, 2),
        vectors.euclidean_distance(a, b),
        vectors.l2_normalize(a, 2),
    )
    assert_rows_equal(
        result_df,
        [(24.0, 0.96, math.sqrt(2), [0.6, 0.8]), (0.0, None, 5.0, [0.6, 0.8])],
    )


def test_chi_square_p_value_matches_closed_form(table):
    def compute_expected_p_value(statistic, dof):
        x = statistic / 2
        shapes = [k / 2 for k in range(dof % 2, dof, 2)]
        p_value = dof % 2 * math.erfc(math.sqrt(x)) + sum(
            math.exp(-x) * x**a / math.gamma(a + 1) for a in shapes
        )
        return p_value if p_value >= 1e-9 else 0.0

    cases = [
        (x, dof)
        for x in (0.0, 1e-4, 0.7, 3.84, 19.0, 36.0, 60.0, 1e7)
        for dof in (1, 2, 3, 7, 40)
    ]
    df = table([*cases, (0.0, 0)], "statistic double, dof int")
    result_df = df.withColumn(
        "tail", chi_square_p_value(F.col("statistic"), F.col("dof"))
    )
    assert_rows_equal(
        result_df,
        [
            *((x, dof, compute_expected_p_value(x, dof)) for x, dof in cases),
            (0.0, 0, 1.0),
        ],
    )


def test_format_date_applies_offset_and_custom_pattern(table):
    df = table([(datetime(2021, 2, 28, 23, 59),), (None,)], "moment timestamp_ntz")
    assert_rows_equal(
        df.select(dates.format_date(F.col("moment"), 1, "dd.MM.yy")),
        [("01.03.21",), (None,)],
    )
