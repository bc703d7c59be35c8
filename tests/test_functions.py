"""Tests for column expressions: strict parsing, arithmetic and sparse vectors."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.support import settings
from wardline.functions import numeric, parsing, sparse
from wardline.workspace import create_dataframe_from_columns


def apply_parser(spark, parser, texts) -> list:
    df = create_dataframe_from_columns(spark, {"text": list(texts)}, "text string")
    return [row[0] for row in df.select(parser(F.col("text"))).collect()]


PARSER_CASES = {
    parsing.parse_long: (
        {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)},
        ["9223372036854775808", " 1", "1.0", "1\n", "١"],
    ),
    parsing.parse_decimal: (
        {"1": 1.0, "-.5": -0.5, "2.": 2.0, "+1E-2": 0.01},
        ["NaN", "Infinity", "1e999", "1d", "0x10", ".", "1 ", "1,2"],
    ),
    parsing.parse_date: (
        {"2020-02-29": date(2020, 2, 29)},
        [
            "2021-02-29",
            "2020-1-01",
            "2020-01-01 ",
            "2020-01-01T00",
            "0000-01-01",
            "2020",
        ],
    ),
    parsing.parse_lab_value: (
        {"1,200": 1200.0, " 98 ": 98.0},
        ["NaN", ">400", ",", "\t98"],
    ),
    parsing.parse_utc_date: (
        {
            "2020-01-01T00:00:00Z": date(2020, 1, 1),
            "2019-12-31T16:00:00-08": date(2020, 1, 1),
            "2019-12-31T18:59:59-0500": date(2019, 12, 31),
            "2020-03-01T05:29:00+05:30": date(2020, 2, 29),
        },
        [
            "2020-01-01T00:00:00",
            "2020-02-30T00:00:00Z",
            "2020-01-01T24:00:00Z",
            "07/19/2016",
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", PARSER_CASES)
def test_parsers_accept_valid_input_and_return_null_otherwise(spark, function, ansi):
    valid_cases, invalid_inputs = PARSER_CASES[function]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    with settings(spark, {"ansi.enabled": ansi}):
        assert dict(zip(expected, apply_parser(spark, function, expected))) == expected


TIMEZONES = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
AWARE_DATETIMES = st.datetimes(
    datetime(1900, 1, 2), datetime(2100, 1, 1), timezones=TIMEZONES
)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(AWARE_DATETIMES, min_size=20, max_size=50))
def test_parse_utc_date_matches_standard_library(spark, timestamps):
    texts = [ts.isoformat(timespec="seconds") for ts in timestamps]
    expected = [ts.astimezone(timezone.utc).date() for ts in timestamps]
    assert apply_parser(spark, parsing.parse_utc_date, texts) == expected


def test_normalize_term_lowercases_and_trims_only_spaces(spark):
    assert apply_parser(spark, parsing.normalize_term, ["  CRÈME  X ", "\tA"]) == [
        "crème  x",
        "\ta",
    ]


def test_sigmoid_and_log_loss_are_stable_for_extreme_margins(spark):
    large_margin = F.lit(1e6)
    positive_label = F.lit(1)
    result_df = spark.range(1).select(
        numeric.sigmoid(large_margin),
        numeric.sigmoid(-large_margin),
        numeric.log_loss(-large_margin, positive_label),
        numeric.log_loss(F.lit(0.0), positive_label),
    )
    assert tuple(result_df.first()) == pytest.approx((1, 0, 1e6, math.log(2)))


def test_array_literal_preserves_full_precision(spark):
    values = [[0.1, 1 / 3], [5e-324, -1.7976931348623157e308]]
    assert spark.range(1).select(numeric.array_literal(values)).first()[0] == values


def test_to_vector_returns_sparse_vectors(spark):
    df = spark.createDataFrame(
        [([(0, 1 / 3), (2, 24.0)],), ([],)],
        "features array<struct<idx: int, value: double>>",
    )
    vectors = [row[0] for row in df.select(sparse.to_vector(df.features, 3)).collect()]
    assert vectors == [SparseVector(3, [0, 2], [1 / 3, 24.0]), SparseVector(3, [], [])]
    assert all(isinstance(vector, SparseVector) for vector in vectors)
