import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylake.functions import reading, scoring
from rallylake.functions.calendar import period_contains
from rallylake.functions.hashing import record_hash, schema_hash
from rallylake.sources.catalog import COUNTRIES
from rallylake.sources.scratch import create_literal_df
from tests.support import settings


def evaluate_expression(spark, expression, schema, rows):
    column = F.expr(expression) if isinstance(expression, str) else expression
    return (
        create_literal_df(spark, rows, schema)
        .select(column.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


# The malformed strings are synthetic test data.
TEXT_CASES = [
    (
        reading.tidy_text,
        {"  a b ": "a b", "": None, "  ": None, "\ta ": "\ta ", None: None},
    ),
    (reading.tidy_code, {" usa ": "USA", "é": "É", " ": None}),
    (reading.single_spaced, {"a \t\r\n b\n": "a b", "\t": None}),
    (
        reading.read_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date.min,
            "9999-12-31": date.max,
        }
        | dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-2-03",
                "2024-02",
                "2024-02-03\n",
                "2024-02-03T00:00",
            ]
        ),
    ),
    (
        reading.read_month,
        {
            "2024-02": date(2024, 2, 1),
            "2024-02-09": date(2024, 2, 9),
            "2024-13": None,
            "2024": None,
        },
    ),
    (
        reading.read_number,
        {"-1.50": -1.5, "007": 7.0}
        | dict.fromkeys(["1e3", "+1", "1.", ".5", "NaN", "1" * 16]),
    ),
    (
        lambda value: reading.parse_code(value, COUNTRIES),
        {"US": "USA", "CAN": "CAN", "MEXICO": None, None: None},
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("function", "cases"), TEXT_CASES)
def test_normalizes_and_parses_strings_without_raising(spark, function, cases, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate_expression(
            spark, function("value"), "value string", [(text,) for text in cases]
        )
    assert dict(zip(cases, results)) == cases


def test_normalize_double_nulls_non_finite_values(spark):
    rows = [
        (value,) for value in (1.5, -0.0, float("nan"), float("inf"), float("-inf"))
    ]
    assert (
        str(
            evaluate_expression(
                spark, reading.normalize_double("value"), "value double", rows
            )
        )
        == "[1.5, 0.0, None, None, None]"
    )


@pytest.mark.parametrize(
    "name", ["Team ID", "teamId", "team--id", " TEAM_ID ", "teamID"]
)
def test_snake_case(name):
    assert reading.to_snake_case(name) == "team_id"


def test_period_bounds_are_inclusive(spark):
    start = date(2024, 1, 1)
    end = date(2024, 1, 31)
    after_end = date(2024, 2, 1)
    cases = {
        (start, end, start): True,
        (start, end, end): True,
        (start, end, after_end): False,
        (end, start, end): False,
        (start, None, after_end): True,
        (start, None, None): False,
        (None, None, None): True,
    }
    assert evaluate_expression(
        spark, period_contains("a", "b", "day"), "a date, b date, day date", cases
    ) == list(cases.values())


def test_weighted_mean_renormalizes_over_non_null_values(spark):
    rows = [(10.0, 50.0), (None, 50.0), (None, None)]
    assert evaluate_expression(
        spark, scoring.weighted_mean({"a": 0.75, "b": 0.25}), "a double, b double", rows
    ) == [20.0, 50.0, None]


def test_band_lower_bounds_are_inclusive(spark):
    rows = [(85.0,), (84.9,), (0.0,), (None,)]
    labels = evaluate_expression(
        spark,
        scoring.assign_band("score", {"FAIR": 50, "GOOD": 85}, "POOR"),
        "score double",
        rows,
    )
    assert labels == ["GOOD", "FAIR", "POOR", None]


def test_scores_tie_at_four_decimals(spark):
    rows = [(1.00001, 1.00002, 0.5), (3.0, 1.0, None)]
    schema = "b double, a double, c double"
    assert evaluate_expression(spark, scoring.score_gap("a", "b"), schema, rows) == [
        0.0,
        2.0,
    ]
    assert evaluate_expression(
        spark, scoring.sort_names_by_score(["b", "a", "c"]), schema, rows
    ) == [["c", "a", "b"], ["a", "b"]]


def test_record_and_schema_hashes_match_stored_format(spark):
    hashes = evaluate_expression(
        spark,
        record_hash(["id", "a b"]),
        "id bigint, `a b` string",
        [(7, None), (7, ""), (7, " é")],
    )
    assert hashes == [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("7||__NULL__", "7||", "7|| é")
    ]
    fingerprint = schema_hash(StructType.fromDDL("id bigint, name string"))
    assert fingerprint == hashlib.sha256(b"id:bigint:True|name:string:True").hexdigest()
