"""Test exact decimal and timestamp parsing. The malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rallylake.errors import DeliveryError
from rallylake.functions.reading import parse_decimal, parse_timestamp
from rallylake.silver.typed_feeds import TIMED_ASSESSMENTS, publish_feed
from rallylake.sources.scratch import create_literal_df
from tests.support import settings

FEED_SCHEMA = (
    "id long, assessed_at string, assessment_value string, confidence_score string"
)

# Input timestamps (New York time unless an offset is given) mapped to their UTC equivalents.
VALID_TIMESTAMP_CASES = {
    "2024-01-15T12:00:00": "2024-01-15T17:00:00",
    "2024-07-15 12:00:00.25": "2024-07-15T16:00:00.25",
    "2024-03-10T01:59:59": "2024-03-10T06:59:59",
    "2024-03-10T03:00:00": "2024-03-10T07:00:00",
    "2024-03-10T02:30:00Z": "2024-03-10T02:30:00",
    "2024-03-10T02:30:00-03:30": "2024-03-10T06:00:00",
    "2024-03-31T02:30:00": "2024-03-31T06:30:00",
    "2024-11-03T01:30:00": "2024-11-03T05:30:00",
    "1000-02-28T00:00:00Z": "1000-02-28T00:00:00",
}
INVALID_TIMESTAMPS = [
    *(
        "2024-03-10T02:00:00",
        "2024-03-10T02:59:59",
        "2024-02-30T00:00:00",
        "0000-01-01T00:00:00",
        "2024-01-15",
        None,
    ),
    *(
        "2024-01-15T24:00:00",
        "2024-01-15T12:00:60",
        "2024-01-15T12:00:00+19:00",
        "2024-01-15T12:00:00.1234567",
    ),
]


def read(spark, raw_values, sql_expr):
    return dict(
        create_literal_df(spark, [(text,) for text in raw_values], "text string")
        .selectExpr("text", sql_expr)
        .collect()
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, session_zone):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = read(
            spark,
            [*VALID_TIMESTAMP_CASES, *INVALID_TIMESTAMPS],
            f"unix_millis({parse_timestamp('text', 'America/New_York')})",
        )
    expected = {
        text: datetime.fromisoformat(f"{utc}Z").timestamp() * 1000
        for text, utc in VALID_TIMESTAMP_CASES.items()
    }
    assert actual == expected | dict.fromkeys(INVALID_TIMESTAMPS)


@pytest.mark.parametrize(
    "size, exact, refused",
    [
        ((3, 2), ["9.99", "-9.99", "007", "-0", "1.5" + "0" * 60], ["10", "9.991"]),
        (
            (2, 0),
            ["99", "12.000"],
            ["100", "1.5", "1e0", "+1", ".0", "1.", "NaN", None],
        ),
        ((2, 2), ["0.99"], ["1"]),
        (
            (38, 23),
            ["123456789012345.00000000000000000000001"],
            ["0." + "0" * 23 + "1"],
        ),
    ],
)
def test_decimals_are_exact_or_null(spark, size, exact, refused):
    actual = read(spark, [*exact, *refused], parse_decimal("text", *size))
    assert actual == {text: Decimal(text) for text in exact} | dict.fromkeys(refused)


def test_highest_priority_error_sets_verdict_and_raw_values_are_preserved(spark, lake):
    valid_time = "2024-05-01T10:00:00"
    dst_gap_time = "2024-03-10T02:30:00"
    expected_verdicts = {
        (1, f" {valid_time} ", " 9.99", "-9.990"): "ACCEPTED",
        (None, None, "", None): "ACCEPTED",
        (3, dst_gap_time, "10.001", "high"): "BAD_NUMBER",
        (4, dst_gap_time, "1.001", "-010"): "OVERFLOW",
        (5, "yesterday", "9.999", "1"): "PRECISION_LOSS",
        (6, " yesterday", "1", "1"): "BAD_TIMESTAMP",
        (7, dst_gap_time, "1", "1"): "NONEXISTENT_TIME",
    }
    report_df = publish_feed(
        lake,
        TIMED_ASSESSMENTS,
        create_literal_df(spark, [*expected_verdicts] * 2, FEED_SCHEMA),
    )

    assert report_df.count() == 14
    assert dict(report_df.select("id", "verdict").collect()) == {
        row[0]: verdict for row, verdict in expected_verdicts.items()
    }
    accepted_df = lake.read(TIMED_ASSESSMENTS.table).withColumn(
        "assessed_at", F.unix_seconds("assessed_at")
    )
    assert accepted_df.filter("id = 1").first() == (
        1,
        1714572000,
        Decimal("9.99"),
        Decimal("-9.99"),
        Decimal("-99.8001"),
    )
    quarantined_by_id = {
        row.id: row for row in lake.read(TIMED_ASSESSMENTS.quarantine_table).collect()
    }
    assert (
        quarantined_by_id[4].rule_column == "confidence_score"
        and '" yesterday"' in quarantined_by_id[6].source_values
    )


def test_feed_with_missing_column_is_rejected(spark, lake):
    with pytest.raises(DeliveryError, match="assessed_at"):
        publish_feed(
            lake,
            TIMED_ASSESSMENTS,
            create_literal_df(spark, [], FEED_SCHEMA).drop("assessed_at"),
        )
