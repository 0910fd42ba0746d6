"""Parse text feeds into exact decimals and timestamps.

Values are never rounded, wrapped on overflow or shifted in time. A row that cannot be converted losslessly is
quarantined with the rejection reason and all of its raw values. Nulls are accepted, and rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.concurrency import run_concurrently
from rallylake.errors import DeliveryError, ReconciliationError
from rallylake.functions import reading
from rallylake.operators.rules import (
    ACCEPTED,
    Rule,
    first_failed_rule_index,
    value_for_rule,
    verdict,
)
from rallylake.sources.lake import Lake
from rallylake.sources.lineage import Lineage

BAD_NUMBER = "BAD_NUMBER"
OVERFLOW = "OVERFLOW"
PRECISION_LOSS = "PRECISION_LOSS"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
NONEXISTENT_TIME = "NONEXISTENT_TIME"


@dataclass(frozen=True)
class TypedFeed:
    """The schema of a feed, in output column order.

    Attributes:
        key: the key column, passed through unchanged.
        instants: the default time zone of each timestamp column, used for values without a UTC offset.
        decimals: the precision and scale of each decimal column.
        derived: SQL expressions for columns derived from the typed values.
    """

    name: str
    key: str
    instants: Mapping[str, str] = field(default_factory=dict)
    decimals: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"silver/{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine/{self.name}"

    @property
    def readers(self) -> dict[str, str]:
        timestamps = {
            name: reading.parse_timestamp(name, zone)
            for name, zone in self.instants.items()
        }
        return timestamps | {
            name: reading.parse_decimal(name, *spec)
            for name, spec in self.decimals.items()
        }

    @property
    def rules(self) -> list[Rule]:
        """Validation rules for the normalized text. Each error type is checked in all columns before the next."""
        decimals = self.decimals.items()
        timestamps = self.instants.items()
        return [
            *(
                Rule(BAD_NUMBER, name, f"NOT {reading.is_number(name)}")
                for name in self.decimals
            ),
            *(
                Rule(OVERFLOW, name, reading.overflows_decimal(name, *spec))
                for name, spec in decimals
            ),
            *(
                Rule(PRECISION_LOSS, name, reading.exceeds_scale(name, scale))
                for name, (_, scale) in decimals
            ),
            *(
                Rule(BAD_TIMESTAMP, name, f"NOT {reading.is_timestamp(name)}")
                for name in self.instants
            ),
            *(
                Rule(NONEXISTENT_TIME, name, reading.is_in_dst_gap(name, zone))
                for name, zone in timestamps
            ),
        ]


TIMED_ASSESSMENTS = TypedFeed(
    "timed_assessments",
    key="id",
    instants={"assessed_at": "America/New_York"},
    decimals={"assessment_value": (3, 2), "confidence_score": (3, 2)},
    derived={"weighted_value": "assessment_value * confidence_score"},
)


def parse_feed(feed: TypedFeed, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the typed accepted rows, and the rejected rows with ``verdict``, ``rule_column`` and ``source_values``."""
    if missing := [
        name for name in (feed.key, *feed.readers) if name not in raw_df.columns
    ]:
        raise DeliveryError(f"The feed {feed.name} lacks the columns {missing}")
    source = F.struct(feed.key, *feed.readers).alias("source")
    cleaned = raw_df.select(
        feed.key,
        *(F.expr(reading.tidy_text(name)).alias(name) for name in feed.readers),
        source,
    )
    rules, rule_index = feed.rules, F.col("broken")
    checked = cleaned.withColumn("broken", first_failed_rule_index(rules))

    typed = checked.filter(rule_index.isNull()).selectExpr(
        feed.key, *(f"{sql} {name}" for name, sql in feed.readers.items())
    )
    rejected = checked.filter(rule_index.isNotNull()).select(
        feed.key,
        verdict(rules, rule_index).alias("verdict"),
        value_for_rule(rule_index, (rule.column for rule in rules)).alias(
            "rule_column"
        ),
        F.to_json("source", {"ignoreNullFields": "false"}).alias("source_values"),
    )
    return (
        typed.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in feed.derived.items())
        ),
        rejected,
    )


def publish_feed(lake: Lake, feed: TypedFeed, raw_df: DataFrame) -> DataFrame:
    """Publish the feed's silver and quarantine tables if row counts reconcile. Return their union, with verdicts."""
    accepted, rejected = parse_feed(feed, raw_df)
    *staged, source_count = run_concurrently(
        lake.spark,
        lambda: lake.stage(feed.table, accepted),
        lambda: lake.stage(feed.quarantine_table, rejected),
        raw_df.count,
    )
    staged_count = sum(lake.scan(version).count() for version in staged)
    if staged_count != source_count:
        raise ReconciliationError(
            f"{feed.name} has {source_count} rows, but {staged_count} were accepted or quarantined"
        )
    lineage = Lineage(feed.name, lake.release).properties()
    accepted, rejected = (
        lake.scan(lake.publish(version, f"{outcome} rows of {feed.name}", **lineage))
        for version, outcome in zip(staged, ("Accepted", "Rejected"))
    )
    report = accepted.select(
        feed.key, F.lit(ACCEPTED).alias("verdict"), *accepted.columns[1:]
    )
    return report.unionByName(
        rejected.select(feed.key, "verdict"), allowMissingColumns=True
    )
