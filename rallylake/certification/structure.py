"""Structural checks on raw data: schemas, primary keys, foreign keys and match structure."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylake.functions.hashing import schema_hash
from rallylake.operators.id_sets import count_orphans
from rallylake.operators.joins import left_join_all, union_all
from rallylake.operators.keys import count_orphan_rows, sample_keys_per_group
from rallylake.operators.pairs import find_cooccurring_pairs
from rallylake.sources.catalog import (
    GAMES,
    MATCHES,
    FOREIGN_KEYS,
    SIDES,
    SLOTS,
    SOURCES,
    TEAM_MEMBERSHIPS,
)
from rallylake.sources.layout import Layout
from rallylake.sources.logs import LogSpec
from rallylake.sources.release import RawRelease
from rallylake.sources.scratch import create_literal_df

SCHEMA_LOG = LogSpec(
    "schemas",
    "table_name string, schema_hash string, position int, column_name string, data_type string",
    required=("table_name", "schema_hash", "position", "column_name", "data_type"),
)

SCHEMA_RULES = ("REQUIRED_COLUMNS", "COLUMN_TYPES")
MATCH_RULES = (
    "side_count",
    "player_count",
    "game_sequence",
    "game_score",
    "pair_identity",
    "winner",
)


def row_counts(raw: RawRelease, layouts: Sequence[Layout] = SOURCES) -> DataFrame:
    """Return the ``row_count`` of each ``source_table``."""
    return union_all(
        df.selectExpr(f"'{layout.name}' AS source_table", "count(*) AS row_count")
        for layout, df in zip(layouts, raw.open(*layouts))
    )


def check_schemas(raw: RawRelease, layouts: Sequence[Layout] = SOURCES) -> DataFrame:
    """Count the missing required columns and the columns with a disallowed type in each source."""
    results = []
    for layout, df in zip(layouts, raw.open(*layouts)):
        dtypes, fingerprint = dict(df.dtypes), schema_hash(df.schema)
        present_fields = [field for field in layout.fields if field.name in dtypes]
        mistyped_fields = [
            field
            for field in present_fields
            if dtypes[field.name] not in field.allowed_types
        ]
        error_counts = len(layout.fields) - len(present_fields), len(mistyped_fields)
        results += [
            (layout.name, rule, affected, fingerprint)
            for rule, affected in zip(SCHEMA_RULES, error_counts)
        ]
    checks = create_literal_df(
        raw.spark,
        results,
        "source_table string, rule string, affected int, schema_hash string",
    )
    return checks.join(row_counts(raw, layouts), "source_table").select(
        "source_table",
        "rule",
        "affected",
        _status_column("affected = 0"),
        "row_count",
        "schema_hash",
    )


def describe_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per table and column, for the log that tracks schema changes across runs."""
    rows = (
        (
            table,
            schema_hash(schema),
            position,
            field.name,
            field.dataType.simpleString(),
        )
        for table, schema in schemas.items()
        for position, field in enumerate(schema, start=1)
    )
    return create_literal_df(spark, rows, SCHEMA_LOG.fields)


def check_primary_keys(
    raw: RawRelease, layouts: Sequence[Layout] = SOURCES
) -> DataFrame:
    """Count null and duplicate primary keys per source, and report the smallest duplicate keys as samples."""
    raw.open(*layouts)
    keys = union_all(
        raw.rows(layout).selectExpr(
            f"'{layout.name}' AS source_table", f"{layout.key} AS key"
        )
        for layout in layouts
    )
    counts = keys.groupBy("source_table", "key").agg(F.count("*").alias("copies"))
    totals = counts.groupBy("source_table").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(copies) FILTER (WHERE key IS NULL) AS null_key_rows"),
        F.expr("count(key) FILTER (WHERE copies > 1) AS duplicate_keys"),
        F.expr(
            "sum(copies) FILTER (WHERE copies > 1 AND key IS NOT NULL) AS duplicate_rows"
        ),
    )
    tables = create_literal_df(
        raw.spark, [(layout.name,) for layout in layouts], "source_table string"
    )
    report = left_join_all(
        tables,
        "source_table",
        totals,
        sample_keys_per_group(counts.filter("copies > 1"), ["source_table"]),
    )
    return (
        report.fillna(0)
        .fillna("")
        .select("*", _status_column("null_key_rows = 0 AND duplicate_keys = 0"))
    )


def check_foreign_keys(
    raw: RawRelease,
    relations: Iterable[tuple[Layout, str, Layout]] = FOREIGN_KEYS,
    samples: bool = False,
) -> DataFrame:
    """Count orphan child rows per foreign key. With ``samples``, also report the smallest and largest orphan key."""
    relations = list(relations)
    parents = list(dict.fromkeys(parent for _, _, parent in relations))
    raw.open(*{layout for child, _, parent in relations for layout in (child, parent)})
    child_keys = union_all(
        raw.rows(child).selectExpr(
            f"{index} AS relation",
            f"{parents.index(parent)} AS parent",
            f"{column} AS id",
        )
        for index, (child, column, parent) in enumerate(relations)
    )
    parent_keys = union_all(
        raw.rows(parent).selectExpr(f"{i} AS parent", f"{parent.key} AS id")
        for i, parent in enumerate(parents)
    )
    relations_df = create_literal_df(
        raw.spark,
        (
            (index, child.name, column, parent.name)
            for index, (child, column, parent) in enumerate(relations)
        ),
        "relation int, child_table string, child_column string, parent_table string",
    )
    count_cols = ["checked_rows", "orphan_rows", "orphan_keys"]
    sample_keys = F.expr(
        "array_join(array_distinct(array(string(least_key), string(greatest_key))), ',') AS sample_keys"
    )
    report = left_join_all(
        relations_df, "relation", count_orphans(child_keys, parent_keys)
    ).fillna(0, count_cols)
    return report.select(
        *relations_df.columns[1:],
        *count_cols,
        *([sample_keys] if samples else []),
        _status_column("orphan_rows = 0"),
    )


def find_pair_identity_conflicts(memberships: DataFrame) -> DataFrame:
    """Return the player pairs that share more than one team, regardless of membership dates."""
    pairs = find_cooccurring_pairs(memberships, "team_id", "player_id")
    return pairs.toDF(
        "player_one", "player_two", "team_count", "first_team_id", "last_team_id"
    )


def check_match_structure(raw: RawRelease) -> DataFrame:
    """Count violations of each match rule: side and player counts, game numbers, scores, pair identity and winner."""
    raw.open(MATCHES, SIDES, SLOTS, GAMES, TEAM_MEMBERSHIPS)
    sides, games = raw.rows(SIDES), raw.rows(GAMES)
    lineups = (
        raw.rows(SLOTS)
        .groupBy("match_team_id")
        .agg(F.count_distinct("player_id").alias("players"))
    )
    game_number_counts = games.groupBy("match_id", "game_number").count()
    is_valid_score = """team_one_score >= 0 AND team_two_score >= 0 AND CASE winning_team_number
        WHEN 1 THEN team_one_score > team_two_score
        WHEN 2 THEN team_two_score > team_one_score
        ELSE team_one_score <> team_two_score
    END"""
    violations = {
        "side_count": sides.groupBy("match_id").count().filter("count <> 2"),
        "player_count": lineups.filter("players <> 2"),
        "game_sequence": game_number_counts.filter(
            "game_number IS NULL OR game_number < 1 OR count > 1"
        ),
        "game_score": games.filter(f"({is_valid_score}) IS NOT TRUE"),
        "pair_identity": find_pair_identity_conflicts(raw.rows(TEAM_MEMBERSHIPS)),
    }
    counts = [
        df.selectExpr(f"'{rule}' AS rule", "count(*) AS affected")
        for rule, df in violations.items()
    ]
    orphan_winners = count_orphan_rows(
        raw.rows(MATCHES).filter("winning_team_id IS NOT NULL"),
        ["id", "winning_team_id"],
        sides,
        ["match_id", "team_id"],
        skip_nulls=False,
    )
    counts.append(
        orphan_winners.selectExpr("'winner' AS rule", "orphan_rows AS affected")
    )
    return union_all(counts).select("*", _status_column("affected = 0"))


def _status_column(pass_condition: str) -> Column:
    return F.expr(f"if({pass_condition}, 'PASS', 'FAIL') AS status")
