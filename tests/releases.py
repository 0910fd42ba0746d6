"""Generators for test releases. All people, clubs and data errors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rallylake.sources.catalog import SOURCES
from rallylake.sources.layout import Field, FieldKind, Layout

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

# Deliberately malformed and boundary values, keyed by field kind.
_INVALID_DATES = [
    "2024-02-30",
    "0000-01-01",
    "2024-1-05",
    "05/01/2024",
    "2024-03-01\n",
    "2024-03-01 10:00",
    "٢٠٢٤-٠١-٠١",
]
_EDGE_CASE_VALUES = {
    FieldKind.ID: [0, -7, 2**63 - 1, -(2**63)],
    FieldKind.INT: [0, -1, 1, 2, 3, 2**31 - 1, -(2**31)],
    FieldKind.DOUBLE: [
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        85.0,
        9999.0,
    ],
    FieldKind.TEXT: [
        "",
        "  ",
        "\tZoë \n Ångström ",
        "名前",
        "𝒜",
        "Ａ",
        "x||y",
        "word " * 2000,
    ],
    FieldKind.CODE: ["", "unknown", "\tUSA", "é"],
    FieldKind.DATE: [*_INVALID_DATES, "", "2024-03", "1000-02-28", "2004-02-29"],
    FieldKind.MONTH: [*_INVALID_DATES, "2024-13", "0001-01"],
    FieldKind.NUMBER: [
        "1e3",
        "+5",
        "5.",
        ".5",
        "NaN",
        "1,5",
        "-0",
        "-2.5",
        "1234567890123456",
        "3\n",
    ],
}


def make_arrow_table(layout: Layout, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.allowed_types[0]]) for field in layout.fields
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(layout.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_release(
    release_dir: Path, tables: Mapping[str, Sequence], filler: Sequence = ()
) -> str:
    release_dir.mkdir(exist_ok=True)
    for layout in SOURCES:
        pq.write_table(
            make_arrow_table(layout, tables.get(layout.name, filler)),
            release_dir / layout.file_name,
        )
    return str(release_dir)


def generate_valid_release(
    seed: int, players: int = 48, teams: int = 60, matches: int = 700
) -> dict[str, list[tuple]]:
    """Generate fourteen months of federation data with no data quality errors."""
    rng = random.Random(seed)

    def random_date(min_offset: int, max_offset: int) -> str:
        return (
            date(2024, 1, 1) + timedelta(rng.randint(min_offset, max_offset))
        ).isoformat()

    def get_country(entity_id: int) -> str:
        return ("USA", "CAN")[entity_id % 2]

    player_ids = range(1, players + 1)
    rosters = dict(
        enumerate(
            rng.sample(
                [(a, b) for a in player_ids for b in player_ids if a < b], teams
            ),
            start=1,
        )
    )
    tables = {
        "regions": [(n, f"Region {n}", "AB", get_country(n)) for n in range(1, 13)],
        "monthly_batches": [
            (n + 1, f"{2024 + n // 12}-{n % 12 + 1:02d}", n, "monthly", "closed")
            for n in range(14)
        ],
        "player_master": [
            (
                n,
                "Pat",
                f"Doe{n}",
                None,
                random_date(-25000, -5000),
                "MF"[n % 3 % 2],
                "R",
                n % 12 + 1,
                get_country(n),
            )
            + (f"{rng.uniform(1300, 1700):.1f}", round(rng.random(), 2), "ACTIVE")
            for n in player_ids
        ],
        "player_registrations": [
            (
                n,
                n % players + 1,
                1,
                random_date(-400, 300)[:7],
                rng.choice([None, random_date(301, 500)]),
                "online",
            )
            for n in range(90)
        ],
        "player_assessment_history": [
            (
                n,
                rng.choice(player_ids),
                2,
                random_date(0, 396),
                "coach",
                f"{rng.uniform(2, 6):.2f}",
                f"{rng.random():.2f}",
            )
            for n in range(500)
        ],
        "club_memberships": [
            (
                n,
                n % 9,
                rng.choice(player_ids),
                random_date(0, 200),
                random_date(200, 500),
                f"Club {n % 9}",
                n % 9 + 1,
                None,
                "2001-05-01",
            )
            for n in range(120)
        ],
        "teams": [
            (
                n,
                "competitive",
                ("mens_doubles", "mixed_doubles")[n // 2 % 2],
                "active",
                get_country(n),
                "2023-06-01",
            )
            for n in rosters
        ],
        "team_memberships": [
            (2 * team + position, team, player, position + 1, "2023-06-01")
            for team, roster in rosters.items()
            for position, player in enumerate(roster)
        ],
        **{
            name: []
            for name in (
                "match_records",
                "match_teams",
                "match_team_players",
                "match_games",
            )
        },
    }
    for match in range(1, matches + 1):
        team_one = rng.choice(list(rosters))
        team_two = rng.choice(
            [
                team
                for team in rosters
                if not set(rosters[team]) & set(rosters[team_one])
            ]
        )
        winner, match_date = rng.choice([1, 2]), random_date(0, 420)
        batch_id = next(
            batch[0]
            for batch in tables["monthly_batches"]
            if match_date.startswith(batch[1])
        )
        tables["match_records"].append(
            (
                match,
                match_date,
                rng.randint(1, 12),
                "league",
                "indoor",
                "best_of_3",
                (team_one, team_two)[winner - 1],
                batch_id,
            )
        )
        for team_number, team in enumerate((team_one, team_two), start=1):
            match_team_id = 2 * match + team_number
            tables["match_teams"].append(
                (
                    match_team_id,
                    match,
                    team_number,
                    team,
                    float(rng.randrange(1400, 1600, 10)),
                )
            )
            for position, player in enumerate(rosters[team]):
                tables["match_team_players"].append(
                    (
                        2 * match_team_id + position,
                        match_team_id,
                        player,
                        position + 1,
                        rng.uniform(1300, 1700),
                    )
                )
        for game_number, game_winner in enumerate(
            rng.choice([[winner], [winner] * 2, [3 - winner, winner, winner]]), start=1
        ):
            points = [rng.randint(0, 9)] * 2
            points[game_winner - 1] = rng.choice([11, 11, 12])
            point_share = round(points[0] / sum(points), 4)
            tables["match_games"].append(
                (
                    4 * match + game_number,
                    match,
                    game_number,
                    *points,
                    game_winner,
                    11,
                    2,
                    point_share,
                )
            )
    return tables


def generate_dirty_release(seed: int) -> dict[str, list[dict]]:
    """Generate a release with roster changes, nulls, edge cases, synonyms, padding, duplicates and revised rows."""
    rng = random.Random(seed)
    tables = generate_valid_release(seed)
    dates = [
        None,
        None,
        "2024-02-01",
        "2024-06-15",
        "2024-06-16",
        "2024-11-30",
        "2025-02-01",
        "2025-09-01",
    ]
    for team in range(100, 130):
        team_type, division = rng.choice(
            [
                ("ad hoc", "OPEN"),
                ("WOMENS_DOUBLES", None),
                ("competitive", "MENS"),
                ("", ""),
            ]
        )
        status = rng.choice(["active", "active", "dormant", "retired"])
        tables["teams"].append(
            (
                team,
                team_type,
                division,
                status,
                "US",
                rng.choice(dates),
                rng.choice(dates),
            )
        )
        start = 2 * rng.randrange(20)
        for _, _, player, position, _ in (
            tables["team_memberships"][start : start + rng.choice([2, 2, 3])] * 2
        ):
            key = 1000 + len(tables["team_memberships"])
            tables["team_memberships"].append(
                (key, team, player, position, rng.choice(dates), rng.choice(dates))
            )
    tables["match_teams"] = [
        (
            (*row[:3], rng.choice([None, None, rng.randrange(100, 130)]), row[4])
            if rng.random() < 0.12
            else row
        )
        for row in tables["match_teams"]
    ]

    def corrupt_value(field: Field, value, column_values: list):
        candidates = [
            None,
            None,
            rng.choice(column_values),
            rng.choice(_EDGE_CASE_VALUES[field.kind]),
        ]
        if isinstance(value, str):
            candidates += [f" {value}  ", value.swapcase()]
        if field.domain:
            candidates.append(
                rng.choice(
                    [
                        name
                        for code, synonyms in field.domain.items()
                        for name in (code, *synonyms)
                    ]
                )
            )
        return rng.choice(candidates)

    def corrupt_row(layout: Layout, row: dict, columns: dict, rate: float) -> dict:
        corrupted = {
            field.name: corrupt_value(field, row[field.name], columns[field.name])
            for field in layout.fields
        }
        return {
            name: corrupted[name] if rng.random() < rate else value
            for name, value in row.items()
        }

    dirty_tables = {}
    for layout in SOURCES:
        table = make_arrow_table(layout, tables[layout.name])
        columns = table.to_pydict()
        rows = [corrupt_row(layout, row, columns, 0.012) for row in table.to_pylist()]
        duplicates = rng.choices(rows, k=40 + len(rows) // 30)
        rows += [
            corrupt_row(layout, row, columns, rng.choice([0, 0.3]))
            for row in duplicates
        ]
        dirty_tables[layout.name] = rng.sample(rows, len(rows))
    return dirty_tables
