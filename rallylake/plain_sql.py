"""Reference DuckDB queries that define each job's expected output, over raw tables registered under their own names.

The statements are written for clarity rather than scale and share no code with the Spark jobs, which are tested
against them. Each lives in the ``sql`` folder of its job's package and references other statements as ``${name}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files(*roots: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *roots)
        for path in root.glob("*/sql/*.sql")
    }


def build_statement(
    name: str, accepted_only: bool = False, roots: Sequence[Path] = ()
) -> str:
    """Build a self-contained query. With ``accepted_only``, ``kept_*`` CTEs select rows that pass silver validation."""
    ctes = resolve_statement_parts(name, accepted_only, roots)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def resolve_statement_parts(
    name: str, accepted_only: bool = False, roots: Sequence[Path] = ()
) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, in dependency order."""
    files = find_statement_files(*roots)
    ctes: dict[str, str] = {}

    def resolve_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            template = Template(_load_sql(cte_name, files, accepted_only))
            for dependency in template.get_identifiers():
                resolve_cte(dependency)
            ctes[cte_name] = template.substitute(
                {dependency: dependency for dependency in template.get_identifiers()}
            )

    resolve_cte(name)
    return ctes


def _load_sql(name: str, files: Mapping[str, Path], accepted_only: bool) -> str:
    """Load a statement's SQL template.

    ``kept_<entity>`` and ``accepted_<entity>`` are generated inline, since their filters are the same for every entity.
    """
    stage, _, entity = name.partition("_")
    if stage == "accepted" or (stage == "kept" and accepted_only):
        return f"SELECT * FROM ${{judged_{entity}}} WHERE verdict = 'ACCEPTED'"
    if stage == "kept":
        return f"SELECT * FROM ${{read_{entity}}} WHERE place = 1"
    return files[name].read_text()
