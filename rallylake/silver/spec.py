"""Dataclasses and helpers for declaring an entity's conform rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rallylake.operators.rules import DUPLICATE, MISSING_KEY, ORPHAN, Rule
from rallylake.sources.catalog import ENTITIES
from rallylake.sources.layout import Layout

FOREIGN_KEY_RULE = Rule(ORPHAN, "", "")
"""Placeholder for one rule per :class:`ParentReference`, failing on an unaccepted parent or a null required key."""


@dataclass(frozen=True)
class ParentReference:
    """A foreign key from ``column`` to an accepted ``entity`` row. ``carry`` is SQL for the parent columns to add."""

    entity: str
    column: str
    required: bool = True
    carry: tuple[str, ...] = ()


@dataclass(frozen=True)
class TransformStep:
    """A transform that takes the entity's DataFrame, followed by one DataFrame per entity in ``reads``."""

    apply: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class ConformSpec:
    """Validation, deduplication and enrichment steps for one entity, applied in the order listed below.

    SQL in ``rules`` and ``derived`` can reference the parsed values, the normalized text in the ``source`` struct, and
    ``_release_date`` if the spec is ``dated``. Temporary columns start with an underscore and are not published.

    Attributes:
        prepare: adds columns from other *raw* tables before the rules run.
        rules: evaluated in order, after the key check; the best passing row for each id is accepted.
        derived: columns computed from a single accepted row. Child entities can select these with ``carry``.
        finish: adds columns that depend on other *accepted* rows.
        final_rules: rules that can only be evaluated after ``finish``.
        warning: SQL predicate that flags an accepted row with a warning.
        headline: the columns included in the verdict report.
        name_column: a name column that identifies the row like its key does, so its failures are critical.
    """

    entity: str
    surrogate_key: str
    headline: tuple[str, ...]
    rules: tuple[Rule, ...]
    parents: tuple[ParentReference, ...] = ()
    dated: bool = False
    prepare: TransformStep | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    finish: TransformStep | None = None
    final_rules: tuple[Rule, ...] = ()
    warning: str = "false"
    name_column: str | None = None

    @property
    def layout(self) -> Layout:
        return ENTITIES[self.entity]

    @property
    def job(self) -> str:
        return f"conform_{self.entity}"

    @property
    def silver_table(self) -> str:
        return f"silver/{self.entity}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine/{self.entity}"

    @property
    def row_rules(self) -> list[Rule]:
        """The rules that depend only on a row and its parents, starting with the missing-key check."""
        key_rule = Rule(MISSING_KEY, self.layout.key, f"{self.layout.key} IS NULL")
        orphan_rules = [
            Rule(ORPHAN, parent.column, f"_orphan_{parent.column}")
            for parent in self.parents
        ]
        return [
            key_rule,
            *(
                expanded
                for rule in self.rules
                for expanded in (orphan_rules if rule is FOREIGN_KEY_RULE else [rule])
            ),
        ]

    @property
    def all_rules(self) -> list[Rule]:
        """All rules in evaluation order. A rejected row stores the index of its failed rule in this list."""
        return [
            *self.row_rules,
            Rule(DUPLICATE, self.layout.key, "NOT best"),
            *self.final_rules,
        ]

    def rule_id(self, rule: Rule) -> str:
        return f"{self.entity}.{rule.column}.{rule.reason.lower()}"

    def severity(self, rule: Rule) -> str:
        """Return ``CRITICAL`` for a missing key or a rule on ``name_column``, otherwise ``ERROR``."""
        return (
            "CRITICAL"
            if rule.reason == MISSING_KEY or rule.column == self.name_column
            else "ERROR"
        )

    @property
    def needs(self) -> list[str]:
        """The entities that must be conformed first."""
        dependencies = {parent.entity for parent in self.parents} | set(
            self.finish.reads if self.finish else ()
        )
        return sorted(dependencies | {"batches"} if self.dated else dependencies)


def unreadable(layout: Layout, column: str) -> str:
    """Return a SQL predicate matching non-null source text that cannot be parsed as its date, number or code type."""
    return f"(source.{column} IS NOT NULL AND {layout[column].read_name} IS NULL)"


def build_parse_rules(reason: str, layout: Layout, *columns: str) -> list[Rule]:
    """Build one rule per column that fails when the value cannot be parsed (see :func:`unreadable`)."""
    return [Rule(reason, column, unreadable(layout, column)) for column in columns]
