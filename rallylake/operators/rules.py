"""Ordered validation rules: a row's verdict is the reason code of the first rule that it fails."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylake.functions.reading import text_literal

ACCEPTED = "ACCEPTED"
MISSING_KEY = "MISSING_PRIMARY_KEY"
MISSING_VALUE = "MISSING_REQUIRED_COLUMN"
ORPHAN = "ORPHAN_FOREIGN_KEY"
INVALID_DATE = "INVALID_DATE"
INVALID_DATE_RANGE = "INVALID_DATE_RANGE"
INVALID_CODE = "INVALID_DOMAIN_VALUE"
BAD_NUMBER = "INVALID_DATA_TYPE"
OUT_OF_RANGE = "VALUE_OUT_OF_RANGE"
DUPLICATE = "DUPLICATE_BUSINESS_KEY"

_REASON_MESSAGES = {
    MISSING_KEY: "is missing",
    MISSING_VALUE: "is missing",
    ORPHAN: "does not name an accepted row",
    INVALID_DATE: "is not a readable date",
    INVALID_CODE: "is not a listed value",
    BAD_NUMBER: "is not a readable number",
    DUPLICATE: "also belongs to a better row",
}


class Rule(NamedTuple):
    """A validation rule for ``column``. A row fails if the SQL predicate ``broken_when`` is true; null passes."""

    reason: str
    column: str
    broken_when: str
    fault: str | None = None

    @property
    def detail(self) -> str:
        return f"{self.column} {self.fault or _REASON_MESSAGES.get(self.reason, 'is not valid')}"


def first_failed_rule_index(rules: Sequence[Rule], start: int = 0) -> Column:
    """Return the index of the first failed rule, counting from ``start``, or null if all rules pass."""
    branches = " ".join(
        f"WHEN {rule.broken_when} THEN {index}"
        for index, rule in enumerate(rules, start)
    )
    return F.expr(f"CASE {branches} END")


def value_for_rule(rule_index: Column, values: Iterable[str]) -> Column:
    """Return the element of ``values`` at ``rule_index``."""
    return F.get(F.expr(f"array({', '.join(map(text_literal, values))})"), rule_index)


def verdict(rules: Sequence[Rule], failed_index: Column | None = None) -> Column:
    """Return the first failed rule's reason code, or ``ACCEPTED``. Pass ``failed_index`` if it is already computed."""
    rule_index = (
        first_failed_rule_index(rules) if failed_index is None else failed_index
    )
    return F.coalesce(
        value_for_rule(rule_index, (rule.reason for rule in rules)), F.lit(ACCEPTED)
    )


def is_accepted() -> Column:
    return F.expr(f"verdict = '{ACCEPTED}'")
