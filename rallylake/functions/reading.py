"""SQL expressions for normalizing and parsing source values.

*Normalization* removes insignificant differences: padding, the case of codes, NaN. *Parsing* converts a normalized
string to a date, timestamp, double, decimal or allowed code, and returns null for malformed input instead of failing.

These functions take and return SQL strings, so a single ``selectExpr`` can normalize or parse a whole table and the
same expressions can be reused in conform rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

Domain = Mapping[str, tuple[str, ...]]
"""Maps each allowed value of a code to its synonyms."""

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)"
_TIMESTAMP_PATTERN = rf"\A.{{10}}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?{_UTC_OFFSET_PATTERN}?\z"


def quoted(column: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_snake_case(column: str) -> str:
    """Convert a column name to snake case: ``'Team ID'``, ``'teamId'`` and ``'team-id'`` all become ``'team_id'``."""
    return re.sub(r"[\W_]+|(?<=[a-z])(?=[A-Z])", "_", column).strip("_").lower()


def tidy_text(value: str) -> str:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return f"nullif(trim({value}), '')"


def tidy_code(value: str) -> str:
    """Trim and uppercase a code, converting empty strings to null."""
    return f"upper({tidy_text(value)})"


def normalize_double(value: str) -> str:
    """Convert NaN and infinities to null. Adding zero normalizes -0.0 to 0.0."""
    return f"if(abs({value}) < double('Infinity'), {value} + 0D, NULL)"


def single_spaced(value: str) -> str:
    """Collapse each run of spaces, tabs and line breaks into one space, then apply :func:`tidy_text`."""
    return tidy_text(rf"regexp_replace({value}, r'[ \t\r\n]+', ' ')")


def read_date(value: str) -> str:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"if({value} RLIKE r'{_DATE_PATTERN}', try_cast({value} AS date), NULL)"


def read_month(value: str) -> str:
    """Parse a date, treating ``yyyy-MM`` as the first day of that month."""
    return read_date(f"if(length({value}) = 7, concat({value}, '-01'), {value})")


def read_number(value: str) -> str:
    """Parse a plain decimal number (no exponent, plus sign or thousands separator) as a double."""
    return f"if({is_number(value)}, try_cast({value} AS double), NULL)"


def is_number(value: str) -> str:
    return f"({value} RLIKE r'{_NUMBER_PATTERN}')"


def overflows_decimal(number: str, precision: int, scale: int) -> str:
    """Check whether a number has more integer digits than the decimal type allows, ignoring leading zeros."""
    return rf"({number} RLIKE r'\A-?0*[1-9][0-9]{{{precision - scale}}}')"


def exceeds_scale(number: str, scale: int) -> str:
    """Check whether a number has a nonzero digit beyond ``scale`` decimal places."""
    return rf"({number} RLIKE r'\.[0-9]{{{scale}}}0*+[1-9]')"


def parse_decimal(value: str, precision: int, scale: int) -> str:
    """Parse a plain number as an exact decimal. Unlike a cast, return null instead of rounding if it does not fit."""
    fits_scale = f"{is_number(value)} AND NOT {exceeds_scale(value, scale)}"
    truncated = rf"regexp_extract({value}, r'\A[^.]*(?:\.[0-9]{{0,{scale}}})?', 0)"
    return f"if({fits_scale}, try_cast({truncated} AS decimal({precision}, {scale})), NULL)"


def is_timestamp(value: str) -> str:
    """Check for a valid date, ``T`` or a space, and ``HH:mm:ss`` with up to six fractional digits.

    A trailing ``Z`` or UTC offset such as ``-03:30`` is optional.
    """
    return f"nvl2({value}, {value} RLIKE r'{_TIMESTAMP_PATTERN}' AND {read_date(f'left({value}, 10)')} IS NOT NULL, NULL)"


def is_in_dst_gap(timestamp: str, zone: str) -> str:
    """Check whether a timestamp without an offset falls in a daylight saving time gap in ``zone``."""
    local_ts = f"try_cast({timestamp} AS timestamp_ntz)"
    zone = text_literal(zone)
    round_trip = (
        f"convert_timezone('UTC', {zone}, convert_timezone({zone}, 'UTC', {local_ts}))"
    )
    return f"(NOT {_has_offset(timestamp)} AND {round_trip} <> {local_ts})"


def parse_timestamp(value: str, zone: str) -> str:
    """Parse a timestamp, interpreting it in ``zone`` unless it has an offset. The session time zone is ignored.

    An ambiguous local time (DST overlap) resolves to the earlier instant; a nonexistent one (DST gap) returns null.
    """
    zoned = (
        f"if({_has_offset(value)}, {value}, concat({value}, ' ', {text_literal(zone)}))"
    )
    return f"if({is_timestamp(value)} AND NOT {is_in_dst_gap(value, zone)}, try_cast({zoned} AS timestamp_ltz), NULL)"


def parse_code(value: str, domain: Domain) -> str:
    """Map a code or one of its synonyms to the canonical value in ``domain``."""
    when_clauses = (
        f"WHEN {value} IN ({', '.join(map(text_literal, (code, *synonyms)))}) THEN {text_literal(code)}"
        for code, synonyms in domain.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def _has_offset(timestamp: str) -> str:
    return rf"({timestamp} RLIKE r'{_UTC_OFFSET_PATTERN}\z')"
