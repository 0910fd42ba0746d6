"""SHA-256 hashes of records, keys and schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylake.functions.reading import quoted

# Serialization format for record hashing. Changing either value invalidates all stored record hashes.
VALUE_SEPARATOR = "||"
NULL_PLACEHOLDER = "__NULL__"


def record_hash(columns: Iterable[str], inside: str | None = None) -> Column:
    """Hash the columns' values cast to strings. If ``inside`` is set, read them as fields of that struct column."""
    prefix = f"{quoted(inside)}." if inside else ""
    values = ", ".join(
        f"coalesce(CAST({prefix}{quoted(name)} AS string), '{NULL_PLACEHOLDER}')"
        for name in columns
    )
    return F.expr(f"sha2(concat_ws('{VALUE_SEPARATOR}', {values}), 256)")


def surrogate_key(business_key: str) -> Column:
    """Hash the business key into a surrogate key that is stable across runs and releases."""
    return F.sha2(F.col(business_key).cast("string"), 256)


def schema_hash(schema: StructType) -> str:
    """Hash the schema's column names, types, nullability and order."""
    serialized = "|".join(
        f"{field.name}:{field.dataType.simpleString()}:{field.nullable}"
        for field in schema
    )
    return hashlib.sha256(serialized.encode()).hexdigest()
