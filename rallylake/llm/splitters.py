"""Binary search for a column's values in a short sorted list, as a native Spark expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def as_json(value: Column) -> Column:
    """Serialize a value of any type to the JSON format that :class:`Splitters` expects."""
    json_array = F.to_json(F.array(value))
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)


class Splitters:
    """Ascending split points, given as JSON, that the optimizer constant-folds into one array literal."""

    def __init__(self, values: Sequence[str], data_type: DataType):
        self._count = len(values)
        self._values = F.from_json(F.lit(f"[{','.join(values)}]"), ArrayType(data_type))

    def at(self, index: Column) -> Column:
        """Return the split point at the zero-based ``index``, or null if it is out of bounds."""
        return F.get(self._values, index)

    def count_up_to(self, value: Column) -> Column:
        """Count the split points less than or equal to ``value``. Return 0 for null."""

        def advance_search(state: Column, step: Column) -> Column:
            should_advance = self.at(state["count"] + step - 1) <= state["value"]
            return state.withField(
                "count", state["count"] + F.when(should_advance, step).otherwise(0)
            )

        steps = F.lit(
            [1 << power for power in reversed(range(max(self._count.bit_length(), 1)))]
        )
        return F.aggregate(
            steps,
            F.struct(value.alias("value"), F.lit(0).alias("count")),
            advance_search,
        )["count"]
