"""Pre-filter the few rows that need a join, so that the rest are not shuffled.

The bitmaps from :mod:`~rallylake.operators.id_sets` are hashed into a fixed number of words, so the filter can be
broadcast however many ids it holds. Like a Bloom filter, it has no false negatives, but its false positive rate grows
as it fills. Candidate rows therefore still need an exact check: the filter affects only cost, never results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import union_all
from rallylake.sources.scratch import materialize

BITMAP_WORDS = 1 << 18


def split_by_candidate_ids(
    df: DataFrame,
    id_sets: Mapping[str, DataFrame],
    include_when: Column | None = None,
    words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows and the remaining rows.

    A row is a candidate if any column may match its entry in ``id_sets`` or ``include_when`` is true. Null ids never
    match.
    """

    def build_slot_sql(column: str, word_sql: str) -> str:
        return f"pmod(xxhash64('{column}', {word_sql}), {words})"

    slots_df = union_all(
        id_set_df.selectExpr(f"{build_slot_sql(column, 'word')} AS _slot", "bits")
        for column, id_set_df in id_sets.items()
    )
    bitmap_df = materialize(
        slots_df.groupBy("_slot").agg(F.bit_or("bits").alias("_bits")), "sieve"
    )
    flagged_df = df.withColumn(
        "_caught",
        F.lit(False) if include_when is None else include_when.eqNullSafe(True),
    )
    for column in id_sets:
        flagged_df = (
            flagged_df.withColumn(
                "_slot",
                F.expr(build_slot_sql(column, f"shiftright(bigint({column}), 6)")),
            )
            .join(F.broadcast(bitmap_df), "_slot", "left")
            .select(
                *df.columns,
                F.expr(
                    f"_caught OR getbit(_bits, int({column} & 63)) <=> 1 AS _caught"
                ),
            )
        )
    return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
        "NOT _caught"
    ).drop("_caught")
