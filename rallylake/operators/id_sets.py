"""Exact sets of bigint ids, stored as bitmaps.

A set is a table with one row per ``word`` of 64 consecutive ids, where ``bits`` is the membership bitmask. Words are
aggregated map-side, so sequential ids shuffle as one row per 64, a hot id as one row per task, and sparse ids as no
more rows than they would without bitmaps. Wider bitmaps, such as those of ``bitmap_construct_agg``, would use four
kilobytes per sparse id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.operators.joins import join_dimension
from rallylake.sources.scratch import materialize

MAX_BROADCAST_WORDS = 1_000_000


def build_id_set(
    df: DataFrame, id_column: str, group_columns: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Build an id set per group. Null ids map to a word with no bits, so ``sums`` in the same pass cover every row."""
    grouped = df.selectExpr("*", *_word_and_bit(id_column)).groupBy(
        *group_columns, "word"
    )
    return grouped.agg(
        F.bit_or("bit").alias("bits"),
        *(total.alias(name) for name, total in sums.items()),
    )


def count_distinct_ids(
    id_set_df: DataFrame, group_columns: Sequence[str] = (), count_column: str = "ids"
) -> DataFrame:
    """Return the exact distinct id count per group, along with the totals of the set's sum columns."""
    sums = (
        F.sum(name).alias(name)
        for name in id_set_df.drop(*group_columns, "word", "bits").columns
    )
    return id_set_df.groupBy(*group_columns).agg(
        F.expr(f"coalesce(sum(bit_count(bits)), 0) AS {count_column}"), *sums
    )


def set_difference(
    left_df: DataFrame, right_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the set of ids that are in ``left_df`` but not in ``right_df``, per group."""
    joined_df = left_df.join(
        right_df.withColumnRenamed("bits", "taken"), [*group_columns, "word"], "left"
    )
    return joined_df.selectExpr(
        *group_columns, "word", "bits & ~zeroifnull(taken) AS bits"
    ).filter("bits <> 0")


def find_candidate_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return a superset of the duplicate ids, without aggregating to one row per id.

    An id with an even row count cancels out of its word's XOR. If two rows for each such id and one for every other id
    account for all rows in a 16-bit segment, those are its only duplicates. Otherwise all of its ids are candidates.
    """
    encoded_df = df.filter(f"{id_column} IS NOT NULL").selectExpr(
        *_word_and_bit(id_column)
    )
    segment_masks = {
        f"rows_{shift}": f"shiftleft(65535L, {shift})" for shift in range(0, 64, 16)
    }
    words_df = encoded_df.groupBy("word").agg(
        F.expr("bit_or(bit) AS seen"),
        F.expr("bit_or(bit) & ~bit_xor(bit) AS even"),
        *(
            F.expr(f"count_if(bit & {mask} <> 0) AS {name}")
            for name, mask in segment_masks.items()
        ),
    )
    candidate_masks = (
        f"if({name} > bit_count(seen & {mask}) + bit_count(even & {mask}), seen & {mask}, 0)"
        for name, mask in segment_masks.items()
    )
    return words_df.selectExpr(
        "word", f"even | {' | '.join(candidate_masks)} AS bits"
    ).filter("bits <> 0")


def materialize_id_set(id_set_df: DataFrame, label: str) -> DataFrame:
    """Materialize the set and, if it has at most :data:`MAX_BROADCAST_WORDS` words, broadcast it to avoid a shuffle."""
    id_set_df = materialize(id_set_df, label)
    return (
        F.broadcast(id_set_df)
        if id_set_df.count() <= MAX_BROADCAST_WORDS
        else id_set_df
    )


def flag_members(
    df: DataFrame, id_column: str, id_set_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, indicating whether each row's id is in the set. Null ids are never members."""
    joined_df = join_dimension(
        df.selectExpr("*", *_word_and_bit(id_column)), id_set_df, "word"
    )
    return joined_df.select(
        *df.columns, F.expr("(bits & bit <> 0) IS TRUE").alias(flag_column)
    )


def count_orphans(
    references_df: DataFrame,
    keys_df: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Count the references per ``relation`` whose ``id`` is missing from ``keys_df`` for the same ``parent``.

    Returns ``checked_rows``, ``orphan_rows``, the distinct ``orphan_keys`` count, and the orphans' ``least_key`` and
    ``greatest_key``. Null references are skipped. The orphan id set is computed first. If it is small, as it is for
    any usable table, it is broadcast; otherwise the references are counted per id and shuffled.
    """
    id_sets = (build_id_set(df, "id", ["parent"]) for df in (references_df, keys_df))
    orphans_df = materialize(set_difference(*id_sets, ["parent"]), "orphan-ids")
    counts_df = references_df.filter("id IS NOT NULL").withColumn("count", F.lit(1))
    if orphans_df.count() <= max_broadcast_words:
        orphans_df = F.broadcast(orphans_df)
    else:
        counts_df = counts_df.groupBy("relation", "parent", "id").count()

    joined_df = join_dimension(
        counts_df.selectExpr("*", *_word_and_bit("id")), orphans_df, ["word", "parent"]
    )
    # References that match a parent key are all grouped under the null word.
    words_df = joined_df.groupBy(
        "relation", F.expr("if(bits & bit <> 0, word, NULL) AS word")
    ).agg(
        F.expr("sum(count) AS rows"),
        F.expr("bit_or(bit) AS bits"),
        F.expr("min(id) AS low"),
        F.expr("max(id) AS high"),
    )
    orphan_filter = "FILTER (WHERE word IS NOT NULL)"
    return words_df.groupBy("relation").agg(
        F.expr("sum(rows) AS checked_rows"),
        F.expr(f"coalesce(sum(rows) {orphan_filter}, 0) AS orphan_rows"),
        F.expr(f"coalesce(sum(bit_count(bits)) {orphan_filter}, 0) AS orphan_keys"),
        F.expr(f"min(low) {orphan_filter} AS least_key"),
        F.expr(f"max(high) {orphan_filter} AS greatest_key"),
    )


def _word_and_bit(id_column: str) -> list[str]:
    """Return SQL for an id's word index and bitmask. The shift is signed, so negative ids map to separate words."""
    return [
        f"shiftright(bigint({id_column}), 6) AS word",
        f"shiftleft(1L, int({id_column} & 63)) AS bit",
    ]
