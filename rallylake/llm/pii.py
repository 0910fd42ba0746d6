"""Pseudonymise PII with keyed surrogates, using only built-in Spark functions."""

from __future__ import annotations

import hashlib
import hmac
import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylake.llm.pii_entities import (
    ENTITY_KINDS,
    EntityKind,
    may_contain_pii,
    build_mention_pattern,
    scramble,
)
from rallylake.llm.pii_names import GIVEN_NAMES, document_names_pattern
from rallylake.llm.workspace import Workspace, workspace
from rallylake.operators.joins import join_dimension, union_all
from rallylake.sources.scratch import create_literal_df

log = logging.getLogger(__name__)

# An entity's format is considered exhausted after this many consecutive candidate surrogates collide.
_DRAWS_BEFORE_LENGTHENING = 256


def pseudonymise_pii(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    count_column: str | None = None,
    lengthened_column: str | None = None,
) -> DataFrame:
    """Replace PII in each row's text. If set, ``count_column`` is added or overwritten with the replacement count.

    Email addresses, phone, card, account and social security numbers, IP addresses and credentials are detected by
    :mod:`pii_entities`, and names by :mod:`pii_names`. Parts of a detected name are also replaced where they appear
    on their own in the same document.

    A surrogate preserves its entity's kind, format and script, and a name's gender. The mapping is one-to-one across
    the table, regardless of spacing or case, and no surrogate equals another entity's real value, except for common
    given names. If a format's values are exhausted, surrogates are lengthened, a warning is logged, and
    ``lengthened_column`` counts those mentions. Surrogates are derived from ``key`` with HMAC-SHA256, so runs are
    reproducible. Keep both the key and the query plans that contain it secret.

    All rows and columns are preserved, including duplicate rows, and no id is required. Null texts stay null, texts
    without mentions are unchanged and never shuffled, and empty input returns no rows. Texts and secrets are rewritten
    in full, regardless of length.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    metric_columns = {
        name: metric
        for name, metric in (
            (count_column, "replaced"),
            (lengthened_column, "lengthened"),
        )
        if name
    }
    docs = docs.drop(*metric_columns) if metric_columns else docs
    is_candidate = may_contain_pii(F.col(text_column))

    with workspace(docs.sparkSession) as ws:
        split_docs = ws.store(
            _split_at_mentions(docs.filter(is_candidate), text_column), "affected"
        )
        mentions = _parse_mentions(
            split_docs.selectExpr(
                "number", "posexplode_outer(mentions) AS (place, mention)"
            )
        )
        mentions = ws.store(mentions, "mentions")
        surrogates = assign_surrogates(
            ws, mentions.filter("confirmed").select("kind", "entity").distinct(), key
        )
        replacements = (
            join_dimension(mentions, surrogates, ["entity", "kind"])
            .groupBy("number")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", _render_surrogate().alias("text")))
                )["text"].alias("new"),
                F.count("surrogate").cast("int").alias("replaced"),
                F.count_if(F.col("extra") > 0).cast("int").alias("lengthened"),
            )
        )
        rewritten_text = _interleave(F.col("gaps"), F.col("new"))
        columns = [
            (rewritten_text if name == text_column else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
        columns += [
            F.col(metric).alias(name) for name, metric in metric_columns.items()
        ]
        rewritten = ws.keep(
            split_docs.join(replacements, "number").select(*columns), "rewritten"
        )

    return (
        docs.filter(~is_candidate)
        .withColumns(dict.fromkeys(metric_columns, F.lit(0)))
        .union(rewritten)
    )


def assign_surrogates(ws: Workspace, entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``entity``, lengthened by ``extra`` characters.

    Candidates that collide with a real value or an assigned surrogate are rejected. If several entities pick the same
    candidate, one gets it and the rest retry with a batch of candidates. Each given name maps to the next name in a
    keyed cyclic permutation of its list.
    """
    real_entities = ws.store(entities.filter("kind != 'given_name'"), "entities")
    pending = real_entities.withColumn("extra", F.lit(0))
    assigned = [_build_given_name_mapping(ws, key)]
    for attempt in count():
        reserved = [
            df.select("kind", "surrogate")
            for df in (real_entities.toDF("kind", "surrogate"), *assigned)
        ]
        candidates = _draw_surrogates(
            pending, key, attempt, _DRAWS_BEFORE_LENGTHENING if attempt else 1
        )
        available = candidates.join(
            union_all(reserved), ["kind", "surrogate"], "left_anti"
        )
        proposals = available.groupBy(*pending.columns).agg(
            F.min_by("surrogate", "draw").alias("surrogate")
        )
        proposals = ws.store(proposals, "claims")
        accepted = proposals.groupBy("kind", "surrogate").agg(
            F.min(F.struct("entity", "extra")).alias("winner")
        )
        assigned.append(
            ws.store(accepted.select("kind", "surrogate", "winner.*"), "assigned")
        )

        unassigned = pending.join(assigned[-1], ["kind", "entity"], "left_anti").join(
            proposals, pending.columns, "left"
        )
        extra_length_expr = f"extra + int(surrogate IS NULL AND {attempt} > 0) AS extra"
        pending = ws.store(
            unassigned.selectExpr("kind", "entity", extra_length_expr), "waiting"
        )
        num_pending, num_lengthened = pending.agg(
            F.count("*"), F.count_if(F.col("extra") > 0)
        ).first()
        if not num_pending:
            return union_all(assigned)
        if num_lengthened:
            log.warning(
                "The formats of %d entities are used up, so their surrogates get longer.",
                num_lengthened,
            )


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _split_at_mentions(docs: DataFrame, text_column: str) -> DataFrame:
    """Assign row ids and split each text into ``mentions`` and the surrounding segments (``gaps``)."""
    pattern_head, pattern_tail = build_mention_pattern(also="\0").split("\0")
    names_pattern = F.concat(F.lit("|"), document_names_pattern(text_column))
    docs_with_pattern = docs.select(
        F.struct("*").withField(text_column, F.lit("")).alias("row"),
        F.col(text_column).alias("text"),
        F.concat_ws("", F.lit(pattern_head), names_pattern, F.lit(pattern_tail)).alias(
            "pattern"
        ),
    )
    return docs_with_pattern.selectExpr(
        "monotonically_increasing_id() AS number",
        "row",
        "regexp_extract_all(text, pattern, 0) AS mentions",
        "split(text, pattern) AS gaps",
    )


def _dispatch_by_kind(
    build_expr: Callable[[EntityKind], Column],
    kinds: tuple[EntityKind, ...] = ENTITY_KINDS,
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds)
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Add each mention's ``kind``, preserved ``prefix``, raw ``value`` and normalised ``entity``.

    An entity is replaced everywhere if any of its mentions is ``confirmed``.
    """
    mention, value = F.col("mention"), F.col("value")
    kind = F.coalesce(
        *(
            F.when(mention.rlike(rf"^{kind.mention}\z"), kind.name)
            for kind in ENTITY_KINDS
        )
    )
    normalised_values = {
        "exact": value,
        "case": F.lower(value),
        "name": F.when(value == F.upper(value), F.initcap(value)).otherwise(value),
        "digits": F.regexp_replace(value, "[^0-9A-Z]", ""),
    }
    kinds_with_validator = tuple(kind for kind in ENTITY_KINDS if kind.confirmed)
    confirmed = _dispatch_by_kind(
        lambda kind: kind.confirmed(F.col("entity"), F.col("prefix")),
        kinds_with_validator,
    )
    return (
        mentions.withColumn("kind", kind)
        .withColumn(
            "prefix",
            _dispatch_by_kind(
                lambda kind: F.regexp_extract(
                    mention, f"^({kind.prefix})(?:{kind.value})$", 1
                )
            ),
        )
        .withColumn("value", F.substr(mention, F.length("prefix") + 1))
        .withColumn(
            "entity", _dispatch_by_kind(lambda kind: normalised_values[kind.spelling])
        )
        .withColumn("confirmed", F.coalesce(confirmed, F.isnotnull("kind")))
    )


def _render_surrogate() -> Column:
    """Format the surrogate with the mention's case and spacing, or return the mention unchanged if it has none."""
    value = F.col("value")
    surrogate = F.col("surrogate")
    case_matched = F.when(value == F.upper(value), F.upper(surrogate)).otherwise(
        surrogate
    )
    with_separators = _interleave(F.split(value, "[0-9A-Z]"), F.split(surrogate, ""))
    formatted_values = {
        "exact": surrogate,
        "case": case_matched,
        "name": case_matched,
        "digits": with_separators,
    }
    replacement = F.concat(
        "prefix", _dispatch_by_kind(lambda kind: formatted_values[kind.spelling])
    )
    return F.when(surrogate.isNull(), F.col("mention")).otherwise(replacement)


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _draw_surrogates(
    entities: DataFrame, key: str, attempt: int, num_draws: int
) -> DataFrame:
    exploded = entities.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_draws)))
    )
    seeded = exploded.withColumn(
        "seed",
        hmac_sha256(key, F.concat_ws(":", F.lit(attempt), "draw", "kind", "entity")),
    )
    kinds_with_generator = tuple(kind for kind in ENTITY_KINDS if kind.surrogate)
    candidate = _dispatch_by_kind(
        lambda kind: kind.surrogate(F.col("entity"), F.col("seed")),
        kinds_with_generator,
    )
    last_alphanumeric = F.regexp_extract(F.reverse("entity"), r"[\p{L}0-9]", 0)
    suffix = scramble(F.repeat(last_alphanumeric, F.col("extra")), F.reverse("seed"))
    return seeded.select(
        *exploded.columns, F.concat(candidate, suffix).alias("surrogate")
    )


def _build_given_name_mapping(ws: Workspace, key: str) -> DataFrame:
    rows = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        rows += [
            ("given_name", name, next_name, 0)
            for name, next_name in zip(permuted, permuted[1:] + permuted[:1])
        ]
    return create_literal_df(
        ws.spark, rows, "kind string, entity string, surrogate string, extra int"
    )
