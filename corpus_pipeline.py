"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymise and pack.

Every stage takes a Spark session, the output of the previous stage, and the corpus directory. All stages except the
last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.llm.line_dedup import remove_duplicate_lines
from rallylake.llm.minhash import ShingleSimilarity, drop_near_duplicates
from rallylake.llm.packing import pack_pieces, tokenize_into_pieces
from rallylake.llm.pii import pseudonymise_pii
from rallylake.llm.quality import drop_low_quality
from rallylake.llm.queries import (
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    read_documents,
    surrogate_key,
    with_updated_length,
)
from rallylake.llm.word_memo import get_tokenizer_path
from rallylake.llm.workspace import workspace
from rallylake.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the input, and those with null text or no words.

    Duplicate rows and rows with a null id are scored like any other. Texts are never truncated.
    """
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left blank as a result. Lines are compared without truncation.

    Null and empty texts pass through unchanged. For duplicate ids, the row with the maximum text value is kept. Rows
    with a null id are dropped.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_duplicate_lines(nested_df).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_df = deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return with_updated_length(updated_df.select("row.*"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts are compared without truncation.

    Null and empty texts are never treated as near-duplicates. For duplicate ids, the row with the maximum text value
    is kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, ShingleSimilarity(threshold=0.8, shingle_words=5))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values derived from the session's key. Texts are never truncated.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts pass through unchanged.
    """
    return with_updated_length(pseudonymise_pii(docs, surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Long texts are split into full-length chunks plus a remainder. A null or empty text yields one chunk containing
    only the end token. For duplicate ids, the maximum text value is used. Rows with a null id are dropped, and other
    columns are ignored.
    """
    pieces_df = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_TOKENS
    ).pieces


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("pii", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    with workspace(spark) as pipeline_workspace:
        for name, stage in STAGES:
            with scratch_scope(spark):
                docs = pipeline_workspace.keep(stage(spark, docs, sf_dir), name)
            pipeline_workspace.release(*previous_outputs)
            previous_outputs = [docs]
    return docs
