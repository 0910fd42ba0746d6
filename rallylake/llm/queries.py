"""Queries that run each corpus operator with its production settings, given a session and a folder of Parquet tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylake.llm.bpe import BytePairCodec
from rallylake.llm.embedding_dedup import find_near_duplicate_vectors
from rallylake.llm.exact_dedup import find_exact_duplicates
from rallylake.llm.line_dedup import remove_duplicate_lines
from rallylake.llm.minhash import ShingleSimilarity, find_near_duplicates
from rallylake.llm.packing import pack_pieces, tokenize_into_pieces
from rallylake.llm.pii import pseudonymise_pii
from rallylake.llm.plain_tokens import ByteLevelTokenizer, SentencePieceTokenizer
from rallylake.llm.quality import classify_quality
from rallylake.llm.sharding import assign_hilbert_shards
from rallylake.llm.substring_dedup import remove_duplicate_substrings
from rallylake.llm.token_alignment import TokenAligner
from rallylake.llm.word_memo import get_tokenizer_path
from rallylake.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
ENCODING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARY = "piece_bpe_32k.model"

SURROGATE_KEY_SETTING = "spark.rallylake.surrogate.secret"
_DEMO_KEY = "for demonstration only"

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """Return the secret key for PII surrogates from the session config.

    If unset, fall back to a public demo key, which offers no protection against guessing attacks.
    """
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so surrogates use a public key and can be traced back.",
        SURROGATE_KEY_SETTING,
    )
    return _DEMO_KEY


def with_updated_length(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of equal row count along a Hilbert curve over source, language and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_documents(spark, folder).select(
        "doc_id",
        "source",
        "lang",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_hilbert_shards(
        materialize(metadata, "metadata"),
        ["source", "lang", "size"],
        NUM_SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans covered by 50-byte substrings of earlier documents, and a hash of the remainder."""
    return remove_duplicate_substrings(
        read_documents(spark, folder), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "spans",
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII with surrogates, adding replacement counts and a flag for whether the public demo key was used."""
    key = surrogate_key(spark)
    docs = pseudonymise_pii(
        read_documents(spark, folder), key, "text", "n_replaced", "n_lengthened"
    )
    return with_updated_length(docs).withColumn("public_key", F.lit(key == _DEMO_KEY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a classifier trained only on the corpus."""
    return classify_quality(read_documents(spark, folder)).select(
        "doc_id", "quality_score", "kept"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count, with hashes of the token ids and the decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(ENCODING_VOCABULARY))
    tokenized = read_documents(spark, folder).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 between their five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, folder), ShingleSimilarity(threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93, group_column="label"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus, keeping every document."""
    cleaned = with_updated_length(remove_duplicate_lines(read_documents(spark, folder)))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, folder),
        get_tokenizer_path(PACKING_VOCABULARY),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    ).pieces


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id as kept."""
    return find_exact_duplicates(read_documents(spark, folder), keep="largest")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common the alignment links are."""
    byte_tokenizer = ByteLevelTokenizer(get_tokenizer_path(ENCODING_VOCABULARY))
    sentencepiece_tokenizer = SentencePieceTokenizer(
        get_tokenizer_path(ALIGNED_VOCABULARY)
    )
    aligner = TokenAligner(spark, byte_tokenizer, sentencepiece_tokenizer)
    aligned = aligner.align(read_documents(spark, folder), groups_as_text=True)
    hashed = aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return aligner.score_links(hashed).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )
