"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

import os
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import (
    arrays,
    embeddings,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    secrets,
    sharding,
    toxicity,
    urls,
)
from cartloom.llm.frames import text_or_empty
from cartloom.llm.tokens import Encoder
from cartloom.storage.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SITE_RULES = (
    urls.SiteRule("allow", "org"),
    urls.SiteRule("block", "example.org", "/es/"),
    urls.SiteRule("block", "example.org", "/en/1"),
    urls.SiteRule("allow", "com", "/fr/"),
    urls.SiteRule("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def production_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def held_out() -> Column:
    """Flag the 20% of documents that are held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using a grammar with insult terms learned from the labels."""
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out(), "score", predicted, "n_clauses"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language, its probability, and whether the prediction is ambiguous."""
    docs = read_corpus(spark, data_dir)
    predictions = language.identify_language(
        docs, language.fit(docs.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 size-balanced shards, with a checksum of the text after sharding."""
    return sharding.assign_shards(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from blocklisted pages."""
    pages = read_corpus(spark, data_dir, "pages")
    results = urls.apply_url_rules(
        pages, SITE_RULES, urls.mine_rules(urls.label_by_lists(pages, SITE_RULES))
    )
    return results.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk's position and a checksum of its token ids."""
    encoder = production_encoder(tokenizer_dir)
    checksum = _crc32_of_ids("ids", encoder.dtype).alias("ids_crc32")
    chunks = packing.pack_documents(read_corpus(spark, data_dir), encoder)
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.near_duplicates(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it is too short or repetitive, and if it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    too_short, repetitive = (
        rule.rejects(quality.Document(F.col("text"), measures))
        for rule in quality.BASE_RULES
    )
    results = quality.apply_quality_rules(read_corpus(spark, data_dir), report=measures)
    return results.select(
        "doc_id", *measures, (too_short | repetitive).alias("base_failed"), "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets.scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98."""
    return embeddings.near_duplicates(read_corpus(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus, rebalancing the sources with at most four epochs of each."""
    return mixing.mix(read_corpus(spark, data_dir))


def _crc32_of_ids(column: str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of token ids as little-endian 32-bit integers, regardless of their stored width."""

    @F.arrow_udf("bigint")
    def crc32_of_ids(chunks: pa.Array) -> pa.Array:
        ids, offsets = arrays.unpack_binary(chunks, dtype)
        ids_u32 = ids.astype("<u4")
        return pa.array(
            [
                zlib.crc32(ids_u32[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32_of_ids(column)
