"""Convert raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, and empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import jaccard, mixing, packing, quality, secrets
from cartloom.llm.frames import (
    limit_text_batch_size,
    pack_row,
    unpack_row,
    text_or_empty,
)
from cartloom.llm.queries import production_encoder, read_corpus
from cartloom.operators.joins import union_by_name
from cartloom.session import build_session
from cartloom.storage import files
from cartloom.storage.scratch import new_scratch_path, scratch_scope
from cartloom.storage.tables import table_path

# Minimum fraction of the cleaned corpus's tokens to include in the training mix, regardless of source imbalance.
MIN_TOKEN_BUDGET = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest ID per cluster."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for modified texts. No rows are dropped."""
    limit_text_batch_size(spark)
    redacted_df = secrets.redact(docs.select(pack_row(), "text", "n_chars"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return unpack_row(redacted_df.withColumn("row", updated_row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources with minimal downsampling and no repetition. Already balanced sources are kept in full."""
    packed_rows_df = docs.select(pack_row(), "doc_id", "text", "source")
    return unpack_row(
        mixing.mix(packed_rows_df, max_epochs=1, min_budget=MIN_TOKEN_BUDGET)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their IDs and positions in 1024-token sequences."""
    return packing.pack_documents(docs, production_encoder())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_after: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the packed chunks.

    Each stage overwrites the table named after it in ``out_dir``, and its output is read back from there.
    ``out_dir`` defaults to a new directory in shared scratch space. To resume an interrupted run, pass the
    name of its last completed stage as ``resume_after``.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    stage_names = [name for name, _ in STAGES]
    if resume_after is None:
        docs = read_corpus(spark, sf_dir)
        pending_stages = STAGES
    elif resume_after in stage_names and files.find(
        spark, table_path(out_dir, resume_after), "_SUCCESS"
    ):
        docs = read_corpus(spark, out_dir, resume_after)
        pending_stages = STAGES[stage_names.index(resume_after) + 1 :]
    else:
        raise ValueError(
            f"No finished stage {resume_after!r} in {out_dir}. The stages are {', '.join(stage_names)}."
        )
    for name, stage in pending_stages:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(
                table_path(out_dir, name), mode="overwrite"
            )
        docs = read_corpus(spark, out_dir, name)
    return docs


def build_funnel_report(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Report document counts and text bytes per ``source`` for the input and after each stage except packing.

    Requires a completed run. A source that a stage filters out entirely is reported with zeros.
    """
    stage_dfs = {"input": read_corpus(spark, sf_dir)}
    stage_dfs |= {name: read_corpus(spark, out_dir, name) for name, _ in STAGES[:-1]}
    text_bytes = F.octet_length(text_or_empty()).alias("size")
    sizes_df = union_by_name(
        df.select("source", F.lit(name).alias("stage"), text_bytes)
        for name, df in stage_dfs.items()
    )
    metrics = [F.count("size").alias("documents"), F.sum("size").alias("bytes")]
    return (
        sizes_df.groupBy("source")
        .pivot("stage", list(stage_dfs))
        .agg(*metrics)
        .fillna(0)
        .orderBy("source")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the funnel report for the largest sources."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for each stage's table"
    )
    parser.add_argument(
        "--resume-after",
        choices=list(dict(STAGES)),
        help="the last stage finished by an earlier run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data, args.out, args.resume_after)
    build_funnel_report(spark, args.data, args.out).orderBy(
        F.desc("input_bytes"), "source"
    ).show(truncate=False)


if __name__ == "__main__":
    main()
