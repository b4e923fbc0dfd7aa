"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.llm.byte_pairs import decode_ids, encode_texts
from railclock.llm.line_dedup import drop_repeated_lines
from railclock.llm.mixing import mix_sources
from railclock.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from railclock.llm.queries import (
    TOXICITY_THRESHOLD,
    load_multilingual_tokenizer,
    read_corpus_table,
    build_training_mix_config,
)
from railclock.llm.tasks import release_memory
from railclock.llm.toxicity import toxicity_score, train_toxicity
from railclock.session import build_session, session_settings
from railclock.sources.scratch import materialize

# Encoding uses many times the input size in off-heap memory, so keep Arrow batches small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and filter out toxic documents."""
    score = toxicity_score(
        spark, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    # The model is already broadcast; free its memory so it is not held through the later stages.
    release_memory()
    return docs.filter(score < TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate lines, keeping the first, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target share of words."""
    return mix_sources(docs, build_training_mix_config())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded text for each row.

    The ids are materialized before decoding so that each task needs one Python worker, not two.
    """
    tokenizer = load_multilingual_tokenizer()
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        encoded = materialize(encode_texts(docs, tokenizer), "ids")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the token ids"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
