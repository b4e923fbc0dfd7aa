"""Queries that run each operator with production settings, given a session and a data directory."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.llm.byte_pairs import Tokenizer, decode_ids, encode_texts
from railclock.llm.chats import format_chats
from railclock.llm.line_dedup import remove_repeated_lines
from railclock.llm.mixing import (
    MixConfig,
    count_copies,
    round_robin_weights,
    letter_ratio,
)
from railclock.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from railclock.llm.neighbours import build_index, search_index
from railclock.llm.substrings import remove_repeated_passages
from railclock.llm.toxicity import toxicity_score, train_toxicity
from railclock.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from railclock.sources.files import join_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` on any file system that Spark supports."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines a query's expected output. It is not designed to scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual 50k vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def build_training_mix_config() -> MixConfig:
    """Configure a corpus-sized mix that is capped at three epochs and favours plain prose."""
    return MixConfig(
        round_robin_weights(SOURCE_WEIGHTS), max_epochs=3, quality=letter_ratio()
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer()
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within three edits of an earlier line in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    counts_df = count_copies(
        read_corpus_table(spark, data_dir, "documents"), build_training_mix_config()
    )
    sampled_words = F.expr("size * copies AS taken")
    return counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding those that are a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 25% of the labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = toxicity_score(spark, model).alias("score")
    scored_df = docs.select("doc_id", is_held_out.alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))
