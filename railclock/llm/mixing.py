"""Mix data sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget and is first repeated for as many full epochs as the budget allows.
To fill the remainder, each document gets an exponentially distributed key divided by its quality
score; selecting documents in key order is weighted sampling without replacement. The sampling plan
therefore needs only one row per source and is applied without sorting any text. Only DataFrame
functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.llm.expressions import words
from railclock.llm.groups import materialize_compacted
from railclock.operators.joins import broadcast_if_small
from railclock.operators.ranking import add_row_numbers
from railclock.operators.running import with_running_totals
from railclock.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and a ``source_size`` column.
WeightingFn = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


def weights_by_name(weights: Mapping[str | None, float]) -> WeightingFn:
    """Weight sources by name, with ``None`` for the null source. Unlisted sources are excluded."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingFn:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        single_group_df = sources_df.withColumn("corpus", F.lit(0))
        ranked_df = add_row_numbers(
            single_group_df, [F.asc_nulls_last("source")], within="corpus", name="place"
        )
        weight = F.lit([float(w) for w in weights])[
            (F.col("place") % len(weights)).cast("int")
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def letter_ratio(text_col: str = "text") -> Column:
    """Score quality as the fraction of characters that are letters, Unicode marks or whitespace."""
    filtered_text = F.regexp_replace(text_col, r"[^\p{L}\s\p{M}]+", "")
    return F.try_divide(F.length(filtered_text), F.length(text_col))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total budget is ``size_share`` times the corpus word count, split across sources by weight.
    Each source is capped at ``max_epochs`` times its own word count, and any excess is
    redistributed to the other sources by weight. ``quality`` is any numeric expression over the
    documents; if omitted, documents are sampled uniformly.
    """

    weighing: WeightingFn
    size_share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0

    def __post_init__(self):
        if self.size_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "size_share must not be negative, and max_epochs must be at least 1"
            )


def count_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size`` in words and its number of ``copies`` in the mix.

    The output also includes ``doc_id``, ``source``, ``source_size`` and the source's ``target``.
    Documents are never split, so a source can miss its target by up to half of one sampling unit.
    The result is independent of partitioning.

    A null source is treated like any other. Null texts and texts without words are never sampled.
    A null, NaN or non-positive quality is clamped to a small positive value. Rows with the same id,
    text and quality form one sampling unit and are selected together. Other columns are ignored.
    """
    keys_df = _materialize_sampling_keys(docs, config)
    counts_df = _with_copy_counts(keys_df, _build_sampling_plan(keys_df, config))
    return counts_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as many times as ``count_copies`` specifies, preserving all columns.

    ``docs`` is read twice, and shuffled only if there are too many sources to broadcast.
    """
    plan_df = _build_sampling_plan(_materialize_sampling_keys(docs, config), config)
    keyed_df = docs.select(F.struct("*").alias("row"), *_sampling_columns(config))
    repeated_rows = F.array_repeat("row", F.col("copies"))
    return _with_copy_counts(keyed_df, plan_df).select(F.inline(repeated_rows))


def _quality_score(config: MixConfig) -> Column:
    raw_score = F.lit(1.0) if config.quality is None else config.quality.cast("double")
    positive_score = F.greatest(F.nanvl(raw_score, F.lit(0.0)), F.lit(_LEAST_QUALITY))
    return F.least(positive_score, F.lit(_MOST_QUALITY))


def _sampling_columns(config: MixConfig) -> list[Column]:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    sampling_key = -F.log((hash_bits + 0.5) / 2.0**52) / _quality_score(config)
    word_count = F.size(words("text")).cast("long")
    return [F.col("source"), word_count.alias("size"), sampling_key.alias("key")]


def _materialize_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(docs.select("doc_id", *_sampling_columns(config)), "draws")


def _build_sampling_plan(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, full ``epochs`` and partial-epoch cutoff ``last_key``."""
    targets_df = _compute_source_targets(keys_df, config)
    sizes_df = keys_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    # Bucket count and size both grow as sqrt(n_documents), regardless of the scale of the keys.
    bucket = F.floor(F.log("key") * F.sqrt("n_documents") / 8)
    cumulative_df = with_running_totals(
        _join_on_source(sizes_df, targets_df), ["source"], bucket, ["key"], ["size"]
    )
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    midpoint_in_budget = F.col("size_through") - F.col("size") / 2 <= remaining_budget
    cutoffs_df = cumulative_df.groupBy("source", "source_size", "target", "epochs").agg(
        F.max(F.when(midpoint_in_budget, F.col("key"))).alias("last_key")
    )
    return materialize_compacted(cutoffs_df, "mix")


def _compute_source_targets(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    sizes_df = keys_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    weighted_df = config.weighing(sizes_df).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources_df = materialize_compacted(weighted_df, "sources")
    cap = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        cap,
        F.col("weight") * _solve_words_per_weight(sources_df, cap, config.size_share),
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources_df.withColumns({"target": target, "epochs": epochs.cast("int")})


def _solve_words_per_weight(
    sources_df: DataFrame, cap: Column, size_share: float
) -> float:
    """Redistribute the excess budget of capped sources until no more sources reach their cap."""
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (F.col("weight") * words_per_weight < cap)
        capped_words = F.when(is_uncapped | (F.col("weight") == 0), 0.0).otherwise(cap)
        remaining_budget = F.sum("source_size") * size_share - F.sum(capped_words)
        budget_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(is_uncapped, F.col("weight")))
        )
        next_estimate, n_uncapped = sources_df.agg(
            budget_per_weight, F.count_if(is_uncapped)
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return words_per_weight
        words_per_weight = max(words_per_weight, next_estimate)
        prev_n_uncapped = n_uncapped


def _join_on_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(sources_df.withColumnRenamed("source", "listed"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("listed"))).drop(
        "listed"
    )


def _with_copy_counts(keys_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return _join_on_source(keys_df, plan_df).withColumn("copies", copies)
