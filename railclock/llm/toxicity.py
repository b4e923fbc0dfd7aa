"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Independently trained models would differ by chance on every rare term, and that noise would
outweigh the few informative words. The models therefore share their counts: each count is
discounted once and then split between the classes. The split follows the observed toxic rate as
far as the evidence supports it, and is otherwise smoothed towards a backoff: from a bigram to its
second word, a word to its stem, a stem to a shorter stem, and the shortest stem to the corpus.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.llm.expressions import text_or_empty
from railclock.llm.fingerprints import order_minhash
from railclock.llm.groups import materialize_compacted
from railclock.llm.shingles import TokenizedTexts
from railclock.llm.tasks import (
    Columns,
    iter_chunk_bounds,
    map_chunks,
    release_memory,
    broadcast_with_code,
    is_run_start,
)
from railclock.operators.joins import broadcast_if_small
from railclock.sources.scratch import materialize

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_MAX_WORD_LENGTH = 40
_STEM_LENGTHS = range(8, 2, -1)
_START, _UNKNOWN = 0, 1

_DISCOUNT = 0.75
# Prior odds that a term is more informative than its backoff.
_INFORMATIVE_ODDS = 1e-3


@dataclass(frozen=True)
class TrainingLimits:
    """A size limit for the labelled sample, and optional limits for the broadcast model.

    By default the model uses all words and bigrams found in at least two sampled texts. With a
    limit, those with the highest document frequency are kept, and the counts of the rest go to
    their backoff.
    """

    documents: int = 30_000
    words: int | None = None
    pairs: int | None = None


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``kinds`` is its index in ``distinct`` and ``owners`` is the index of its text.
    """

    distinct: pa.Array
    kinds: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class TermIndex:
    """Words and stems indexed by position in one Arrow array, plus the positions of the stems.

    Every worker holds a copy, and a Python dictionary would take ten times the memory.
    """

    expressions: pa.Array
    stem_places: np.ndarray

    def __len__(self) -> int:
        return len(self.expressions)

    def find(self, words: pa.Array) -> np.ndarray:
        """Look up ids for distinct words; an unknown word falls back to its longest known stem."""
        indices = np.full(len(words), -1)
        matches = pc.index_in(self.expressions, words)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        stems = self.expressions.take(self.stem_places)
        lengths = pc.utf8_length(words).to_numpy()
        for length in _STEM_LENGTHS:
            unknown = np.flatnonzero((indices < 0) & (lengths >= length))
            prefixes = pc.utf8_replace_slice(words.take(unknown), length, 2**31, "-")
            stem_idx = pc.index_in(prefixes, stems).fill_null(-1).to_numpy()
            indices[unknown[stem_idx >= 0]] = self.stem_places[stem_idx[stem_idx >= 0]]
        return indices + _UNKNOWN + 1


@dataclass(frozen=True)
class Vocabulary:
    """Ids of the known words and informative stems, and the toxic rate for each id."""

    ids: TermIndex
    shares: np.ndarray

    def pairs(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current word id per token; unknown words fall back to stems."""
        word_ids = self.ids.find(tokens.distinct)[tokens.kinds]
        return (
            np.where(is_run_start(tokens.owners), _START, np.roll(word_ids, 1)),
            word_ids,
        )


@dataclass(frozen=True)
class ClassModels:
    """The two interpolated bigram models; per-class arrays have a non-toxic and a toxic row."""

    vocabulary: Vocabulary
    pairs: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    def probabilities(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        bigram_ids = prev_ids * len(self.vocabulary.shares) + word_ids
        indices = self.pairs.searchsorted(bigram_ids)
        indices[np.append(self.pairs, -1)[indices] != bigram_ids] = len(self.pairs)
        bigram_probs = self.discounted.take(indices, axis=1)
        return bigram_probs + self.backoff.take(
            prev_ids, axis=1
        ) * self.continuation.take(word_ids, axis=1)

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxic/non-toxic log-likelihood ratio per word; null if no words."""
        tokens = _tokenize(texts)
        non_toxic, toxic = self.probabilities(*self.vocabulary.pairs(tokens))
        sums = np.bincount(tokens.owners, np.log(toxic / non_toxic), len(texts))
        n_words = np.bincount(tokens.owners, minlength=len(texts))
        return pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)


@dataclass(frozen=True)
class ToxicityModel:
    """The class models and the logistic calibration that maps their log-ratio to a probability."""

    classes: ClassModels
    scale: float
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Beyond ``limits.documents``, labelled ids are sampled by hash. An id is toxic if any of its
    labels is 1. Exact duplicates and most near-duplicates count once per label. Null ids, null
    labels and other columns are ignored. With no toxic examples every text scores 0; with only
    toxic examples, 1.
    """
    spark = docs.sparkSession
    sample = _sample_labelled_docs(docs, labels, limits.documents)
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
    vocabulary = _fit_vocabulary(sample, (n_toxic + 1) / (n_texts + 2), limits.words)
    release_memory()
    class_models = _fit_class_models(sample, vocabulary, limits.pairs)
    release_memory()
    scored = sample.select(
        "toxic", _log_ratio(spark, class_models, "text").alias("ratio")
    )
    ratios = (
        scored.toArrow()
        .drop_null()
        .sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    )
    return ToxicityModel(
        class_models, *_calibrate(*(column.to_numpy() for column in ratios.columns))
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return a column with the probability, from 0 to 1, that each text as a whole is toxic.

    The score depends only on the text, so identical texts score the same and no shuffle is needed.
    A null text or a text with no words scores 0.
    """
    ratio = _log_ratio(spark, model.classes, text_col)
    logit = F.asinh(ratio / model.scale) * model.slope + model.intercept
    return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split texts into lowercase alphanumeric tokens, normalizing each distinct raw token once."""
    raw_tokens = TokenizedTexts.of(texts)
    encoded_raw = raw_tokens.values.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_raw.dictionary), _WORD_SEPARATOR_PATTERN, " "
    )
    words = TokenizedTexts.of(normalized)
    encoded_words = words.values.dictionary_encode()
    ids_by_raw_token = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(words.counts)], encoded_words.indices
    )
    word_ids = ids_by_raw_token.take(encoded_raw.indices)
    doc_idx = np.repeat(np.arange(len(texts)), raw_tokens.counts).repeat(
        word_ids.value_lengths()
    )
    return _Tokens(
        encoded_words.dictionary,
        word_ids.flatten().to_numpy().astype(np.int64),
        doc_idx,
    )


def _find_backoff_indices(terms: pa.Array) -> np.ndarray:
    """Return the index of each word's longest stem and each stem's next shorter stem, or -1.

    Stems end in a hyphen so that they never collide with words.
    """
    shortened = pc.replace_substring_regex(terms, ".-$", "")
    stems = pc.utf8_replace_slice(shortened, max(_STEM_LENGTHS), 2**31, "-")
    return pc.index_in(stems, terms).fill_null(-1).to_numpy()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(toxic == 1).alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize_compacted(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_docs), "labels"
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    labelled = texts.join(broadcast_if_small(sampled_labels), "doc_id")
    # Deduplicate so that copies of one toxic text do not make all of its rare words look toxic.
    duplicate_groups = labelled.groupBy(
        "toxic", order_minhash("text", k=3, slots=1)[0].alias("kin")
    )
    return materialize(
        duplicate_groups.agg(F.min("text").alias("text")).drop("kin"), "sample"
    )


def _count_occurrences(
    items: np.ndarray, doc_idx: np.ndarray, chunk: pa.RecordBatch
) -> pa.Table:
    """Compute the total count, document frequency and toxic document frequency per ``item``."""
    item_doc_keys, counts = np.unique(items * len(chunk) + doc_idx, return_counts=True)
    items, doc_idx = np.divmod(item_doc_keys, len(chunk))
    is_toxic = chunk["toxic"].cast(pa.int64()).to_numpy()[doc_idx]
    group_starts = np.flatnonzero(is_run_start(items))
    measures = {"n": counts, "n_texts": np.ones_like(counts), "n_toxic": is_toxic}
    sums = {
        name: np.add.reduceat(values, group_starts) for name, values in measures.items()
    }
    return pa.table({"item": items[group_starts], **sums})


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    words, word_ids, doc_idx = _tokenize(chunk["text"])
    lengths = pc.utf8_length(words).to_numpy()
    variants = [(words, lengths <= _MAX_WORD_LENGTH)]
    for length in _STEM_LENGTHS:
        variants.append(
            (pc.utf8_replace_slice(words, length, 2**31, "-"), lengths >= length)
        )
    tables = []
    for terms, word_mask in variants:
        encoded = terms.dictionary_encode()
        token_mask = word_mask[word_ids]
        table = _count_occurrences(
            encoded.indices.to_numpy().astype(np.int64)[word_ids[token_mask]],
            doc_idx[token_mask],
            chunk,
        )
        tables.append(
            table.append_column("expression", encoded.dictionary.take(table["item"]))
        )
    counts = pa.concat_tables(tables)
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def _fit_vocabulary(
    sample: DataFrame, base_rate: float, max_terms: int | None
) -> Vocabulary:
    counts = map_chunks(
        sample, _count_terms, "expression string, n_texts long, n_toxic long"
    )
    top_terms = _top_by_document_frequency(
        _sum_by_key(counts, "expression"), "expression", max_terms, base_rate
    )
    terms = top_terms["expression"].combine_chunks().cast(pa.string())
    n_texts = top_terms["n_texts"].to_numpy()
    n_toxic = top_terms["n_toxic"].to_numpy()

    backoff_idx = _find_backoff_indices(terms)
    toxic_rates = np.full(len(terms) + 1, base_rate)
    # Each pass resolves one more level of the backoff chain, from the shortest stems to words.
    for _ in range(len(_STEM_LENGTHS) + 1):
        toxic_rates[:-1], posterior = _smooth_toxic_rates(
            n_toxic, n_texts, toxic_rates[backoff_idx]
        )

    is_stem = pc.ends_with(terms, "-").to_numpy(zero_copy_only=False)
    keep_idx = np.flatnonzero((posterior > 0.1) | ~is_stem)
    term_index = TermIndex(terms.take(keep_idx), np.flatnonzero(is_stem[keep_idx]))
    return Vocabulary(term_index, np.r_[base_rate, base_rate, toxic_rates[keep_idx]])


def _smooth_toxic_rates(
    n_toxic: np.ndarray, n_texts: np.ndarray, backoff_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed toxic rates and the posterior probability that each term has its own rate.

    A term-specific rate has a uniform prior on [0, 1]. Counts are document frequencies, so a single
    text cannot make a word look informative by repeating it.
    """
    n_non_toxic = n_texts - n_toxic
    log_factorial = np.r_[
        0, np.cumsum(np.log(np.arange(1, n_texts.max(initial=0) + 2)))
    ]
    log_lik_term = (
        log_factorial[n_toxic] + log_factorial[n_non_toxic] - log_factorial[n_texts + 1]
    )
    log_lik_backoff = n_toxic * np.log(backoff_rates) + n_non_toxic * np.log1p(
        -backoff_rates
    )
    posterior = _sigmoid(log_lik_term - log_lik_backoff + math.log(_INFORMATIVE_ODDS))
    return (
        posterior * (n_toxic + 1) / (n_texts + 2) + (1 - posterior) * backoff_rates,
        posterior,
    )


def _count_bigrams(chunk: pa.RecordBatch, vocabulary: Broadcast) -> Columns:
    tokens = _tokenize(chunk["text"])
    prev_ids, word_ids = vocabulary.value.pairs(tokens)
    counts = _count_occurrences(
        prev_ids * len(vocabulary.value.shares) + word_ids, tokens.owners, chunk
    )
    bigrams = counts.rename_columns({"item": "pair"})
    return {name: bigrams[name].combine_chunks() for name in bigrams.column_names}


def _fit_class_models(
    sample: DataFrame, vocabulary: Vocabulary, max_bigrams: int | None
) -> ClassModels:
    count_fn = partial(
        _count_bigrams, vocabulary=broadcast_with_code(sample.sparkSession, vocabulary)
    )
    counts = map_chunks(
        sample, count_fn, "pair long, n long, n_texts long, n_toxic long"
    )
    bigrams = materialize(_sum_by_key(counts, "pair"), "pairs")
    n_words = len(vocabulary.shares)
    unpivot_expr = f"stack(2, pair DIV {n_words}, n, 0, pair % {n_words}, 0L, 1) AS (word, n, n_before)"
    totals = _sum_by_key(bigrams.selectExpr(unpivot_expr), "word").toArrow()
    n_following, n_contexts = (
        np.bincount(totals["word"].to_numpy(), totals[name].to_numpy(), n_words)
        for name in ("n", "n_before")
    )
    continuation = np.maximum(n_contexts - _DISCOUNT, 0)
    continuation += _DISCOUNT * max(np.count_nonzero(n_contexts), 1) / n_words
    continuation = _split_counts_by_class(
        continuation / continuation.sum(), vocabulary.shares
    )

    top_bigrams = _top_by_document_frequency(
        bigrams, "pair", max_bigrams, float(vocabulary.shares[_UNKNOWN])
    )
    bigram_ids, n, n_texts, n_toxic = (
        column.to_numpy() for column in top_bigrams.columns
    )
    prev_ids, word_ids = np.divmod(bigram_ids, n_words)
    toxic_rates, _ = _smooth_toxic_rates(n_toxic, n_texts, vocabulary.shares[word_ids])
    discounted = _split_counts_by_class(n - _DISCOUNT, toxic_rates)
    backoff_mass = np.maximum(
        n_following - np.bincount(prev_ids, n - _DISCOUNT, n_words), _DISCOUNT
    )
    total_mass = np.array(
        [np.bincount(prev_ids, row, n_words) for row in discounted], float
    )
    total_mass += backoff_mass * continuation.sum(axis=1, keepdims=True)
    # Append a column of zeros as the sentinel for bigrams that are not in the model.
    padded = np.c_[discounted / total_mass[:, prev_ids], [0, 0]]
    return ClassModels(
        vocabulary, bigram_ids, padded, backoff_mass / total_mass, continuation
    )


def _split_counts_by_class(counts: np.ndarray, toxic_rates: np.ndarray) -> np.ndarray:
    return np.array([counts * (1 - toxic_rates), counts * toxic_rates])


def _sum_by_key(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in counts.drop(key).columns)
    )


def _top_by_document_frequency(
    counts: DataFrame, key: str, limit: int | None, base_rate: float
) -> pa.Table:
    """Collect the top terms by document frequency, among those found in at least two texts.

    Toxic texts are a minority, so a mostly toxic term is ranked by its frequency within that class.
    """
    mostly_toxic = F.col("n_toxic") > F.col("n_texts") * (1 + base_rate) / 2
    doc_freq = F.when(mostly_toxic, F.col("n_toxic") / base_rate).otherwise(
        F.col("n_texts")
    )
    eligible = counts.filter("n_texts > 1")
    top_terms = (
        eligible
        if limit is None
        else eligible.orderBy(doc_freq.desc(), key).limit(limit)
    )
    table = top_terms.toArrow().sort_by(key)
    release_memory()
    return table


def _log_ratio(spark: SparkSession, class_models: ClassModels, text_col: str) -> Column:
    broadcast_models = broadcast_with_code(spark, class_models)

    @F.arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        chunks = (texts[start:stop] for start, stop in iter_chunk_bounds(texts))
        ratios = pa.concat_arrays(
            [broadcast_models.value.log_ratios(chunk) for chunk in chunks]
        )
        release_memory()
        return ratios

    return log_ratio(text_or_empty(text_col))


def _calibrate(labels: np.ndarray, ratios: np.ndarray) -> tuple[float, float, float]:
    """Fit a ridge logistic regression and return its scale, slope and intercept.

    The ``asinh`` transform limits the influence of extreme ratios.
    """
    if labels.all() or not labels.any():
        return 1.0, 0.0, math.inf if labels.any() else -math.inf
    scale = float(np.median(np.abs(ratios))) + 1e-4
    features = np.c_[np.arcsinh(ratios / scale), np.ones(len(ratios))]
    ridge, weights = np.diag([1.0, 1e-3]), np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge @ weights
        )
    return scale, *weights.tolist()


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
