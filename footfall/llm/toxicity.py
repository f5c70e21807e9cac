"""Toxicity scoring with a classifier trained on confirmed toxic examples and unlabelled text.

Moderation provides positive (toxic) labels but almost no negative ones, so the classifier is
trained with non-negative positive-unlabelled (PU) learning. Its terms are the words of a text,
ignoring case and punctuation. Features record term presence only, so a long text cannot dilute a
toxic term.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from footfall.errors import require_positive
from footfall.llm.pu_learning import fit_weights, sigmoid
from footfall.llm.rows import deterministic_uniform
from footfall.llm.words import Words, list_per_text, map_text_batches
from footfall.sources.scratch import save_and_measure, stage

_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    At most `max_positives` confirmed and `max_unlabelled` unlabelled texts are sampled by hash and
    used in full. Only their matches against a vocabulary of at most `max_terms` terms are collected
    to the driver. A term qualifies if it is more frequent in positives, with a z-score of at least
    `min_evidence`. `sparsity` scales the regularisation penalty, and `dropout` is the fraction of
    terms masked in each step.
    """

    max_positives: int = 4_000
    max_unlabelled: int = 12_000
    max_terms: int = 2_000
    min_evidence: float = 4.0
    sparsity: float = 0.002
    dropout: float = 0.5
    steps: int = 300


def _extract_terms(
    texts: pa.Array, known: pa.Array | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and dictionary-encoded term for each distinct term in each text.

    If `known` is given, only terms in that vocabulary are included.
    """
    words = Words.of(texts).normalised()
    known = words.values.unique() if known is None else known
    codes = pc.index_in(words.values, known).fill_null(-1).to_numpy()
    pairs = pa.array((words.owners() * len(known) + codes)[codes >= 0]).unique()
    text_indices, term_indices = np.divmod(
        np.sort(pairs.to_numpy()), max(1, len(known))
    )
    return text_indices, pa.DictionaryArray.from_arrays(np.int32(term_indices), known)


def _term_lists(texts: pa.Array) -> pa.Array:
    text_indices, terms = _extract_terms(texts)
    return list_per_text(terms.dictionary_decode(), text_indices, len(texts))


def _term_index_lists(texts: pa.Array, known: pa.Array) -> pa.Array:
    text_indices, terms = _extract_terms(texts, known)
    return list_per_text(terms.indices, text_indices, len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over terms."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""
        vocabulary = pa.array(list(self.weights), pa.string())
        bias = self.bias
        weights = np.array(list(self.weights.values()))

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, terms = _extract_terms(texts, vocabulary)
            weight_sums = np.bincount(
                text_indices, weights[terms.indices.to_numpy()], len(texts)
            )
            return pa.array(sigmoid(weight_sums + bias))

        return map_text_batches(score_batch, pa.float64(), text)


def _sample_ids_by_hash(df: DataFrame, limit: int, salt: str) -> DataFrame:
    """Sample at most `limit` ids by hash. Only about twice that many are shuffled."""
    ids = df.select("doc_id").dropna()
    sample_key = deterministic_uniform(lit(salt), "doc_id")
    candidates = ids.filter(sample_key * ids.count() < 2 * limit + _SAMPLE_MARGIN)
    return candidates.distinct().orderBy(sample_key).limit(limit)


def _sample_training_texts(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample `positive` and unlabelled texts, deduplicated so that copies carry no extra weight."""
    confirmed_ids = stage(
        confirmed.select("doc_id").intersect(docs.select("doc_id").distinct())
    )
    positives = _sample_ids_by_hash(confirmed_ids, config.max_positives, "positive")
    unlabelled = _sample_ids_by_hash(docs, config.max_unlabelled, "unlabelled")
    sampled_ids = positives.withColumn("positive", lit(True)).union(
        unlabelled.withColumn("positive", lit(False))
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("positive", "doc_id")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def _select_discriminative_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, config: TrainingConfig
) -> pa.Array:
    """Select the terms most overrepresented in positives, using a two-proportion z-test."""
    positive_hits = count_if("positive")
    unlabelled_hits = count_if(~col("positive"))
    pooled_rate = (positive_hits + unlabelled_hits) / (n_positive + n_unlabelled)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_positive + 1 / n_unlabelled)
    )
    terms = explode(map_text_batches(_term_lists, pa.list_(pa.string()), "text"))
    return (
        sample.select("positive", terms.alias("term"))
        .groupBy("term")
        .agg(
            try_divide(
                positive_hits / n_positive - unlabelled_hits / n_unlabelled, std_error
            ).alias("evidence")
        )
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(config.max_terms)
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.string())
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model, using documents whose `doc_id` is in `confirmed` as positives.

    All documents serve as unlabelled data, and none is assumed to be non-toxic. `prior` is the
    estimated fraction of all documents that are toxic. Null ids, ids without a matching document
    and other columns are ignored. Duplicate ids or texts count once. If there is no training
    signal, as with empty input, the model scores every text as `prior`.
    """
    require_positive("max_positives", config.max_positives)
    require_positive("max_unlabelled", config.max_unlabelled)
    if not 0 < prior < 1:
        raise ValueError(f"prior must lie between 0 and 1, got {prior}")
    sample, metrics = save_and_measure(
        stage,
        _sample_training_texts(docs, confirmed, config),
        positives=count_if("positive"),
    )
    n_positive = metrics["positives"]
    n_unlabelled = metrics["count"] - metrics["positives"]
    has_both_samples = n_positive and n_unlabelled
    terms = (
        _select_discriminative_terms(sample, n_positive, n_unlabelled, config)
        if has_both_samples
        else []
    )
    if not len(terms):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))

    codes = map_text_batches(
        partial(_term_index_lists, known=terms), pa.list_(pa.int32()), "text"
    )
    features = sample.select(
        "positive", xxhash64("text").alias("order"), codes.alias("codes")
    )
    # A fixed row order makes the floating-point sums, and therefore the model, deterministic.
    table = features.toArrow().sort_by(
        [("positive", "ascending"), ("order", "ascending")]
    )
    weights, bias = fit_weights(
        pc.list_parent_indices(table["codes"]).to_numpy(),
        pc.list_flatten(table["codes"]).to_numpy(),
        table["positive"].to_numpy(),
        prior,
        np.full(len(terms), config.sparsity * prior / np.sqrt(n_positive)),
        config.dropout,
        config.steps,
    )
    term_weights = zip(terms.to_pylist(), weights.tolist())
    return ToxicityModel(
        {term: weight for term, weight in term_weights if weight > 0}, bias
    )
