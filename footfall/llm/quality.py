"""Quality filtering with adaptive thresholds per language and source.

A fixed cutoff on word length or symbol ratio suits one type of text but over-filters another.
Instead, each signal gets a quantile sketch per language and source, and a document fails if it lies
far outside its group's quartiles (Tukey's fences). Unlike a percentile cutoff, this removes nothing
from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    max_by,
    octet_length,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from footfall.llm import quantile_sketch
from footfall.llm.rows import pack_row, unpack_rows
from footfall.llm.words import Words, map_text_batches, struct_array
from footfall.scaling.hot_keys import join_lookup
from footfall.sources.scratch import save_and_measure, stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Signal:
    """A ratio of two `COUNT_COLUMNS`, flagged when too high or, if `two_sided`, also when too low.

    `margin` widens the fences so they remain useful when most documents have the same value.
    """

    name: str
    part: str
    whole: str
    margin: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", margin=1.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", margin=0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.35),
    Signal("repeated_words", "n_repeat_words", "n_words", margin=0.35),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the adaptive thresholds.

    Documents are grouped by the `by` columns, and quartiles are computed over those that pass the
    base rules. A group's fences lie `reach` interquartile ranges plus the signal's margin beyond
    its quartiles. A group with fewer than `min_docs` passing documents falls back to the merged
    sketches of its parent group: by default its language, then the whole corpus.
    """

    by: tuple[str, ...] = ("lang", "source")
    reach: float = 3.0
    min_docs: int = 100
    signals: tuple[Signal, ...] = SIGNALS


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within the same text."""
    codes, text_ids = words.codes(), words.owners()
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW)
    # Sorting hash keys rules out most n-grams cheaply, but the keys may overflow and collide.
    keys = text_ids[starts]
    for offset in range(_REPEAT_WINDOW):
        keys = keys * (2 * len(codes) + 1) + codes[starts + offset]
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[pc.is_in(keys, duplicate_keys).to_numpy(False)]

    # Dictionary-encode after each word to keep the remaining candidates' keys exact.
    ngram_ids = text_ids[starts]
    for offset in range(_REPEAT_WINDOW):
        extended_keys = pa.array(ngram_ids * len(codes) + codes[starts + offset])
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    raw_texts = texts.cast(pa.binary()).to_numpy(False)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[words.bounds])

    return struct_array(
        n_words=np.int64(words.counts()),
        word_chars=sum_per_text(pc.utf8_length(words.values).to_numpy()),
        n_symbols=np.int64(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        n_dup_lines=np.int64(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=sum_per_text(_repeated_word_mask(words)),
        n_lines=np.int64([len(lines) for lines in lines_per_text]),
    )


def _compute_metrics(
    docs: DataFrame, group_by: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Compute each document's group key (`kind`), `COUNT_COLUMNS` and `base_failed` flag."""
    group_key = array(*(col(name).cast("string") for name in group_by)).cast(
        "array<string>"
    )
    counts = map_text_batches(
        _compute_text_counts,
        pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64())),
        "text",
    )
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    return (
        docs.select("doc_id", group_key.alias("kind"), *extra_cols, "text")
        # Use a generator so downstream filters do not recompute the counts.
        .select("*", inline(array(counts)))
        .drop("text")
        .withColumn("base_failed", (word_count < MIN_WORDS) | is_repetitive)
    )


def _compute_fences(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a `fences` map per `kind`, from signal name to its `low` and `high` thresholds."""
    values = [struct(lit(signal.name), signal.value()) for signal in rules.signals]
    scored = metrics.filter(~col("base_failed")).select("kind", inline(array(*values)))
    sketches = stage(
        quantile_sketch.build_sketch(
            scored.toDF("kind", "signal", "value"), ["kind", "signal"], "value"
        )
    )

    rollup_keys = [F.slice("kind", 1, length) for length in range(len(rules.by) + 1)]
    scope = explode(array(*rollup_keys)).alias("scope")
    keys = ["scope", "signal"]
    merged = quantile_sketch.merge(sketches.select("*", scope), keys)
    lower, upper = col("lower"), col("upper")
    scaled_iqr = rules.reach * (upper - lower)
    fence = struct(
        (lower - scaled_iqr).alias("low"), (upper + scaled_iqr).alias("high")
    )
    eligible = (
        quantile_sketch.estimate_quantiles(merged, keys, lower=0.25, upper=0.75)
        .filter((col("count") >= rules.min_docs) | (size("scope") == 0))
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("signal", fence))).alias("fences"))
    )
    candidates = (
        sketches.select("kind").distinct().select("kind", scope).join(eligible, "scope")
    )
    return candidates.groupBy("kind").agg(
        max_by("fences", size("scope")).alias("fences")
    )


def _apply_fences(
    metrics: DataFrame, fences: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join each document to its group's fences and add the `outliers` and `kept` columns."""

    def flag_outlier(signal: Signal) -> Column:
        fence = col("fences")[signal.name]
        too_low = lit(signal.two_sided) & (
            signal.value() < fence["low"] - signal.margin
        )
        return when(
            too_low | (signal.value() > fence["high"] + signal.margin), signal.name
        )

    fences, stats = save_and_measure(
        stage, fences, bytes=F.sum(octet_length(to_json(struct("kind", "fences"))))
    )
    joined = join_lookup(
        metrics,
        fences,
        ["kind"],
        "left",
        lookup_bytes=stats["bytes"] or 0,
        spread_by=["doc_id"],
    )
    return (
        joined.withColumn(
            "outliers", array_compact(array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("kind", "fences")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept` for each input row.

    `word_chars` counts the code points in words and `n_symbols` counts `SYMBOLS`. `n_lines` counts
    non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    the words covered by trigrams that occur more than once.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or more than `MAX_REPEATED_PERCENT` percent repeated words. It is kept if it passes them
    and has no `outliers`; a value exactly on a fence passes. A null language or source forms its
    own group, duplicate rows are counted separately, and other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    metrics = stage(_compute_metrics(docs, rules.by))
    return _apply_fences(metrics, _compute_fences(metrics, rules), rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns.

    Metrics are computed twice, for the sketches and for the filter, to avoid shuffling the text.
    """
    fences = _compute_fences(_compute_metrics(docs, rules.by), rules)
    return unpack_rows(
        _apply_fences(
            _compute_metrics(docs, rules.by, pack_row()), fences, rules
        ).filter("kept")
    )
