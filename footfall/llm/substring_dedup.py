"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Select a few anchors per text by winnowing, and shuffle only their hashes.
2. Join the anchors that occur more than once, each with its surrounding words.
3. Extend matches word by word in both directions, and keep those that cover a full window.
4. Merge each document's matches into maximal repeats and remove them.

A seed with too many occurrences for one task is salted across several. Each part is extended
independently and emits one 128-bit digest per distinct window, so no match between parts is lost.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.errors import require_positive
from footfall.llm.rows import document_key
from footfall.llm.seed_extension import extend_seeds, winnow
from footfall.llm.words import (
    WORD,
    Words,
    list_per_text,
    map_text_batches,
    struct_array,
    struct_type,
)
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources.scratch import delete_staged, stage

OCCURRENCES_PER_PART = 1_000

_SEEDS_TYPE = pa.list_(pa.int64())
_CONTEXTS_TYPE = pa.list_(
    struct_type(
        seed=pa.int64(),
        count=pa.int64(),
        place=pa.int32(),
        lead=pa.int32(),
        context=pa.string(),
    )
)
_REMOVAL_RESULT_TYPE = struct_type(
    text=pa.string(),
    n_words=pa.int64(),
    n_removed=pa.int64(),
    repeats=pa.list_(struct_type(start=pa.int32(), stop=pa.int32())),
)
_IS_WORD_BYTE = np.array([bool(re.match(WORD, chr(byte))) for byte in range(256)])


def _extract_seeds(texts: pa.Array, window: int, seed_words: int) -> pa.Array:
    words = Words.of(texts)
    anchors = winnow(words, window, seed_words)
    return list_per_text(anchors.seeds, words.owners()[anchors.places], len(texts))


def _extract_contexts(
    texts: pa.Array, shared: pa.Array, window: int, seed_words: int
) -> pa.Array:
    """Return each text's anchors whose seed is in `shared`, with the words their windows cover."""
    words = Words.of(texts)
    anchors = winnow(words, window, seed_words)
    seeds, counts = shared.flatten().flatten()
    seed_indices = pc.index_in(anchors.seeds, seeds)
    is_shared = seed_indices.is_valid().to_numpy(False)
    positions = anchors.places[is_shared]
    starts = anchors.first_windows[is_shared]
    text_indices = words.owners()[positions]
    phrases = words.phrases(starts, anchors.last_windows[is_shared] + window)
    contexts = struct_array(
        seed=anchors.seeds[is_shared],
        count=counts.take(seed_indices.drop_null()),
        place=np.int32(positions - words.bounds[text_indices]),
        lead=np.int32(positions - starts),
        context=pa.array(phrases, pa.binary()).view(pa.string()),
    )
    return list_per_text(contexts, text_indices, len(texts))


def _extend_batch(
    batch: pa.RecordBatch, window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's matches, then the distinct window digests of seeds split across batches."""
    seeds = batch["seed"].to_numpy()
    seed_offsets = batch["lead"].to_numpy()
    contexts = Words.of(batch["context"])
    max_extension = window - seed_words
    is_repeated, is_representative = extend_seeds(
        seeds, contexts, seed_offsets, window, seed_words
    )
    origins = batch["place"].to_numpy() - max_extension

    def build_spans(
        rows: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, digests: pa.Array
    ):
        starts = np.int32(origins[rows] + firsts)
        stops = np.int32(origins[rows] + lasts + window)
        columns = [batch["document"].take(rows), starts, stops, digests]
        return pa.record_batch(columns, ["document", "start", "stop", "digest"])

    rows, edges = np.nonzero(np.diff(is_repeated, axis=1, prepend=False, append=False))
    yield build_spans(
        rows[::2], edges[::2], edges[1::2] - 1, pa.nulls(len(rows) // 2, pa.binary())
    )

    _, seed_indices, batch_counts = np.unique(
        seeds, return_inverse=True, return_counts=True
    )
    is_split = batch_counts[seed_indices] < batch["count"].to_numpy()
    rows, columns = np.nonzero(is_representative & is_split[:, None])
    starts = contexts.bounds[rows] + seed_offsets[rows] - max_extension + columns
    digests = map(xxhash.xxh3_128_digest, contexts.phrases(starts, starts + window))
    yield build_spans(rows, columns, columns, pa.array(digests, pa.binary()))


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    offsets = np.append(word_bounds[::2], len(text))
    deltas = np.bincount(starts, minlength=len(offsets)) - np.bincount(
        stops, minlength=len(offsets)
    )
    is_removed = np.cumsum(deltas) > 0
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    retained_ranges = (
        np.concatenate([[0], offsets[span_bounds], [len(text)]]).reshape(-1, 2).tolist()
    )
    cleaned = b"".join(text[start:stop] for start, stop in retained_ranges)
    return (
        cleaned,
        len(offsets) - 1,
        is_removed.sum(),
        list(map(tuple, span_bounds.reshape(-1, 2).tolist())),
    )


def _cut(texts: pa.Array, matches: pa.Array) -> pa.Array:
    offsets = np.cumsum(matches.value_lengths().fill_null(0).to_numpy())[:-1]
    starts, stops = (
        np.split(field.to_numpy(), offsets) for field in matches.flatten().flatten()
    )
    return pa.array(
        map(_remove_spans, texts.cast(pa.binary()).to_numpy(False), starts, stops),
        _REMOVAL_RESULT_TYPE,
    )


def _find_shared_seeds(texts: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return each document's seeds that occur more than once in the corpus, with their `count`."""
    seeds = map_text_batches(
        partial(_extract_seeds, window=window, seed_words=seed_words),
        _SEEDS_TYPE,
        "text",
    )
    winnowed = stage(texts.select("document", seeds.alias("seeds")))
    anchors = winnowed.select("document", explode("seeds").alias("seed"))
    repeated = stage(anchors.groupBy("seed").count().filter(col("count") > 1))
    shared = stage(
        join_lookup(
            anchors,
            repeated,
            ["seed"],
            hot_keys=find_hot_keys_from_counts(repeated, ["seed"]),
        )
        .groupBy("document")
        .agg(collect_set(struct("seed", "count")).alias("shared"))
    )
    delete_staged(winnowed)
    delete_staged(repeated)
    return shared


def _find_matches(texts: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return the repeated word ranges as `matches` for each `document` that has any."""

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extend_batch(batch, window, seed_words)

    contexts = map_text_batches(
        partial(_extract_contexts, window=window, seed_words=seed_words),
        _CONTEXTS_TYPE,
        "text",
        "shared",
    )
    salt = pmod(
        xxhash64("document", "place"), ceil(col("count") / OCCURRENCES_PER_PART)
    )
    key_type = texts.schema["document"].dataType.simpleString()
    candidates = (
        texts.join(_find_shared_seeds(texts, window, seed_words), "document")
        .select("document", inline(contexts))
        .repartition("seed", salt)
        .sortWithinPartitions("seed")
        .mapInArrow(
            extend_batches, f"document {key_type}, start int, stop int, digest binary"
        )
    )
    # A digest occurs at most once per batch. Confirmed matches have none and are always kept.
    is_confirmed = isnull("digest")
    by_digest = Window.partitionBy("digest", when(is_confirmed, F.hash("document")))
    return (
        candidates.withColumn("parts", count("*").over(by_digest))
        .filter(is_confirmed | (col("parts") > 1))
        .groupBy("document")
        .agg(collect_set(struct("start", "stop")).alias("matches"))
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and words are compared without
    normalisation. Returns one row per input row with `doc_id`, the remaining `text` (whitespace
    preserved), the original `n_words`, `n_removed` and the maximal `repeats` as word index ranges
    [`start`, `stop`). `seed_words` only affects performance: longer seeds produce more anchors but
    fewer spurious candidate matches.

    Null text is treated as empty, and texts shorter than `min_words` are unchanged. Duplicate rows
    count as repeats of each other. Null ids are preserved and other columns are ignored. Long texts
    are searched in full, and empty input produces empty output.
    """
    require_positive("min_words", min_words)
    require_positive("seed_words", seed_words)
    # Both joins use the same columns and join key, so Spark shuffles the texts only once.
    texts = docs.select(document_key(), "text")
    matches = _find_matches(texts, min_words, min(seed_words, min_words))
    return (
        texts.join(matches, "document", "left")
        .select(
            "document.doc_id",
            map_text_batches(_cut, _REMOVAL_RESULT_TYPE, "text", "matches").alias(
                "cut"
            ),
        )
        .select("doc_id", "cut.*")
    )
