"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item in a long document has a tiny Jaccard similarity, so no single signature length suits
all pairs. Documents and items are partitioned by shingle count, and each pair of partitions uses
its own bottom-k MinHash signature length:

- An item with q shingles, of which m must be shared, keeps its q - m + 1 smallest hashes. The
  smallest shared hash is always among them.
- A document in the partition of up to u shingles keeps its k smallest hashes, where k is just
  large enough that the probability of missing all m shared hashes is (1 - k / u) ** m <= `miss_rate`.

Pairs whose signatures share a hash are candidates, and are verified on their actual shingles. The
item index is broadcast in size-bounded blocks, so documents are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    octet_length,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from footfall.errors import require_positive
from footfall.llm.rows import document_key, pack_row, unpack_rows
from footfall.llm.words import Words, map_text_batches, struct_type
from footfall.sources.scratch import save_and_measure, stage

BLOCK_BYTES = 32 * 1024**2

# Index of similarly sized items: shingle width, minimum required overlap, sorted signature hashes,
# and the item row index of each hash.
_Partition = tuple[int, int, np.ndarray, np.ndarray]

_ITEM = struct_type(
    words=pa.string(),
    width=pa.int64(),
    needed=pa.int64(),
    signature=pa.list_(pa.int64()),
)


def _match_list_type(item_id: pa.DataType) -> pa.DataType:
    count_type = pa.int64()
    return pa.list_(
        struct_type(
            item_id=item_id, shared_shingles=count_type, item_shingles=count_type
        )
    )


def _min_hashes(hashes: np.ndarray, start: int, stop: int, width: int) -> np.ndarray:
    """Return the distinct shingle hashes of the words from `start` to `stop`, in ascending order."""
    ordered = np.sort(hashes[start : max(start, stop - width + 1)])
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _compute_item_signatures(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute shingle `width`, `needed` overlap and `signature` for each distinct item with words."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = Words.of(texts).normalised()
        widths = np.clip(words.counts(), 1, shingle_words).tolist()
        hashes_by_width = {width: words.gram_hashes(width) for width in set(widths)}
        rows = []
        for index, (width, span) in enumerate(zip(widths, pairwise(words.bounds))):
            sorted_hashes = _min_hashes(hashes_by_width[width], *span, width)
            required_overlap = math.ceil(round(threshold * len(sorted_hashes), 9))
            signature = sorted_hashes[: len(sorted_hashes) - required_overlap + 1]
            rows.append(
                (" ".join(words.of_text(index)), width, required_overlap, signature)
            )
        return pa.array(rows, _ITEM)

    return (
        items.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            inline(array(map_text_batches(compute_signatures, _ITEM, "text"))),
        )
        .where(col("needed") > 0)
    )


def _partition_by_size(items: pa.Table) -> list[_Partition]:
    """Partition items by shingle width and the log2 bucket of their required overlap."""
    hashes = pc.list_flatten(items["signature"]).to_numpy()
    order = np.argsort(hashes)
    hashes = hashes[order]
    rows = pc.list_parent_indices(items["signature"]).to_numpy()[order]
    widths = items["width"].to_numpy()[rows]
    required_overlaps = items["needed"].to_numpy()[rows]
    buckets = np.log2(required_overlaps).astype(int)
    partitions = []
    for width, bucket in np.unique(np.column_stack([widths, buckets]), axis=0).tolist():
        mask = (widths == width) & (buckets == bucket)
        partitions.append(
            (width, required_overlaps[mask].min(), hashes[mask], rows[mask])
        )
    return partitions


def _find_candidates(
    words: Words, partitions: list[_Partition], miss_rate: float
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the text index, shingle width and item rows for each matching signature hash."""
    for width, width_partitions in groupby(partitions, itemgetter(0)):
        gram_hashes = words.gram_hashes(width)
        hashes_per_text = [
            _min_hashes(gram_hashes, *span, width) for span in pairwise(words.bounds)
        ]
        sizes = np.array([len(hashes) for hashes in hashes_per_text])
        hashes, text_indices = np.concatenate(hashes_per_text), np.repeat(
            np.arange(len(sizes)), sizes
        )
        ranks = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[text_indices]
        size_bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, 1)))
        for _, min_overlap, item_hashes, item_rows in width_partitions:
            in_signature = (
                ranks
                < (size_bounds * (1 - miss_rate ** (1 / min_overlap)))[text_indices]
            )
            probes = np.flatnonzero(in_signature & (hashes <= item_hashes[-1]))
            starts = np.searchsorted(item_hashes, hashes[probes])
            is_match = item_hashes[starts] == hashes[probes]
            stops = np.searchsorted(item_hashes, hashes[probes[is_match]], side="right")
            for text_index, start, stop in zip(
                text_indices[probes[is_match]].tolist(), starts[is_match], stops
            ):
                yield text_index, width, item_rows[start:stop]


def _verify_candidates(
    texts: pa.Array, items: pa.Table, partitions: list[_Partition], miss_rate: float
) -> pa.Array:
    """Return each text's candidates that reach the required overlap, with exact shingle counts."""
    words = Words.of(texts).normalised()
    candidates = sorted(
        _find_candidates(words, partitions, miss_rate), key=itemgetter(0, 1)
    )
    matches = [[] for _ in range(len(texts))]
    for (text_index, width), hits in groupby(candidates, itemgetter(0, 1)):
        doc_shingles = _shingles(words.of_text(text_index), width)
        item_rows = np.unique(np.concatenate([rows for _, _, rows in hits]))
        for item in items.take(item_rows).to_pylist():
            item_shingles = _shingles(item["words"].split(" "), width)
            if (overlap := len(item_shingles & doc_shingles)) >= item["needed"]:
                matches[text_index].append(
                    (item["item_id"], overlap, len(item_shingles))
                )
    return pa.array(matches, _match_list_type(items["item_id"].type))


def _build_item_blocks(
    items: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> list[DataFrame]:
    """Compute item signatures and split them into one or more blocks of up to about `BLOCK_BYTES`."""
    require_positive("shingle_words", shingle_words)
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in [0, 1)")
    signatures, metrics = save_and_measure(
        stage,
        _compute_item_signatures(items, threshold, shingle_words),
        bytes=F.sum(
            octet_length(concat_ws("", "item_id", "words")) + 16 * size("signature")
        ),
    )
    num_blocks = max(
        1, math.ceil(((metrics["bytes"] or 0) + 32 * metrics["count"]) / BLOCK_BYTES)
    )
    block_id = pmod(xxhash64("item_id", "words"), num_blocks)
    return [signatures.where(block_id == i) for i in range(num_blocks)]


def _broadcast_index(block: DataFrame) -> Broadcast:
    items = block.toArrow().combine_chunks()
    index = items.drop_columns("signature"), _partition_by_size(items)
    return block.sparkSession.sparkContext.broadcast(index)


def _contained_items(block: DataFrame, index: Broadcast, miss_rate: float) -> Column:
    """Return the block's items contained in each `text`, as structs of id and shingle counts."""
    return_type = _match_list_type(to_arrow_type(block.schema["item_id"].dataType))
    return map_text_batches(
        lambda texts: _verify_candidates(texts, *index.value, miss_rate),
        return_type,
        "text",
    )


def _search_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], miss_rate: float
) -> DataFrame:
    """Find the matches for each `document`. Executors hold one block's index at a time."""

    def search_block(block: DataFrame) -> DataFrame:
        index = _broadcast_index(block)
        matches = inline(_contained_items(block, index, miss_rate))
        try:
            return stage(
                docs.select(document_key(), "text").select("document", matches)
            )
        finally:
            index.destroy()

    return reduce(DataFrame.union, map(search_block, blocks))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return a row for each document and benchmark item (`item_id`, `text`) that it contains.

    A document contains an item if it has at least a `threshold` fraction of the item's distinct
    shingles, ignoring case and punctuation. An item shorter than a shingle must match in full. There
    are no false positives, and the false negative probability per pair is at most `miss_rate`.

    Rows have `doc_id`, `item_id`, `shared_shingles`, `item_shingles`, `containment` and the
    `document` key. Null and empty texts match nothing, and null ids are preserved. Items are
    deduplicated, but duplicate documents are each reported. Other columns are ignored, and the
    result is empty if either input is empty. Documents are scanned without truncation, once for
    every `BLOCK_BYTES` of items.
    """
    blocks = _build_item_blocks(items, threshold, shingle_words, miss_rate)
    return _search_blocks(docs, blocks, miss_rate).select(
        "document.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
        "document",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns.

    One block of items is applied as a lazy filter, so a benchmark within `BLOCK_BYTES` costs one
    scan and no shuffle, however many rows are dropped. Matches from other blocks are anti-joined.
    """
    *other_blocks, last_block = _build_item_blocks(
        items, threshold, shingle_words, miss_rate
    )
    matches = _contained_items(last_block, _broadcast_index(last_block), miss_rate)
    clean_docs = docs.where(size(matches) == 0)
    if not other_blocks:
        return clean_docs
    # Staging gives the planner the true size, so it can broadcast a small list and not shuffle texts.
    contaminated = stage(
        _search_blocks(docs, other_blocks, miss_rate).select("document").distinct()
    )
    return unpack_rows(
        clean_docs.select(document_key(), pack_row()).join(
            contaminated, "document", "left_anti"
        )
    )
