"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from footfall.errors import require_positive
from footfall.graph.components import connected_components
from footfall.llm.hamming_trie import find_spanning_links
from footfall.llm.rows import document_key, pack_row, unpack_rows
from footfall.llm.words import Words, map_text_batches
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources.scratch import save_and_measure, stage

HASH_SEED = 42

# Row v holds the eight bits of the byte value v, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    text_indices = words.owners()
    widths = np.minimum(words.counts(), shingle_words)[text_indices]
    starts = np.flatnonzero(words.remaining() >= widths)
    shingles = words.phrases(starts, starts + widths[starts])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    # A histogram of byte values per text is several times cheaper than summing individual bits.
    bin_offsets = 256 * text_indices[starts]
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    shingle_counts = np.bincount(text_indices[starts], minlength=len(texts))
    majority = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    )
    return pa.array(majority.view("<i8"))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its shingles.

    A bit is set if more than half of the hashes set it. Shingles are ASCII-lowercased, and repeated
    shingles count each time. A text with fewer than `shingle_words` words is a single shingle, and
    a null or empty text has fingerprint zero.
    """
    require_positive("shingle_words", shingle_words)
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64(), text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Two documents are linked if their fingerprints are within Hamming distance `max_distance`.

    Returns one row per input row, including duplicates, with `doc_id`, `fingerprint` and
    `component_id`, the smallest id in the group (null if all are null). The `document` and `label`
    columns identify the row and its group even without usable ids. Texts without words form one
    group, and long texts are not truncated. Other columns are ignored, and empty input produces no
    groups.

    Fingerprints are deduplicated before the self-join, so exact duplicates add no work to it.
    """
    if max_distance < 0:
        raise ValueError(f"max_distance cannot be negative, got {max_distance}")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = stage(docs.select("doc_id", fingerprint_col, document_key()))
    distinct, metrics = save_and_measure(
        stage,
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("count")
        ),
    )
    labels = connected_components(find_spanning_links(distinct, max_distance))
    members = stage(
        distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("label", coalesce("label", "fingerprint"))
        .select("fingerprint", "label", "first_id")
    )
    component_ids = members.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(
        members, component_ids, ["label"], max_rows=metrics["count"]
    )
    hot_keys = find_hot_keys_from_counts(distinct, ["fingerprint"])
    return join_lookup(
        fingerprinted, component_lookup, ["fingerprint"], hot_keys=hot_keys
    ).select("doc_id", "fingerprint", "component_id", "document", "label")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ranked last. Rows with the same id and text
    are deduplicated. Ties between different texts with the same id are broken by text hash.
    """
    representatives = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("label")
        .agg(F.min("document").alias("document"))
    )
    # Duplicate rows are combined before the shuffle, and the join reuses its partitioning.
    deduplicated = docs.select(document_key(), pack_row()).dropDuplicates(["document"])
    return unpack_rows(deduplicated.join(representatives, "document", "left_semi"))
