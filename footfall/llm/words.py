"""Splitting texts into words, natively and as Arrow arrays inside tasks.

A word is a run of characters other than ASCII white space. A null text has no words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import from_arrow_type

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1024**2

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_words(text: Column | str) -> Column:
    """The number of words in a text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def map_text_batches(
    compute: Callable[..., pa.Array],
    result: pa.DataType,
    text: Column | str,
    *others: str
) -> Column:
    """Apply an array function to a text column, and to other columns of the same rows.

    `compute` gets whole texts, about `CHUNK_BYTES` at a time, which bounds its working memory.
    Nulls arrive as empty texts and invalid UTF-8 as U+FFFD.
    """

    def in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            filled = np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
            cuts = [
                0,
                *(np.flatnonzero(np.diff(filled // CHUNK_BYTES)) + 1),
                len(filled),
            ]
            for start, stop in pairwise(cuts):
                yield compute(*(column[start:stop] for column in columns))

    readable = coalesce(make_valid_utf8(text), lit(""))
    return arrow_udf(in_chunks, from_arrow_type(result))(readable, *others)


def list_per_text(
    values: pa.Array | np.ndarray, owners: np.ndarray, texts: int
) -> pa.ListArray:
    """One list for each of some texts, from values in the order of the texts that own them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(texts + 1)), values
    )


def struct_type(**fields: pa.DataType) -> pa.StructType:
    """The Arrow type of structs with the given fields."""
    return pa.struct(fields)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as the fields of one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class Words:
    """The words of several texts laid end to end. Text i has `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at white space."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return cls(pieces.values, pieces.offsets.to_numpy())._without_empty()

    def normalised(self) -> "Words":
        """The words in lower case and without punctuation or symbols."""
        coded = self.values.dictionary_encode()
        plain = pc.replace_substring_regex(
            pc.utf8_lower(coded.dictionary), r"[^\pL\pM\pN]+", ""
        )
        return Words(plain.take(coded.indices), self.bounds)._without_empty()

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.values))

    def of_text(self, index: int) -> list[str]:
        """The words of one text."""
        return (
            self.values[self.bounds[index] : self.bounds[index + 1]]
            .to_numpy(False)
            .tolist()
        )

    def codes(self) -> np.ndarray:
        """A small number for each word, equal exactly for equal words of these texts."""
        return self.values.dictionary_encode().indices.to_numpy()

    def gram_hashes(self, width: int) -> np.ndarray:
        """A 64-bit hash of the `width` words from each word on; meaningless where fewer remain."""
        coded = self.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_numpy(False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        singles = hashed[coded.indices.to_numpy()]
        grams = singles.copy()
        for offset in range(1, width):
            grams *= _MULTIPLIER
            grams[:-offset] += singles[offset:]
        return grams.view(np.int64)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """The UTF-8 of each non-empty range of words, joined by single spaces."""
        everything = pa.ListArray.from_arrays(
            [0, len(self.values)], self.values.cast(pa.binary())
        )
        joined = pc.binary_join(everything, b" ")[0].as_py()
        places = np.append(0, np.cumsum(pc.binary_length(self.values).to_numpy() + 1))
        ranges = zip(places[starts].tolist(), (places[stops] - 1).tolist())
        return (joined[start:stop] for start, stop in ranges)

    def _without_empty(self) -> "Words":
        empty = pc.binary_length(self.values).to_numpy() == 0
        bounds = self.bounds - np.searchsorted(np.flatnonzero(empty), self.bounds)
        return Words(self.values.filter(~empty), bounds)
