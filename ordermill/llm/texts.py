"""Helpers for applying vectorized functions to texts in size-bounded slices.

Task memory scales with the slice size or the longest text, whichever is larger. A text is never
split across slices, and null texts are passed to the function as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ordermill.llm.arrays import lengths_to_offsets, slice_by_cost, list_array

_SLICE_BYTES = 512 * 1024
_BYTES_PER_ROW = 512


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row range and texts of each size-bounded slice."""
    texts = texts.fill_null("").cast(pa.string())
    for row_slice in slice_by_cost(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, _SLICE_BYTES
    ):
        yield row_slice, texts[row_slice]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF returning one value per row."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(process_slices, result_type)(col("text").cast("string"))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array, pa.RecordBatch], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice's texts and full rows. It may return any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                yield pa.record_batch(dict(func(texts, batch[row_slice])))

    return df.mapInArrow(process_slices, schema)


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace, stored as a flat word array with per-text counts."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts, which must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        with_empty_tokens = cls(tokens.flatten(), tokens.value_lengths().to_numpy())
        return with_empty_tokens.keep(
            pc.binary_length(with_empty_tokens.values).to_numpy() > 0
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``values``."""
        return lengths_to_offsets(self.counts)[:-1]

    def keep(self, mask: np.ndarray) -> Words:
        """Return only the words where ``mask`` is true."""
        counts = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.counts)])
        return Words(self.values.filter(mask), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(list_array(self.counts, self.values), " ")


def word_count() -> Column:
    """Return the number of words in the ``text`` column for each row."""
    return apply_text_udf(lambda texts: pa.array(Words.of(texts).counts), "long")
