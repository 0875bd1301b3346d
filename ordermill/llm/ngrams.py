"""Character n-grams of texts, and their TF-IDF vectors.

Texts are lower-cased, and every run of characters other than letters and combining marks becomes
one space, so that n-grams capture word boundaries. N-grams are hashed into a fixed number of
buckets, which bounds the size of every n-gram table regardless of the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.arrays import (
    SPARSE_VECTOR,
    SparseRows,
    lengths_to_offsets,
    parent_indices,
)
from ordermill.llm.texts import apply_text_udf, iter_text_slices

_BUCKET_BITS = 22
_CHARS_PER_BATCH = 1 << 21
# Two odd multipliers for the rolling hash and for spreading it over the buckets.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


class Ngrams:
    """Counts the n-grams of the given ``orders``. A *term* is a hash bucket index.

    With a ``vocabulary`` of buckets, only those are counted, and a term is a vocabulary index.
    """

    def __init__(
        self, orders: Sequence[int], vocabulary: np.ndarray | None = None
    ) -> None:
        self.orders = tuple(orders)
        self.vocabulary = vocabulary
        self.width = 1 << _BUCKET_BITS
        if vocabulary is not None:
            self._terms = np.full(
                self.width, len(vocabulary), np.min_scalar_type(len(vocabulary))
            )
            self._terms[vocabulary] = np.arange(len(vocabulary))
            self.width = len(vocabulary)

    def __reduce__(self) -> tuple:
        """Pickle the vocabulary for tasks, not the much larger lookup table built from it."""
        return Ngrams, (self.orders, self.vocabulary)

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the term counts of each text."""
        row_ids, chars = _normalise_chars(texts)
        keys, counts = self._count_piece(row_ids, chars)
        for start in range(_CHARS_PER_BATCH, len(chars), _CHARS_PER_BATCH):
            batch_keys, batch_counts = self._count_piece(row_ids[start:], chars[start:])
            keys, inverse = np.unique(np.append(keys, batch_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, batch_counts))
        row_ids, terms = np.divmod(keys.astype(np.int64), max(self.width, 1))
        return SparseRows(np.bincount(row_ids, minlength=len(texts)), terms, counts)

    def document_frequencies(self, docs: DataFrame) -> DataFrame:
        """Count the ``documents`` that contain each ``term``, pre-aggregating per partition."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_counts = np.zeros(self.width, np.int64)
            for batch in batches:
                for _, texts in iter_text_slices(batch["text"]):
                    np.add.at(doc_counts, self.counts(texts).columns, 1)
            terms = np.flatnonzero(doc_counts)
            yield pa.record_batch({"term": terms, "documents": doc_counts[terms]})

        texts = docs.select(col("text").cast("string"))
        partial_counts = texts.mapInArrow(count_partition, "term long, documents long")
        return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))

    def _count_piece(
        self, row_ids: np.ndarray, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams starting in the first batch of ``chars``, by ``row * width + term``."""
        row_ids, chars = (
            array[: _CHARS_PER_BATCH + max(self.orders)] for array in (row_ids, chars)
        )
        key_offsets = (
            row_ids.astype(np.min_scalar_type((int(row_ids[-1]) + 1) << _BUCKET_BITS))
            * self.width
        )
        rolling_hash = np.ones(len(chars) + 1, np.uint32)
        keys = []
        for order in range(1, max(self.orders) + 1):
            rolling_hash = rolling_hash[:-1] * _ROLL + chars[order - 1 :]
            if order in self.orders:
                terms = ((rolling_hash ^ (rolling_hash >> 15)) * _SPREAD) >> (
                    32 - _BUCKET_BITS
                )
                is_valid = row_ids[: len(terms)] == row_ids[order - 1 :]
                is_valid[_CHARS_PER_BATCH:] = False
                if self.vocabulary is not None:
                    terms = self._terms.take(terms)
                    is_valid &= terms < self.width
                keys.append(key_offsets[: len(terms)][is_valid] + terms[is_valid])
        return np.unique(np.concatenate(keys), return_counts=True)


@dataclass(frozen=True)
class TfIdf:
    """Turns texts into unit vectors of ``1 + ln(count)`` times a term's smoothed IDF."""

    ngrams: Ngrams
    idf: np.ndarray

    @classmethod
    def fit(cls, ngrams: Ngrams, docs: DataFrame) -> TfIdf:
        """Fit IDF weights for the terms of ``ngrams`` on all of ``docs``."""
        doc_counts = ngrams.document_frequencies(docs).toArrow()
        frequencies = np.zeros(ngrams.width)
        frequencies[doc_counts["term"].to_numpy()] = doc_counts["documents"].to_numpy()
        return cls.from_frequencies(ngrams, frequencies, docs.count())

    @classmethod
    def from_frequencies(
        cls, ngrams: Ngrams, frequencies: np.ndarray, num_docs: int
    ) -> TfIdf:
        """Compute smoothed IDF weights from document frequencies and the corpus size."""
        return cls(ngrams, 1 + np.log((1 + num_docs) / (1 + frequencies)))

    def with_pooled_term(self) -> TfIdf:
        """Append a term, with an IDF of 1, that counts one n-gram per order and character.

        A vector then reflects the weight of its other terms relative to the whole text.
        """
        return TfIdf(self.ngrams, np.append(self.idf, 1.0))

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return one vector per text. It is empty for a text without any term of ``ngrams``."""
        counts = self.ngrams.counts(texts)
        if len(self.idf) > self.ngrams.width:
            pooled = pc.utf8_length(texts).to_numpy().astype(np.int64) * len(
                self.ngrams.orders
            )
            counts = _append_term(counts, self.ngrams.width, pooled)
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        row_ids = parent_indices(counts.lengths)
        norms = np.sqrt(np.bincount(row_ids, weights**2, len(counts)))
        return SparseRows(counts.lengths, counts.columns, weights / norms[row_ids])

    def column(self) -> Column:
        """Return a column expression for the TF-IDF vector of ``text``."""
        return apply_text_udf(
            lambda texts: self.vectors(texts).to_arrow(), SPARSE_VECTOR
        )


def _append_term(rows: SparseRows, term: int, values: np.ndarray) -> SparseRows:
    """Append ``term`` to every non-empty row, with that row's entry in ``values``."""
    non_empty = rows.lengths > 0
    ends = lengths_to_offsets(rows.lengths)[1:][non_empty]
    return SparseRows(
        rows.lengths + non_empty,
        np.insert(rows.columns, ends, term),
        np.insert(rows.values, ends, values[non_empty]),
    )


def _normalise_chars(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's row index and normalised code point. Texts are space-padded."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.zeros(codes.max() + 1, np.uint32)
    char_map[codes] = 1
    for code in np.flatnonzero(char_map).tolist():
        is_letter = unicodedata.category(chr(code))[0] in "LM"
        char_map[code] = ord(chr(code).lower()[0]) if is_letter else _SPACE
    codes = char_map.take(codes)
    row_ids = parent_indices(np.array([len(text) for text in padded]))
    is_space = codes == _SPACE
    keep_mask = np.concatenate(
        [[True], ~(is_space[1:] & is_space[:-1] & (row_ids[1:] == row_ids[:-1]))]
    )
    return row_ids[keep_mask], codes[keep_mask]
