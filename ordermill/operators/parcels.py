"""Serialization of row batches into compressed Parquet blobs ("parcels") for shuffling."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq

# Types with the same ordering and grouping semantics in Arrow and Spark.
KEY_TYPES = {"int", "bigint", "string"}

_CHUNK_BYTES = 32 * 1024 * 1024
_DELTA_ENCODINGS = {pa.int64(): "DELTA_BINARY_PACKED", pa.string(): "DELTA_BYTE_ARRAY"}


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize ``table`` to compressed Parquet.

    High-cardinality int64 and string columns use delta encoding; the rest use dictionary encoding.
    """
    sample = table.slice(0, 10_000)
    delta_encodings = {
        name: _DELTA_ENCODINGS[values.type]
        for name, values in zip(sample.column_names, sample.columns)
        if values.type in _DELTA_ENCODINGS and len(values.unique()) > 0.8 * len(sample)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=3,
        column_encoding=delta_encodings,
        use_dictionary=[
            name for name in table.column_names if name not in delta_encodings
        ],
        dictionary_pagesize_limit=_CHUNK_BYTES,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each Parquet blob in the ``parcel`` column into record batches."""
    for batch in batches:
        for blob in batch["parcel"]:
            yield from pq.ParquetFile(blob.as_buffer()).iter_batches(use_threads=False)
