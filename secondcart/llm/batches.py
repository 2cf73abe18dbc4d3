"""Convert between Arrow batches and NumPy arrays in chunks of bounded size."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_CHUNK_SIZE = 1 << 19

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")


def slices_by_size(
    texts: pa.Array, chunk_size: int = TEXT_CHUNK_SIZE
) -> Iterator[slice]:
    """Return consecutive slices, each at most ``chunk_size`` bytes excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield sub-batches paired with their ``text`` values, replacing nulls with empty strings."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"]):
            yield batch[row_slice], to_strings(batch["text"][row_slice])


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def iter_text_chunks(
    text: str, chunk_size: int = TEXT_CHUNK_SIZE
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` pairs from ``text``, splitting only before whitespace."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + chunk_size):
        yield start, text[start : match.start()]
        start = match.start()
    yield start, text[start:]


def to_list_array(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    binary_array = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
