"""Serialize each task's partial sums as one binary value, and aggregate those values."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a partition as a dict."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield {name: batch[name][row_idx].as_py() for name in batch.schema.names}


def add_up(
    batches: Iterable[pa.RecordBatch], term: Callable[..., np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Sum ``term`` over a partition, passing each row's columns as keyword arguments."""
    total = sum(term(**record) for record in iter_records(batches))
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})


def unpack(sums: bytes) -> np.ndarray:
    """Deserialize a value produced by :func:`add_up` into a flat array."""
    return np.frombuffer(sums)
