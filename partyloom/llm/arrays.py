"""NumPy and Arrow helpers for tasks. Variable-length sequences are stored as a flat array plus their lengths."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one row, which bounds memory usage."""
    for batch in batches:
        if batch.num_rows:
            offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
            target_bytes = offsets[-1] // (offsets[-1] // max_bytes + 1) + 1
            for start, end in pairwise(
                run_bounds(offsets[:-1] // target_bytes).tolist()
            ):
                yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy each retain freed memory, even while a worker is idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def gather_sequences(
    values: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the sequences at ``indices`` in groups of ``group_sizes``, e.g. per-word tokens into documents."""
    offsets = lengths_to_offsets(lengths)
    selected_lengths = lengths.take(indices)
    chunk_size = 1 << 15
    chunks = [
        values.take(
            concat_ranges(
                offsets.take(indices[i : i + chunk_size]),
                selected_lengths[i : i + chunk_size],
            )
        )
        for i in range(0, len(indices), chunk_size)
    ]
    return np.concatenate([values[:0], *chunks]), np.diff(
        lengths_to_offsets(selected_lengths)[lengths_to_offsets(group_sizes)]
    )


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values (zero-copy) and lengths of a binary or string column, which must not contain nulls."""
    if not len(column):
        return np.zeros(0, dtype), np.zeros(0, np.int32)
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
