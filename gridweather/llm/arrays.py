"""NumPy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[bounds[i]:bounds[i + 1]]``; an empty run gives 0."""
    return np.diff(offsets(values)[bounds])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of their first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Pseudorandom odd 64-bit numbers that are the same on every machine."""
    drawn = (xxhash.xxh3_64_intdigest(str(number), seed) | 1 for number in range(count))
    return np.fromiter(drawn, np.uint64, count)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a slice holds about ``max_bytes`` of ``text``.

    Python workers outlive their tasks, so freed memory goes back to the machine before and after.
    """
    _release_freed_memory()
    for batch in batches:
        starts = offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[:-1]
        firsts = np.unique(starts // max_bytes, return_index=True)[1]
        for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, end - first)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Trim Arrow's allocator, and the system's, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
