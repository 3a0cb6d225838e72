"""Batching and caching helpers that limit memory use and recomputation in Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, up to about ``target_size``.

    Items are never split, so a slice may exceed the target by less than the size of its last item.
    """
    if not len(sizes):
        return
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    num_slices = max(1, -(-int(end_offsets[-1]) // target_size))
    splits = (
        np.searchsorted(
            end_offsets, end_offsets[-1] * np.arange(1, num_slices) / num_slices
        )
        + 1
    )
    bounds = np.unique([0, *splits, len(sizes)]).tolist()
    yield from map(slice, bounds, bounds[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text``, preserving row order."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts also count toward the batch size.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 8, dtype=np.int64
        )
        while len(end_offsets) and end_offsets[-1] >= remaining_bytes:
            n_rows = int(np.searchsorted(end_offsets, remaining_bytes)) + 1
            yield pa.concat_batches([*pending, batch[:n_rows]])
            batch = batch[n_rows:]
            end_offsets = end_offsets[n_rows:] - end_offsets[n_rows - 1]
            pending, remaining_bytes = [], target_bytes
        if len(end_offsets):
            pending.append(batch)
            remaining_bytes -= end_offsets[-1]
    if pending:
        yield pa.concat_batches(pending)


class WordCache:
    """Memoize an expensive per-word function across batches.

    Words and results are stored as Arrow arrays, using a fifth of the memory of a dict. When the
    cache exceeds ``capacity`` words, the newer half is evicted; frequent words tend to appear early
    and so stay cached.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 2_000_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, computing only the cache misses."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        hits = pc.index_in(self._words, value_set=distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, self._compute(new_words.to_pylist())]
        )

        results = self._results.take(cache_indices).take(encoded.indices)
        while (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
