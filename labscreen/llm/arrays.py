"""NumPy and Arrow steps for the inside of tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20

_MAX_BUFFERED_KEYS = 1 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers (SplitMix64)."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """For each place where the rising offsets fit, one hash of the hashes at those offsets."""
    n = max(0, len(hashes) - offsets[-1])
    factor = splitmix64(np.array([seed]))[0] | np.uint64(1)
    combined = np.zeros(n, np.uint64)
    for offset in offsets:
        combined *= factor
        combined += hashes[offset : offset + n]
    return splitmix64(combined)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length in turn."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the length of each run of equal rows."""
    firsts = np.flatnonzero(is_run_start(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def slice_by_size(sizes: np.ndarray | Sequence[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to the limit at most. A larger item stands alone."""
    bounds, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value for the bytes between each two bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A copy of the bytes of binary values, laid end to end, and the bounds between them."""
    wide = values.cast(pa.large_binary())
    _, offsets, content = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, wide.offset + len(wide) + 1)[
        wide.offset :
    ]
    return (
        np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]].copy(),
        bounds - bounds[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few bytes, which bounds the arrays made from them."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for part in slice_by_size(sizes, limit):
            yield batch[part]


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result_type: DataType | str
) -> Column:
    """A column of what a function makes of the texts, which it gets a chunk at a time."""

    def in_chunks(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([function(chunk["text"]) for chunk in batches])

    return arrow_udf(in_chunks, result_type)(text)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted value is among the sorted keys, and the places of those that are."""
    places = np.searchsorted(keys, wanted)
    found = places < len(keys)
    found[found] = keys[places[found]] == wanted[found]
    return found, places[found]


class HashPrefilter:
    """Turns away, in one lookup, nearly all hashes that are not in a given set."""

    def __init__(self, hashes: np.ndarray):
        bits = min(25, len(hashes).bit_length() + 6)
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[hashes >> self._shift] = True

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the hashes that may be in the set."""
        return np.flatnonzero(self._seen[(hashes >> self._shift).view(np.int64)])


def preaggregate_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up (keys, counts) ahead of a shuffle, passing them on whenever many keys are held."""
    held, n_held = [], 0
    for part in parts:
        held.append(part)
        n_held += len(part[0])
        if n_held > _MAX_BUFFERED_KEYS:
            held = [_sum_counts_by_key(held)]
            n_held = len(held[0][0])
            if n_held > _MAX_BUFFERED_KEYS // 2:
                yield held.pop()
                n_held = 0
    if n_held:
        yield _sum_counts_by_key(held)


def _sum_counts_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    firsts, _ = find_runs(keys[order])
    return keys[order[firsts]], np.add.reduceat(counts[order], firsts)
