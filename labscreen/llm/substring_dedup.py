"""Exact substring deduplication by iterative window doubling.

A window of words can only be a duplicate if both its halves are. All short windows are therefore
compared first, duplicates are combined into windows of twice the length, and so on until no
candidates remain. Only the first level is as large as the corpus, so it runs in several passes, each
writing a subset of the windows to disk. No level shuffles the text itself.

Windows are shuffled in binary packets, one per bucket and chunk of text, at about ten bytes per
window in a large packet. One hash assigns a window to a bucket, and a second 64-bit hash is its
fingerprint (``name``) within that bucket. Bucket size is fixed, so the collision probability per
window stays near 2^-44 regardless of corpus size. On large corpora packets shrink to single
windows, so they are serialised a batch at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
)

from labscreen.llm import arrays
from labscreen.llm.frames import select_id_and_text
from labscreen.llm.words import TokenisedTexts
from labscreen.operators.skew import sparse_left_join
from labscreen.sources.scratch import IntermediateTable, materialize

WINDOW_WORDS = 20

# Shorter windows repeat by chance so often that an extra level would prune few candidates.
_MIN_WINDOW_WORDS = 8
_BYTES_PER_WORD = 6
_SMALL_BUCKET, _FULL_BUCKET = 20_000, 750_000
_LARGE_PACKET = 16
# Each pass rehashes the texts. With more passes, later levels would determine peak disk usage.
_FIRST_LEVEL_PASSES = 2

_Batches = Iterator[pa.RecordBatch]

_ALONE, _FIRST, _LATER = range(3)
_WINDOW_DTYPE = np.dtype(
    [("name", "u8"), ("doc_id", "i8"), ("start", "i4"), ("state", "u1")]
)
_PACKETS_DDL = "bucket long, packet binary"
_RUNS_DDL = "doc_id long, start int, n_windows long, names binary"
_CLEANED_DDL = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, longest_repeat int"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are compared verbatim,
    and duplicates are detected on the original input. Returns one row per input row: ``doc_id``,
    the remaining ``text`` with whitespace preserved, ``n_words``, ``n_removed``, the ``removed``
    spans in code points, and ``longest_repeat``: the largest of window, 2 x window, 4 x window ...
    consecutive words shared with a single earlier occurrence, or 0.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are neither
    modified nor compared. Rows with the same id count as one document: neither precedes the other,
    and the same word positions are removed from each.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_id_and_text(docs)
    duplicates = _find_duplicates_by_level(
        texts.filter(col("doc_id").isNotNull()), window
    )
    span = when(col("length") == window, struct("start", "end"))
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        array_sort(collect_list(span)).alias("cuts"),
        F.max("length").alias("longest_repeat"),
    )
    return sparse_left_join(texts, materialize(spans_by_doc), "doc_id").mapInArrow(
        _remove_spans, _CLEANED_DDL
    )


def _find_duplicates_by_level(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges of later window occurrences for each ``length`` >= ``window``."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_candidates = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    results, table, step = [], None, 0
    for length, next_length in pairwise(_iter_window_lengths(window)):
        level = _Level(
            length, step, next_length - length, _n_buckets(n_candidates, n_partitions)
        )
        if table is None:
            inputs = _find_duplicate_windows(texts, level)
            duplicates = reduce(
                DataFrame.union, (input_table.rows for input_table in inputs)
            )
        else:
            inputs, candidate_runs = [table], table.rows.filter(
                col("names").isNotNull()
            )
            packets = candidate_runs.mapInArrow(level.from_halves, _PACKETS_DDL)
            duplicates = _apply_per_bucket(packets, level.keep_repeated, _PACKETS_DDL)
        runs = _apply_per_bucket(duplicates, level.to_runs, _RUNS_DDL)
        observation = Observation()
        candidate_count = F.sum(when(col("names").isNotNull(), col("n_windows")))
        table = IntermediateTable(runs.observe(observation, candidate_count.alias("n")))
        for input_table in inputs:
            input_table.discard()
        if length >= window:
            later_runs = table.rows.filter(col("names").isNull())
            end = (col("start") + col("n_windows") + (length - 1)).alias("end")
            ranges = later_runs.select(
                "doc_id", "start", end, lit(length).alias("length")
            )
            results.append(materialize(ranges))
        step = level.next_step
        n_candidates = observation.get["n"] or 0
        if results and not n_candidates:
            break
    table.discard()
    return reduce(DataFrame.union, results)


def _find_duplicate_windows(
    texts: DataFrame, level: "_Level"
) -> list[IntermediateTable]:
    """Return one table of duplicate windows per pass. Shuffle files are freed between passes."""
    # Sort so that a retried task marks the same windows as duplicates on the map side.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    tables = []
    n_passes = min(_FIRST_LEVEL_PASSES, level.n_buckets)
    for pass_no in range(n_passes):
        level_pass = replace(level, pass_no=pass_no, n_passes=n_passes)
        packets = sorted_texts.mapInArrow(level_pass.from_texts, _PACKETS_DDL)
        tables.append(
            IntermediateTable(
                _apply_per_bucket(packets, level.keep_repeated, _PACKETS_DDL)
            )
        )
    return tables


def _apply_per_bucket(
    packets: DataFrame, func: Callable[[_Batches], _Batches], schema: str
) -> DataFrame:
    # Spark inspects the signature and would mistake a bound method's ``self`` for the grouping key.
    def process_bucket(bucket: _Batches) -> _Batches:
        return func(bucket)

    return packets.groupBy("bucket").applyInArrow(process_bucket, schema)


def _iter_window_lengths(window: int) -> Iterator[int]:
    """Yield increasing lengths indefinitely, including ``window``, each at most twice the last."""
    lengths = [window]
    while math.ceil(lengths[-1] / 2) >= _MIN_WINDOW_WORDS:
        lengths.append(math.ceil(lengths[-1] / 2))
    yield from reversed(lengths)
    while True:
        window *= 2
        yield window


def _n_buckets(n_windows: float, n_partitions: int) -> int:
    target_parallelism = min(n_partitions, math.ceil(n_windows / _SMALL_BUCKET))
    return max(1, target_parallelism, math.ceil(n_windows / _FULL_BUCKET))


@dataclass(frozen=True)
class _Level:
    """The Arrow UDFs for one doubling level. ``step`` is the offset between a window's halves."""

    length: int
    step: int
    next_step: int
    n_buckets: int
    pass_no: int = 0
    n_passes: int = 1

    def from_texts(self, batches: _Batches) -> _Batches:
        """Yield packets of the windows assigned to this pass. Identical windows share a pass."""
        for chunk in arrays.split_batches(batches):
            words = TokenisedTexts(chunk["text"].to_pylist())
            starts = np.zeros(len(chunk), np.int32)
            yield self._send(
                chunk, starts, words.counts, words.hashes(), range(self.length)
            )

    def from_halves(self, batches: _Batches) -> _Batches:
        """Yield packets of the windows within the previous level's runs of duplicate windows."""
        for chunk in arrays.split_batches(batches, "names"):
            fingerprints = np.frombuffer(
                b"".join(chunk["names"].to_pylist()), np.uint64
            )
            counts = (
                pc.binary_length(chunk["names"]).to_numpy() // fingerprints.itemsize
            )
            yield self._send(
                chunk, chunk["start"].to_numpy(), counts, fingerprints, (0, self.step)
            )

    def keep_repeated(self, bucket: _Batches) -> _Batches:
        """Yield the windows that occur more than once in a bucket, rebucketed by document.

        If duplicates make the bucket oversized, they are flushed incrementally and only first
        occurrences stay in memory.
        """

        def pack_by_doc(windows: np.ndarray, mask: np.ndarray) -> pa.RecordBatch:
            duplicates = _take(windows, np.flatnonzero(mask))
            return self._pack(duplicates, arrays.splitmix64(duplicates["doc_id"]))

        buffer, n_new = [], 0
        for packets in bucket:
            buffer.append(_unpack_windows(packets))
            n_new += len(buffer[-1])
            if n_new > 2 * _FULL_BUCKET:
                windows = _mark_duplicates(_concat_windows(buffer))
                yield pack_by_doc(windows, windows["state"] == _LATER)
                buffer = [_take(windows, np.flatnonzero(windows["state"] != _LATER))]
                n_new = 0
        windows = _mark_duplicates(_concat_windows(buffer))
        yield pack_by_doc(windows, windows["state"] != _ALONE)

    def to_runs(self, bucket: _Batches) -> _Batches:
        """Yield runs of later occurrences, then runs long enough for the next level.

        Only the runs for the next level include their fingerprints in ``names``.
        """
        windows = _concat_windows([_unpack_windows(packets) for packets in bucket])
        windows = _take(windows, _argsort_by_position(windows))
        later_windows = _take(windows, np.flatnonzero(windows["state"] == _LATER))
        yield _build_runs_batch(later_windows, *_find_consecutive_runs(later_windows))

        distinct = np.flatnonzero(
            arrays.is_run_start(windows["doc_id"], windows["start"])
        )
        fingerprints = np.minimum.reduceat(windows["name"], distinct)
        windows = _take(windows, distinct)
        run_starts, counts = _find_consecutive_runs(windows)
        run_starts, counts = (
            run_starts[counts > self.next_step],
            counts[counts > self.next_step],
        )
        packed = [
            fingerprints[i : i + n].tobytes()
            for i, n in zip(run_starts, counts, strict=True)
        ]
        yield _build_runs_batch(windows, run_starts, counts, packed)

    def _send(
        self,
        chunk: pa.RecordBatch,
        starts: np.ndarray,
        counts: np.ndarray,
        hashes: np.ndarray,
        offsets: Sequence[int],
    ) -> pa.RecordBatch:
        n_windows = np.maximum(counts - offsets[-1], 0)
        relative_positions = arrays.positions_within_segments(n_windows)
        positions = (
            np.repeat(arrays.lengths_to_offsets(counts)[:-1], n_windows)
            + relative_positions
        )
        bucket_keys = arrays.window_hashes(hashes, offsets, seed=2)[positions]
        bucket_keys, passes = np.divmod(bucket_keys, np.uint64(self.n_passes))
        selected = np.flatnonzero(passes == self.pass_no)
        windows = np.zeros(len(selected), _WINDOW_DTYPE)
        bucket_keys = bucket_keys[selected]
        windows["name"] = arrays.window_hashes(hashes, offsets, seed=1)[
            positions[selected]
        ]
        windows["doc_id"] = np.repeat(chunk["doc_id"].to_numpy(), n_windows)[selected]
        windows["start"] = (np.repeat(starts, n_windows) + relative_positions)[selected]
        # Later occurrences within the chunk are known duplicates and can go to any bucket. Salt
        # their keys to avoid skew, so a very frequent window's bucket gets one copy per chunk.
        is_duplicate = _mark_duplicates(windows)["state"] == _LATER
        bucket_keys[is_duplicate] += arrays.splitmix64(windows["doc_id"][is_duplicate])
        return self._pack(
            windows, bucket_keys % np.uint64(math.ceil(self.n_buckets / self.n_passes))
        )

    def _pack(self, windows: np.ndarray, bucket_keys: np.ndarray) -> pa.RecordBatch:
        """Serialise the windows into one packet per bucket."""
        buckets = (bucket_keys % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        run_starts, counts = arrays.find_runs(buckets[order])
        content = _take(windows, order).view(np.uint8)
        bounds = arrays.lengths_to_offsets(counts) * _WINDOW_DTYPE.itemsize
        _transpose_large_packets(content, bounds, (-1, _WINDOW_DTYPE.itemsize))
        bucket_ids = buckets[order[run_starts]].astype(np.int64)
        return pa.record_batch(
            {"bucket": bucket_ids, "packet": arrays.to_binary_array(content, bounds)}
        )


def _unpack_windows(packets: pa.RecordBatch) -> np.ndarray:
    content, bounds = arrays.flatten_binary_array(packets["packet"])
    _transpose_large_packets(content, bounds, (_WINDOW_DTYPE.itemsize, -1))
    return content.view(_WINDOW_DTYPE)


def _transpose_large_packets(
    content: np.ndarray, bounds: np.ndarray, shape: tuple[int, int]
) -> None:
    """Byte-transpose large packets in place. Grouping bytes by position improves compression."""
    large = np.flatnonzero(np.diff(bounds) >= _LARGE_PACKET * _WINDOW_DTYPE.itemsize)
    for start, end in zip(
        bounds[large].tolist(), bounds[large + 1].tolist(), strict=True
    ):
        content[start:end] = content[start:end].reshape(shape).T.ravel()


def _as_bytes(windows: np.ndarray) -> np.ndarray:
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)


def _concat_windows(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(_WINDOW_DTYPE)


def _take(windows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``windows[indices]``, several times faster than indexing the structured array."""
    return _as_bytes(windows).take(indices, axis=0).reshape(-1).view(_WINDOW_DTYPE)


def _argsort_by_position(windows: np.ndarray) -> np.ndarray:
    _, doc_ranks = np.unique(windows["doc_id"], return_inverse=True)
    return np.argsort(doc_ranks << 32 | windows["start"])


def _mark_duplicates(windows: np.ndarray) -> np.ndarray:
    """Mark windows that share a fingerprint as first or later occurrences, in place."""
    fingerprints = np.ascontiguousarray(windows["name"])
    order = np.argsort(fingerprints)
    _, counts = arrays.find_runs(fingerprints[order])
    duplicate_indices, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]

    def is_group_min(values: np.ndarray) -> np.ndarray:
        group_min = np.minimum.reduceat(values, arrays.lengths_to_offsets(counts)[:-1])
        return values == np.repeat(group_min, counts)

    in_first_document = is_group_min(windows["doc_id"][duplicate_indices])
    is_first = is_group_min(
        np.where(in_first_document, windows["start"][duplicate_indices], 2**31 - 1)
    )
    states = np.where(is_first, _FIRST, _LATER)
    windows["state"][duplicate_indices] = np.maximum(
        windows["state"][duplicate_indices], states
    )
    return windows


def _find_consecutive_runs(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.find_runs(
        windows["doc_id"], windows["start"] - np.arange(len(windows))
    )


def _build_runs_batch(
    windows: np.ndarray,
    firsts: np.ndarray,
    counts: np.ndarray,
    names: list[bytes] | None = None,
) -> pa.RecordBatch:
    columns = {name: windows[name][firsts] for name in ("doc_id", "start")}
    names = pa.array([None] * len(firsts) if names is None else names, pa.binary())
    return pa.record_batch(columns | {"n_windows": counts, "names": names})


def _remove_spans(batches: _Batches) -> _Batches:
    for chunk in arrays.split_batches(batches):
        texts = chunk["text"].to_pylist()
        words = TokenisedTexts(texts)
        starts, _ = words.spans()
        n_removed = np.zeros(len(texts), np.int64)
        removed = [[] for _ in texts]
        for row, spans in enumerate(chunk["cuts"].to_pylist()):
            if not spans:
                continue
            covered = np.zeros(words.counts[row], bool)
            for span in spans:
                covered[span["start"] : span["end"]] = True
            # A removed span includes the whitespace after its last word.
            text = texts[row]
            word_starts = np.append(starts[words.of(row)], len(text))
            boundaries = word_starts[
                np.flatnonzero(np.diff(covered, prepend=False, append=False))
            ]
            segments = list(pairwise([0, *boundaries.tolist(), len(text)]))
            texts[row] = "".join(text[start:end] for start, end in segments[::2])
            n_removed[row], removed[row] = covered.sum(), segments[1::2]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.array(removed, _SPANS_TYPE),
                "longest_repeat": chunk["longest_repeat"].fill_null(0),
            }
        )
