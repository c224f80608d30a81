"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign thresholds that sum to ``max_distance - m + 1``, where -1
means that a part is skipped. Any two fingerprints within ``max_distance`` are then within the
threshold in at least one part. Thresholds may vary by part and by query (Qin et al., "GPH:
Similarity Search in Hamming Space", ICDE 2018).

Correlated bits are grouped into the same part, which confines skew to a few parts. Dynamic
programming then picks each fingerprint's thresholds to minimise probes plus estimated candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit

from labscreen.llm.arrays import slice_by_size
from labscreen.operators.groups import n_rows
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize, materialize_with_count

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 128

# Histograms are built per segment of a part, each with at most this many bits.
_SEGMENT_BITS = 11
_PROBE_BATCH_SIZE = 1 << 18
_KEYS_DDL = "part int, key long, fingerprint long, node long"


def find_connecting_edges(
    points: DataFrame,
    n_points: int,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the connectivity of all pairs within the distance.

    ``points`` is a materialized table of ``n_points`` distinct ``fingerprint`` values, each with a
    ``node``. Buckets larger than ``max_bucket_size`` skip pairwise comparison: their points and the
    points that probe them use a neighbourhood lookup instead, which is exact and linear.
    """
    layout = fit_bit_layout(points, n_points, max_distance)
    index = points.mapInArrow(layout.index_entries, _KEYS_DDL)
    probes = points.mapInArrow(layout.probes, _KEYS_DDL)
    bucket_keys = ["part", "key"]
    bucket_sizes = index.groupBy(*bucket_keys).agg(n_rows("size"))
    hot_buckets, n_hot_buckets = materialize_with_count(
        bucket_sizes.filter(col("size") > max_bucket_size)
    )
    if not n_hot_buckets:
        return _verify_candidates(probes, index, max_distance)
    index, probes = materialize(index), materialize(probes)
    hot_points = lookup_join(
        index.union(probes), hot_buckets, bucket_keys, "semi"
    ).select("fingerprint", "node")
    index, probes = (
        lookup_join(side, hot_buckets, bucket_keys, "anti") for side in (index, probes)
    )
    hot_edges = _find_neighbourhood_edges(
        materialize(hot_points.distinct()), max_distance
    )
    return _verify_candidates(probes, index, max_distance).union(hot_edges)


@dataclass(frozen=True)
class BitLayout:
    """The bit positions of each part and the distribution of fingerprints within it.

    ``shares[p][q][d, v]`` is the fraction of points whose segment q of part p is at Hamming
    distance d from value v.
    """

    parts: list[list[int]]
    shares: list[list[np.ndarray]]
    n_points: int
    max_distance: int

    def costs(self, fingerprints: np.ndarray, part: int) -> np.ndarray:
        """Return probes plus estimated candidates for a part, one row per threshold from -1 up."""
        radii = range(self.max_distance + 1)
        n_candidates = np.zeros((len(radii), len(fingerprints)))
        n_candidates[0] = self.n_points
        for segment, shares in zip(
            _split_into_segments(self.parts[part]), self.shares[part], strict=True
        ):
            query_shares = shares[:, _extract_segment_values(fingerprints, segment)]
            n_candidates = np.array(
                [(n_candidates[: d + 1] * query_shares[d::-1]).sum(0) for d in radii]
            )
        n_probes = np.array([[math.comb(len(self.parts[part]), d)] for d in radii])
        return np.vstack(
            [np.zeros(len(fingerprints)), np.cumsum(n_candidates + n_probes, 0)]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds with full recall, shaped (parts, fingerprints)."""
        # A threshold t uses t + 1 units, and exactly max_distance + 1 units must be allocated.
        n_units = self.max_distance + 1
        columns = np.arange(len(fingerprints))
        min_costs = np.full((n_units + 1, len(fingerprints)), np.inf)
        min_costs[0], choices = 0, []
        for part in range(len(self.parts)):
            costs = self.costs(fingerprints, part)
            split_costs = [
                costs[: units + 1] + min_costs[units::-1]
                for units in range(n_units + 1)
            ]
            choices.append(np.array([cost.argmin(0) for cost in split_costs]))
            min_costs = np.array([cost.min(0) for cost in split_costs])
        remaining = np.full(len(fingerprints), n_units)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, columns])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def index_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per point and part, keyed by the point's bits in that part."""
        for batch in batches:
            for part in range(len(self.parts)):
                yield from self._keys_around(batch, part, 0)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a probe for every key within each point's per-part thresholds."""
        for batch in batches:
            for part, radii in enumerate(
                self.thresholds(_fingerprints_as_uint64(batch))
            ):
                for radius in np.unique(radii[radii >= 0]).tolist():
                    yield from self._keys_around(
                        batch.filter(radii == radius), part, radius
                    )

    def _keys_around(
        self, points: pa.RecordBatch, part: int, radius: int
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = _build_flip_masks(self.parts[part], radius)
        part_mask = np.uint64(sum(1 << bit for bit in self.parts[part]))
        for rows in slice_by_size(
            np.full(len(points), len(flip_masks)), _PROBE_BATCH_SIZE
        ):
            keys = (
                (
                    (_fingerprints_as_uint64(points[rows]) & part_mask)[:, None]
                    ^ flip_masks
                )
                .ravel()
                .view(np.int64)
            )
            repeated_columns = {
                name: np.repeat(points[rows][name].to_numpy(), len(flip_masks))
                for name in ("fingerprint", "node")
            }
            parts = np.full(len(keys), part, np.int32)
            yield pa.record_batch({"part": parts, "key": keys} | repeated_columns)


def fit_bit_layout(points: DataFrame, n_points: int, max_distance: int) -> BitLayout:
    """Group the bits into parts and compute their segment histograms over all points.

    Parts are just wide enough that each bucket holds a few points if they are evenly distributed.
    """
    width = max(1, n_points.bit_length() - 3)
    n_parts = min(max_distance + 1, max(2, FINGERPRINT_BITS // width))
    cooccurrence = _sum_count_vectors(
        points, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    parts = group_correlated_bits(cooccurrence / max(1, n_points), n_parts)
    segments = [segment for part in parts for segment in _split_into_segments(part)]
    counts = _sum_count_vectors(
        points, partial(_compute_histograms, segments), len(segments) << _SEGMENT_BITS
    )
    histograms = iter(counts.reshape(len(segments), -1) / max(1, n_points))
    shares = [
        [
            _compute_shares_by_distance(next(histograms), len(segment), max_distance)
            for segment in _split_into_segments(part)
        ]
        for part in parts
    ]
    return BitLayout(parts, shares, n_points, max_distance)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build evenly sized parts by greedily adding the unassigned bit most correlated with each.

    ``cooccurrence[i, j]`` is the fraction of fingerprints in which bits i and j are both set.
    """
    marginals = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    abs_correlation = np.abs(cooccurrence - np.outer(marginals, marginals)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining in range(n_parts, 0, -1):
        part = []
        width = math.ceil(len(unassigned) / remaining)
        while len(part) < width:
            part.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    # Each matching pair is found in both directions, so keep only one.
    renamed_index = index.toDF("part", "key", "other_fingerprint", "other")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other_fingerprint")))
    is_match = (col("node") > col("other")) & (distance <= max_distance)
    return (
        probes.join(renamed_index, ["part", "key"])
        .filter(is_match)
        .select("node", "other")
    )


def _find_neighbourhood_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Find connecting edges with a meet-in-the-middle join.

    Two points are within the distance if and only if their half-distance neighbourhoods overlap.
    All points within half the distance of a midpoint are neighbours of each other, so a point that
    probes that midpoint only needs an edge to the smallest of them.
    """

    def expand_neighbourhood(radius: int) -> DataFrame:
        flip_mask = explode(
            lit(_build_flip_masks(range(FINGERPRINT_BITS), radius).view(np.int64))
        ).alias("flip")
        return points.select("*", flip_mask).selectExpr(
            "fingerprint ^ flip AS place", "node"
        )

    representatives = (
        expand_neighbourhood(max_distance // 2)
        .groupBy("place")
        .agg(F.min("node").alias("other"))
    )
    matches = expand_neighbourhood(max_distance - max_distance // 2).join(
        representatives, "place"
    )
    return (
        matches.filter(col("node") != col("other")).select("node", "other").distinct()
    )


def _sum_count_vectors(
    points: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size count vectors returned by ``count_fn`` over all points."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

    partial_sums = points.select("fingerprint").mapInArrow(
        sum_partition, "cell long, n long"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = to_bit_matrix(fingerprints).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_histograms(
    pieces: list[list[int]], fingerprints: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(
                _extract_segment_values(fingerprints, segment),
                minlength=1 << _SEGMENT_BITS,
            )
            for segment in pieces
        ]
    )


def _compute_shares_by_distance(
    histogram: np.ndarray, n_bits: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << n_bits)
    shares = np.zeros((max_distance + 1, len(values)))
    shares[0] = histogram[values]
    for bit in range(n_bits):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _split_into_segments(part: list[int]) -> list[list[int]]:
    return [
        segment.tolist()
        for segment in np.array_split(part, math.ceil(len(part) / _SEGMENT_BITS))
    ]


def _extract_segment_values(fingerprints: np.ndarray, segment: list[int]) -> np.ndarray:
    return to_bit_matrix(fingerprints)[:, segment] @ (1 << np.arange(len(segment)))


def _build_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    subsets = (subset for n in range(radius + 1) for subset in combinations(bits, n))
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _fingerprints_as_uint64(points: pa.RecordBatch) -> np.ndarray:
    return points["fingerprint"].to_numpy().view(np.uint64)
