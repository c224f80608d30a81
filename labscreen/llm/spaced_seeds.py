"""Approximate text matching with spaced seeds: hashes of the words selected by a fixed mask.

The masks are lossless: for any placement of the allowed substitutions in a window, at least one
mask avoids them all. Two texts can therefore only overlap where they share a seed, so words are
compared only around seed hits.

High-frequency seeds, such as those in a question template, skip pairwise verification. Instead, the
surrounding windows are hashed once per combination of excluded positions, so that equal hashes
imply an overlap. This gives the same results in time linear in the size of both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from labscreen.llm import arrays
from labscreen.llm.words import TokenisedTexts

MAX_SEED_OCCURRENCES = 8

_HIT_BATCH_SIZE = 1 << 15
_WINDOW_BATCH_SIZE = 1 << 18
_OVERLAP_SPAN_FIELDS = ("first_word", "start", "end", "n_words", "item_id")
OVERLAP_SPANS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _OVERLAP_SPAN_FIELDS])
)

# The Bloom filter has at most 2^22 cells of 8 bytes. A seed's low bits select the cell, and the six
# bits at each of these shifts select one bit within that cell.
_MAX_CELL_BITS = 22
_BIT_SHIFTS = (40, 46, 52, 58)

_Matches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``window`` consecutive words, at most ``substitutions`` of them unmatched.

    A word is unmatched if it differs or is missing. Words are case-insensitive runs of letters and
    digits. An item too short to meet the threshold must match in full, and one shorter than every
    mask is ignored as insufficient evidence. In a mask, '#' marks a word included in the seed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")

    def __post_init__(self):
        for substituted in map(
            set, combinations(range(self.window), self.substitutions)
        ):
            if not any(
                substituted.isdisjoint(shift + offset for offset in offsets)
                for offsets in self.offsets()
                for shift in range(self.window - offsets[-1])
            ):
                raise ValueError(
                    f"The masks miss substitutions at {sorted(substituted)}"
                )

    def offsets(self) -> list[list[int]]:
        """Return the offsets of the words that each mask selects."""
        return [
            [i for i, char in enumerate(m.strip("-")) if char == "#"]
            for m in self.masks
        ]


class SeedBloomFilter:
    """A Bloom filter over a DataFrame's ``seed`` column, capped at 32 MB regardless of input size.

    It has no false negatives. The false positive rate grows with the number of seeds.
    """

    def __init__(self, seeds: DataFrame, n_seeds: int):
        self._cells = np.zeros(1 << min(_MAX_CELL_BITS, n_seeds.bit_length()), np.int64)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell = col("seed").bitwiseAND(len(self._cells) - 1).alias("cell")
        cell_bits = seeds.groupBy(cell).agg(bit_or(expr(bits)).alias("bits")).toArrow()
        self._cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the filter might contain."""
        bits = np.bitwise_or.reduce(
            [1 << (seeds >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return np.flatnonzero(
            self._cells[seeds & (len(self._cells) - 1)] & bits == bits
        )


def build_seed_table(
    texts: DataFrame,
    label: str,
    rule: OverlapRule,
    known: SeedBloomFilter | None = None,
) -> DataFrame:
    """Return each ``seed`` of each ``text`` with its row's label, prefiltered by ``known`` if set."""
    extract_seeds = partial(_extract_seed_batches, label, rule, known)
    return texts.select(label, "text").mapInArrow(
        extract_seeds, f"{label} long, seed long"
    )


def _extract_seed_batches(
    label: str,
    rule: OverlapRule,
    known: SeedBloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        words = TokenisedTexts(chunk["text"].to_pylist(), folded=True)
        hashes, rows = words.hashes(), words.owners()
        for offsets in rule.offsets():
            seeds, positions = _seeds_within_texts(hashes, rows, offsets)
            seeds = seeds.view(np.int64)
            selected = slice(None) if known is None else known.passing(seeds)
            labels = chunk[label].take(rows[positions[selected]])
            yield pa.record_batch({label: labels, "seed": seeds[selected]})


def _seeds_within_texts(
    hashes: np.ndarray, rows: np.ndarray, offsets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    seeds = arrays.window_hashes(hashes, offsets)
    positions = np.flatnonzero(rows[: len(seeds)] == rows[offsets[-1] :])
    return seeds[positions], positions


def _hash_window_words(
    hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, window: int, beyond: int
) -> np.ndarray:
    """Hash each window word together with its offset, returning one row per offset.

    Positions past the end of a text are filled with the sentinel value ``beyond``.
    """
    table = np.full((window, len(starts)), beyond, np.uint64)
    for offset, offset_hashes in enumerate(table):
        positions = starts + offset
        in_bounds = (positions < len(hashes)) & (
            rows.take(positions, mode="clip") == rows[starts]
        )
        offset_hashes[in_bounds] = arrays.splitmix64(
            hashes[positions[in_bounds]] + np.uint64(offset)
        )
    return table


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts, counts) + arrays.positions_within_segments(counts)


class SeedIndex:
    """An in-memory seed index over one block of benchmark items.

    Seeds that occur more than ``max_partners`` times in the block are treated as high-frequency.
    """

    def __init__(
        self,
        items: pa.Table,
        rule: OverlapRule,
        max_partners: int = MAX_SEED_OCCURRENCES,
    ):
        self._max_partners = max_partners
        items = items.sort_by("item_id")
        words = TokenisedTexts(items["text"].to_pylist(), folded=True)
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes()
        self._items = words.owners()
        self._bounds = words.bounds
        self._tables = []
        for offsets in rule.offsets():
            seeds, positions = _seeds_within_texts(self._words, self._items, offsets)
            order = np.argsort(seeds)
            self._tables.append(
                (offsets, seeds[order], positions[order].astype(np.int32))
            )
        self._sieve = arrays.HashPrefilter(
            np.concatenate([seeds for _, seeds, _ in self._tables])
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans that overlap an item, in text order, as ``OVERLAP_SPANS_TYPE``."""
        words = TokenisedTexts(texts.to_pylist(), folded=True)
        hashes, rows = words.hashes(), words.owners()
        first_item = np.full(len(hashes), len(self._item_ids))
        for positions, items in self._matches(hashes, rows, words.bounds):
            np.minimum.at(first_item, positions, items)
        return self._stretches(words, first_item)

    def _matches(
        self, hashes: np.ndarray, rows: np.ndarray, bounds: np.ndarray
    ) -> _Matches:
        """Yield the positions of text words within an overlap and their matching item indices."""
        text_window_mask = np.zeros(len(hashes), bool)
        item_window_mask = np.zeros(len(self._words), bool)
        for offsets, item_seeds, positions in self._tables:
            seeds = arrays.window_hashes(hashes, offsets)
            candidates = self._sieve.passing(seeds)
            candidates = candidates[rows[candidates] == rows[candidates + offsets[-1]]]
            starts = np.searchsorted(item_seeds, seeds[candidates])
            counts = np.searchsorted(item_seeds, seeds[candidates], "right") - starts

            frequent = np.flatnonzero(counts > self._max_partners)
            distinct = frequent[np.unique(starts[frequent], return_index=True)[1]]
            text_pos = candidates[frequent]
            item_pos = positions[_expand_ranges(starts[distinct], counts[distinct])]
            for shift in range(self._rule.window - offsets[-1]):
                text_window_mask[
                    np.maximum(text_pos - shift, bounds[rows[text_pos]])
                ] = True
                item_window_mask[
                    np.maximum(item_pos - shift, self._bounds[self._items[item_pos]])
                ] = True

            counts[frequent] = 0
            for batch in arrays.slice_by_size(counts, _HIT_BATCH_SIZE):
                text_pos = np.repeat(candidates[batch], counts[batch])
                item_pos = positions[_expand_ranges(starts[batch], counts[batch])]
                yield self._verify(hashes, bounds, rows[text_pos], text_pos, item_pos)

        text_starts = np.flatnonzero(text_window_mask)
        item_starts = np.flatnonzero(item_window_mask)
        for batch_start in range(0, len(text_starts), _WINDOW_BATCH_SIZE):
            yield from self._verify_crowd(
                hashes,
                rows,
                text_starts[batch_start:][:_WINDOW_BATCH_SIZE],
                item_starts,
            )

    def _verify_crowd(
        self,
        hashes: np.ndarray,
        rows: np.ndarray,
        text_starts: np.ndarray,
        item_starts: np.ndarray,
    ) -> _Matches:
        """Yield overlaps between the given text and item windows by joining on their hashes."""
        window = self._rule.window
        items = self._items[item_starts]
        no_match = len(self._item_ids)
        text_hashes = _hash_window_words(hashes, rows, text_starts, window, beyond=1)
        item_hashes = _hash_window_words(
            self._words, self._items, item_starts, window, beyond=2
        )
        min_matches = np.minimum(
            window - self._rule.substitutions, np.diff(self._bounds)[items]
        )
        first_item = np.full(text_hashes.shape, no_match)
        for n_matches in np.unique(min_matches).tolist():
            max_span = (
                window if n_matches == window - self._rule.substitutions else n_matches
            )
            for tail_offsets in combinations(range(1, max_span), n_matches - 1):
                key_offsets = (0, *tail_offsets)
                text_keys, inverse = np.unique(
                    sum(text_hashes[i] for i in key_offsets), return_inverse=True
                )
                item_keys = sum(item_hashes[i] for i in key_offsets)
                candidates = arrays.HashPrefilter(text_keys).passing(item_keys)
                candidates = candidates[min_matches[candidates] == n_matches]
                matched, key_indices = arrays.find(text_keys, item_keys[candidates])
                min_item_by_key = np.full(len(text_keys), no_match)
                np.minimum.at(min_item_by_key, key_indices, items[candidates[matched]])
                span_items = first_item[: key_offsets[-1] + 1]
                np.minimum(span_items, min_item_by_key[inverse], out=span_items)
        for offset, matched_items in enumerate(first_item):
            yield text_starts[matched_items < no_match] + offset, matched_items[
                matched_items < no_match
            ]

    def _verify(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        text_hits: np.ndarray,
        item_hits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify seed hits word by word and return the covered positions and their item indices.

        A window that satisfies the rule covers the words from its first match to its last.
        """
        window = self._rule.window
        items = self._items[item_hits]
        context_offsets = np.arange(1 - window, window)
        text_pos = text_hits[:, None] + context_offsets
        item_pos = item_hits[:, None] + context_offsets
        matches = hashes.take(text_pos, mode="clip") == self._words.take(
            item_pos, mode="clip"
        )
        matches &= (text_pos >= bounds[rows, None]) & (
            text_pos < bounds[rows + 1, None]
        )
        matches &= (item_pos >= self._bounds[items, None]) & (
            item_pos < self._bounds[items + 1, None]
        )

        item_sizes = self._bounds[items + 1] - self._bounds[items]
        min_matches = np.minimum(window - self._rule.substitutions, item_sizes)
        windows = np.lib.stride_tricks.sliding_window_view(matches, window, axis=1)
        hits, shifts = np.nonzero(windows.sum(axis=2) >= min_matches[:, None])
        valid_windows = windows[hits, shifts]
        first_match = valid_windows.argmax(axis=1)
        lengths = window - valid_windows[:, ::-1].argmax(axis=1) - first_match
        return _expand_ranges(text_pos[hits, shifts] + first_match, lengths), np.repeat(
            items[hits], lengths
        )

    def _stretches(self, words: TokenisedTexts, first_item: np.ndarray) -> pa.Array:
        covered = first_item < len(self._item_ids)
        rows = words.owners()
        run_starts, counts = arrays.find_runs(rows, covered)
        items = np.minimum.reduceat(first_item, run_starts)[covered[run_starts]]
        run_starts, counts = (
            run_starts[covered[run_starts]],
            counts[covered[run_starts]],
        )
        starts, ends = words.spans()
        first_words = run_starts - words.bounds[rows[run_starts]]
        item_ids = self._item_ids.take(items)
        fields = (
            first_words,
            starts[run_starts],
            ends[run_starts + counts - 1],
            counts,
            item_ids,
        )
        list_offsets = np.searchsorted(run_starts, words.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, _OVERLAP_SPAN_FIELDS)
        )
