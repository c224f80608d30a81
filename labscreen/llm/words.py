"""Vectorised tokenisation and token hashing for batches of texts, with no per-token Python loop."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from labscreen.llm.arrays import (
    lengths_to_offsets,
    positions_within_segments,
    splitmix64,
    slice_by_size,
)

_CHAR_BATCH_SIZE = 1 << 15
_CODE_POINT_BITS = 21


class TokenisedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    By default, texts are split on ASCII whitespace and tokens are case-sensitive. With
    ``folded``, a token is a run of letters, digits and combining marks, and is lowercased.
    """

    def __init__(self, texts: Sequence[str], folded: bool = False):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._points = _normalise_code_points(code_points) if folded else code_points
        in_token = (
            self._points != 0
            if folded
            else (code_points != 32) & ((code_points < 9) | (code_points > 13))
        )
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        text_offsets = np.repeat(self._text_starts[:-1], self.counts)
        return self._starts - text_offsets, self._ends - text_offsets

    def of(self, text_index: int) -> slice:
        """Return the slice of token indices for one text."""
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def hashes(self, max_characters: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_characters`` characters."""
        lengths = self._ends - self._starts
        if max_characters is not None:
            lengths = np.minimum(lengths, max_characters)
        hashes = np.empty(len(lengths), np.uint64)
        for batch in slice_by_size(lengths, _CHAR_BATCH_SIZE):
            positions = positions_within_segments(lengths[batch])
            code_points = self._points[
                np.repeat(self._starts[batch], lengths[batch]) + positions
            ]
            char_hashes = splitmix64(
                (positions << _CODE_POINT_BITS | code_points).view(np.uint64)
            )
            hashes[batch] = np.add.reduceat(
                char_hashes, lengths_to_offsets(lengths[batch])[:-1]
            )
        return hashes


def _normalise_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, digits and marks, and map all other characters to 0."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    for code_point in [
        *range(min(128, len(lookup))),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LNM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)
