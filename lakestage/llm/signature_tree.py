"""Exact Jaccard similarity join within one task, using dual-tree traversal of signature trees."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from lakestage.llm.arrays import lengths_to_parent_indices, build_overlap_bitmaps

_FAN_OUT = 4
# Maximum number of bitmap words compared in one traversal step.
_WORDS_PER_STEP = 2**20
_CHILD_PAIRS = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)


class Level(NamedTuple):
    """One tree level. Each node holds its subtree's ORed bitmaps and min and max set sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        child_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


class SignatureTree:
    """A signature tree over ``rows``, with leaves clustered by set size and token bitmap."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, rows: np.ndarray, height: int
    ):
        size_bucket = (4 * np.log2(sizes[rows])).astype(int)
        self.rows = rows[np.lexsort((bitmaps[rows, 0], size_bucket))]
        self.levels = [Level(bitmaps[self.rows], sizes[self.rows], sizes[self.rows])]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def join(
        self, other: "SignatureTree", threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs, one row from each tree, with similarity >= ``threshold``."""
        batch_size = _WORDS_PER_STEP // self.levels[0].bitmaps.shape[1] + 1
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root)]
        while stack:
            height, left_idx, right_idx = stack.pop()
            is_candidate = _can_reach_threshold(
                self.levels[height],
                left_idx,
                other.levels[height],
                right_idx,
                threshold,
            )
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            if height == 0:
                yield self.rows[left_idx], other.rows[right_idx]
                continue
            height -= 1
            left_idx = (left_idx[:, None] * _FAN_OUT + _CHILD_PAIRS[0]).ravel()
            right_idx = (right_idx[:, None] * _FAN_OUT + _CHILD_PAIRS[1]).ravel()
            is_valid = left_idx < len(self.levels[height].bitmaps)
            is_valid &= right_idx < len(other.levels[height].bitmaps)
            if other is self:
                is_valid &= left_idx <= right_idx if height else left_idx < right_idx
            left_idx = left_idx[is_valid]
            right_idx = right_idx[is_valid]
            for i in range(0, len(left_idx), batch_size):
                stack.append(
                    (
                        height,
                        left_idx[i : i + batch_size],
                        right_idx[i : i + batch_size],
                    )
                )


def find_similar_sets(
    tokens: np.ndarray, offsets: np.ndarray, boundary: int | None, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find pairs of non-empty sets with Jaccard similarity >= ``threshold``.

    If ``boundary`` is given, only pair sets on opposite sides of that index. Otherwise, self-join.
    """
    sizes = np.diff(offsets)
    rows = np.arange(len(sizes))
    bitmaps = build_overlap_bitmaps(tokens, lengths_to_parent_indices(sizes), len(rows))
    height = 1
    while _FAN_OUT**height < len(rows):
        height += 1
    left = SignatureTree(bitmaps, sizes, rows[:boundary], height)
    right = (
        left
        if boundary is None
        else SignatureTree(bitmaps, sizes, rows[boundary:], height)
    )
    return left.join(right, threshold)


def _can_reach_threshold(
    left: Level,
    left_idx: np.ndarray,
    right: Level,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check if each node pair's similarity upper bound meets ``threshold``. Exact for leaves."""
    overlap = np.bitwise_count(left.bitmaps[left_idx] & right.bitmaps[right_idx]).sum(
        1, dtype=np.int64
    )
    overlap = np.minimum(
        overlap, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    size_sum = np.maximum(left.smallest[left_idx], overlap) + np.maximum(
        right.smallest[right_idx], overlap
    )
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
