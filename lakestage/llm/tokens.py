"""Vectorized tokenization of text batches, without allocating a Python object per token."""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import blake2b
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakestage.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_parent_indices,
    mix64,
    unpack,
)


def make_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and other bytes to 0."""
    byte_values = set(byte_values)
    return bytes(byte in byte_values for byte in range(256))


NOT_SPACE = make_byte_mask(set(range(256)) - set(whitespace.encode()))
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = make_byte_mask([*(ascii_letters + digits).encode(), *range(128, 256)])

_LONG_TOKEN_BYTES = 64
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored as UTF-8 byte ranges.

    ``data`` holds the concatenated texts, each followed by a newline, and ``text_starts`` holds
    their byte offsets. The tokens of text ``i`` range from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_mask: bytes, keep_signs: bool = False
    ) -> "Tokens":
        """Tokenize texts into runs of the bytes selected by ``byte_mask``.

        With ``keep_signs``, each remaining non-whitespace character becomes its own token. A null
        text has no tokens.
        """
        newline = pa.scalar("\n", texts.type)
        separator = pa.scalar("", texts.type)
        lines = pc.binary_join_element_wise(texts.fill_null(""), newline, separator)
        values, text_starts = unpack(lines, np.uint8)
        data = values.tobytes()
        in_run = np.frombuffer(b"\0" + data.translate(byte_mask) + b"\0", bool)
        if keep_signs:
            is_non_space = np.frombuffer(data.translate(NOT_SPACE), bool)
            is_boundary = ~(in_run[:-1] & in_run[1:])
            starts = np.flatnonzero(is_non_space & is_boundary[:-1])
            ends = np.flatnonzero(is_non_space & is_boundary[1:]) + 1
        else:
            starts, ends = (
                np.flatnonzero(in_run[:-1] != in_run[1:]).reshape(-1, 2).T.copy()
            )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, ignoring ASCII case."""
        data = self.data.lower() + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * ODD_MULTIPLIER
        active_idx = np.flatnonzero(lengths <= _LONG_TOKEN_BYTES)
        for offset in range(0, _LONG_TOKEN_BYTES, 8):
            remaining = lengths[active_idx] - offset
            chunk = (
                uint64_view[self.starts[active_idx] + offset]
                & _PREFIX_BYTE_MASKS[remaining.clip(max=8)]
            )
            hashes[active_idx] = mix64(hashes[active_idx] ^ chunk)
            active_idx = active_idx[remaining > 8]
        for i in np.flatnonzero(lengths > _LONG_TOKEN_BYTES):
            digest = blake2b(
                data[self.starts[i] : self.ends[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest)
        return hashes

    def characters(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets in ``data`` to text indices and code point offsets in each text."""
        continuation_idx = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        text_idx = np.searchsorted(self.text_starts, byte_offsets, side="right") - 1
        starts = self.text_starts[text_idx]
        extra_bytes = np.searchsorted(continuation_idx, byte_offsets) - np.searchsorted(
            continuation_idx, starts
        )
        return text_idx, byte_offsets - starts - extra_bytes

    def places(self, gap: int) -> np.ndarray:
        """Return each token's index in a flat array with ``gap`` padding slots around each text."""
        return np.arange(len(self.starts)) + gap * (
            lengths_to_parent_indices(self.counts) + 1
        )

    def spaced(self, values: np.ndarray, gap: int) -> np.ndarray:
        """Scatter per-token ``values`` into a flat array with ``gap`` zeros around each text."""
        padded = np.zeros(len(values) + gap * len(self.offsets), values.dtype)
        padded[self.places(gap)] = values
        return padded
