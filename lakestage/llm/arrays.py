"""NumPy helpers for ragged arrays, stored as a flat array of values with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_JUMP_MARKER = 255
# Chunk size, in 64-bit values, that stays in the CPU cache across several passes.
_CACHED_VALUES = 2**14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    mixed = np.array(values, np.uint64, order="C")
    for start in range(0, mixed.size, _CACHED_VALUES):
        _mix64_in_place(mixed.reshape(-1)[start : start + _CACHED_VALUES])
    return mixed


def _mix64_in_place(values: np.ndarray) -> None:
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)


def hash_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length unsigned integer columns."""
    hashes = np.full(len(columns[0]), ODD_MULTIPLIER)
    for start in range(0, len(hashes), _CACHED_VALUES):
        chunk = hashes[start : start + _CACHED_VALUES]
        for column in columns:
            chunk += column[start : start + _CACHED_VALUES]
            _mix64_in_place(chunk)
    return hashes


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys in ascending order; return them and the stable sort indices.

    Sorting values is several times faster than ``argsort``, so each key's high bits are packed with
    its index and sorted. A second pass reorders the few keys that differ only in their low bits.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> np.uint64(dropped_bits)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64(2**index_bits - 1)
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        correction = np.argsort(keys, kind="stable")
        return keys.take(correction), order.take(correction)
    return keys, order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lookup_positions(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each value in ``value_set``, or 0 if it is absent."""
    positions = pc.index_in(
        pa.array(values), value_set=pa.array(value_set, pa.uint64())
    )
    return positions.fill_null(-1).to_numpy() + 1


def build_overlap_bitmaps(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per value shared by multiple sets.

    The popcount of two rows' bitwise AND is therefore the exact size of their intersection.
    """
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    num_words = int(is_shared.sum()) // 64 + 1
    shared_mask = is_shared[inverse]
    bits = (np.cumsum(is_shared) - 1)[inverse[shared_mask]]
    bitmaps = np.zeros(num_rows * num_words, np.uint64)
    np.add.at(
        bitmaps,
        row_indices[shared_mask] * num_words + (bits >> 6),
        1 << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(num_rows, num_words)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, avoiding per-element serialization in Spark."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets) * row_bytes, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Delta-encode and ``pack`` ids: one byte per delta, plus large or negative deltas in full."""
    deltas = np.diff(ids, prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[list_starts] = ids[list_starts]
    overflow_indices = np.flatnonzero(deltas.view(np.uint64) >= _JUMP_MARKER)
    byte_deltas = deltas.view(np.uint64).clip(max=_JUMP_MARKER).astype(np.uint8)
    return pack(byte_deltas, offsets), pack(
        deltas[overflow_indices], np.searchsorted(overflow_indices, offsets)
    )


def unpack_ids(byte_deltas: pa.Array, overflow_deltas: pa.Array) -> np.ndarray:
    """Decode the ids from any selection of the lists encoded by ``pack_ids``."""
    deltas, offsets = unpack(byte_deltas, np.uint8)
    totals = np.append(0, deltas)
    totals[totals == _JUMP_MARKER] = unpack(overflow_deltas, np.int64)[0]
    np.cumsum(totals, out=totals)
    return totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes from least to most significant."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = b"".join(
        (values >> 8 * i).astype(np.uint8).tobytes() for i in range(width)
    )
    return bytes([width]) + zstandard.compress(planes, 1)


def decompress_ints(data: bytes) -> np.ndarray:
    """Decompress ``compress_ints`` output into a 1-D array of the narrowest unsigned dtype."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 1), np.min_scalar_type(256 ** data[0] - 1))
    for i, plane in enumerate(planes):
        values.view(np.uint8)[:, i] = plane
    return values.ravel()


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each hash to a shard by range-partitioning its upper 32 bits."""
    shard_ids = keys >> np.uint64(32)
    shard_ids *= np.uint64(shards)
    shard_ids >>= np.uint64(32)
    return shard_ids.astype(np.min_scalar_type(shards))


def partition_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition hashes by shard.

    Returns the stable sort indices that group the keys by shard, the ids of the non-empty shards,
    and the offsets of their keys in that order.
    """
    shard_ids = assign_shards(keys, shards)
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    offsets = run_offsets(shard_ids)
    return order, shard_ids[offsets[:-1]].astype(np.int32), offsets
