"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Constants of the SplitMix64 finaliser.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over a column's values to avoid holding a second copy of the batch in memory."""
    return (value.as_py() for value in column)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 keys. Every output bit depends on every input bit."""
    keys = (keys ^ (keys >> 30)) * _MIX_1
    keys = (keys ^ (keys >> 27)) * _MIX_2
    return keys ^ (keys >> 31)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted columns that differ from the previous row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice covering its run."""
    bounds = [*np.flatnonzero(is_run_start(keys)).tolist(), len(keys)]
    return (
        (int(keys[start]), slice(start, stop))
        for start, stop in zip(bounds, bounds[1:])
    )


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers for a shuffle, splitting them into byte planes so zero bytes compress well."""
    byte_planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().reshape(-1).view("<i8")


def compress_deltas(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress integers. Works best on sorted input, where deltas are small."""
    return compress_ints(np.diff(numbers.astype(np.int64), prepend=0))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_deltas`."""
    return np.cumsum(unpack(packed))
