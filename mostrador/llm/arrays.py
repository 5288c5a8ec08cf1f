"""Executor-side Arrow and NumPy helpers for size-bounded batching, word tokenisation and ragged arrays."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and NumPy both retain it, so long-lived workers would keep growing."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def equal_key_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def split_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Slice texts into batches of about ``target_bytes`` to bound memory usage. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return equal_key_slices(sizes_to_offsets(sizes)[:-1] // target_bytes)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the offsets of each text."""
    code_points = np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def hashes(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_dictionary(
    dictionary: pa.Array, values: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Append unseen ``values`` to a ``dictionary`` of distinct entries and return it with the index of each value."""
    encoded = pa.concat_arrays([dictionary, values]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[len(dictionary) :]


def python_lists(lists: pa.Array | pa.ChunkedArray) -> list[list]:
    """Convert a null-free Arrow list array to Python lists, several times faster than ``to_pylist``."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).tolist()
    return [
        values[start:end]
        for start, end in pairwise(
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()).tolist()
        )
    ]


class TokenizedWords:
    """The words of a batch of texts, in order, split on ASCII whitespace only. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values: pa.Array = word_lists.flatten()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = sizes_to_offsets(self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(
            sizes_to_segment_ids(self.counts), values, len(self.counts)
        ).astype(np.float64)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return the n-grams of ``lengths`` words beginning at ``starts``, as space-joined UTF-8 bytes."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self.values)], self.values), " "
        )
        byte_offsets = sizes_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        slices = map(
            slice,
            memoryview(byte_offsets[starts]),
            memoryview(byte_offsets[starts + lengths] - 1),
        )
        return map(to_byte_buffer(joined)[0].tobytes().__getitem__, slices)
