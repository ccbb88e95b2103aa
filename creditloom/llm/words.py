"""Flat array representations of the bytes, code points and words in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return each segment of `data`, truncated or zero-padded to `width` bytes, as a row of 64-bit integers."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    windows = np.ndarray(len(data) + 1, f"V{width}", padded, strides=(1,))
    masks = (np.tri(width + 1, width, -1, np.uint8) * 0xFF).view("<u8")
    return windows[starts].view("<u8").reshape(-1, width // 8) & masks.take(
        lengths, axis=0, mode="clip"
    )


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of unsigned integer columns. The high bits are the best distributed."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes ^= hashes >> 29
        hashes += column
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but always sort-based, which is several times faster for large integer arrays."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


class Words(NamedTuple):
    """The words in a batch of texts, with ASCII letters lowercased.

    `data` holds each word followed by one space, delimited by `offsets`. Text `i` spans the word indices
    `firsts[i]:firsts[i + 1]`. `places` holds each word's starting byte offset within its source text.
    """

    data: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray
    places: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        raw, text_offsets = flatten_bytes(texts)
        translation = bytes(
            SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        normalized = np.frombuffer(
            np.insert(raw, text_offsets[1:], SPACE).tobytes().translate(translation),
            np.uint8,
        )
        text_offsets = text_offsets + np.arange(len(text_offsets))
        in_word = normalized != SPACE
        prev_in_word = np.roll(in_word, 1)
        word_starts = np.flatnonzero(in_word & ~prev_in_word)
        first_word_indices = np.searchsorted(word_starts, text_offsets)
        data = normalized[in_word | prev_in_word]
        offsets = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))
        return cls(
            data,
            offsets,
            first_word_indices,
            word_starts - np.repeat(text_offsets[:-1], np.diff(first_word_indices)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def to_arrow(self) -> pa.Array:
        return unflatten_bytes(self.data, self.offsets)
