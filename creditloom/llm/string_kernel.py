"""Blended-spectrum presence kernel and kernel ridge regression with Nystroem landmarks.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up to
a limit, divided by the geometric mean of their distinct n-gram counts.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.tasks import sizes_to_offsets
from creditloom.llm.words import code_points, flatten_bytes, sorted_distinct

# Width of an n-gram hash. The remaining bits of a 32-bit key hold the text's index within its block.
_GRAM_BITS = 24
_BLOCK_TEXTS = 64
_MULTIPLIER = np.uint32(0x9E3779B1)


class Spectra(NamedTuple):
    """Sparse presence vectors as distinct (text row, n-gram hash) pairs, with the L2 norm of each text's vector."""

    rows: np.ndarray
    grams: np.ndarray
    norms: np.ndarray


def _compute_block_spectra(texts: pa.Array, max_gram: int) -> Spectra:
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    chars = code_points(flatten_bytes(padded)[0])
    lengths = pc.utf8_length(padded).to_numpy()
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS, lengths
    )
    hashes = np.ones(len(chars) + 1, np.uint32)
    keys = []
    for offset in range(min(max_gram, len(chars))):
        hashes = ((hashes ^ hashes >> 15)[:-1] + chars[offset:]) * _MULTIPLIER
        within_text = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys.append((row_prefixes[offset:] | hashes >> (32 - _GRAM_BITS))[within_text])
    distinct_keys = sorted_distinct(np.concatenate(keys))
    rows = distinct_keys >> _GRAM_BITS
    return Spectra(
        rows,
        distinct_keys & (1 << _GRAM_BITS) - 1,
        np.sqrt(np.bincount(rows, minlength=len(texts))),
    )


def iter_spectra(texts: pa.Array, max_gram: int) -> Iterator[Spectra]:
    """Yield n-gram spectra per block of texts. Each full text is lower-cased and padded with a space at both ends."""
    for start in range(0, len(texts), _BLOCK_TEXTS):
        yield _compute_block_spectra(texts[start : start + _BLOCK_TEXTS], max_gram)


class GramMatrix:
    """A matrix with one row per known n-gram, used to project the normalised presence vectors of texts."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, max_gram: int):
        self.grams = grams
        self.values = values
        self.max_gram = max_gram

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """A bitmap of the known n-grams and the number of set bits before each 64-bit word."""
        is_known = np.zeros(1 << _GRAM_BITS, bool)
        is_known[self.grams] = True
        bitmap = np.packbits(is_known, bitorder="little").view("<u8")
        return bitmap, sizes_to_offsets(np.bitwise_count(bitmap))

    def _block_products(self, block: Spectra) -> np.ndarray:
        bitmap, rank_offsets = self._index
        prefix_bits = bitmap[block.grams >> 6] << (63 - (block.grams & 63))
        is_known = prefix_bits.view(np.int64) < 0
        columns = (
            rank_offsets[block.grams[is_known] >> 6]
            + np.bitwise_count(prefix_bits[is_known])
            - 1
        )
        is_used = np.zeros(len(self.grams), bool)
        is_used[columns] = True
        shape = (len(block.norms), np.count_nonzero(is_used))
        presence = np.zeros(shape, np.result_type(self.values, np.float32))
        presence[block.rows[is_known], (np.cumsum(is_used) - 1)[columns]] = 1
        return presence @ self.values[is_used] / block.norms[:, None]

    def products(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                self._block_products(block)
                for block in iter_spectra(texts, self.max_gram)
            ]
        )


class Landmarks:
    """The texts against which the kernel is evaluated."""

    def __init__(self, texts: pa.Array, max_gram: int):
        spectra = [
            _compute_block_spectra(texts[row : row + 1], max_gram)
            for row in range(len(texts))
        ]
        grams = sorted_distinct(
            np.concatenate([spectrum.grams for spectrum in spectra])
        )
        presence = np.zeros((len(grams), len(spectra)), bool)
        for column, spectrum in enumerate(spectra):
            presence[np.searchsorted(grams, spectrum.grams), column] = True
        self._presence = GramMatrix(grams, presence, max_gram)
        self._norms = np.concatenate([spectrum.norms for spectrum in spectra])
        self._own_kernel = self.kernel(texts)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return self._presence.products(texts) / self._norms

    def ridge_regression(
        self, kernel_products: np.ndarray, target_products: np.ndarray, penalty: float
    ) -> GramMatrix:
        """Fit kernel ridge regression from the training sums K'K and K'Y, for kernel rows K and targets Y.

        The landmark coefficients are converted to per-n-gram weights, so scoring needs only one small
        matrix product, equivalent to multiplying the kernel rows by the coefficients.
        """
        coefficients = np.linalg.lstsq(
            kernel_products + penalty * self._own_kernel, target_products, rcond=1e-12
        )[0]
        weights = np.einsum(
            "gl,lt->gt", self._presence.values, coefficients / self._norms[:, None]
        )
        return GramMatrix(self._presence.grams, weights, self._presence.max_gram)
