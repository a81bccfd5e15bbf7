"""Quantised vector codes for unbiased cosine similarity estimates with a known error bound.

Each unit vector is randomly rotated and quantised to its sign bits. Dividing by a stored correction factor, the cosine
between the signs and the vector, gives an unbiased estimate of the vector over rotations (Gao and Long, "RaBitQ",
2024). The other vector of a pair is quantised to four bits per component with stochastic rounding, also unbiased.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa

from signalyard.llm.support.buffers import (
    binary_array_to_matrix,
    matrix_to_binary_array,
)

CODE_COLUMNS = "dims int, signs binary, correction float, levels binary, step float"
_MAX_QUANTIZATION_LEVEL = 15


@dataclass(frozen=True)
class BinaryCodes:
    """Quantised codes for a batch of vectors of the same dimension, one row per vector.

    Attributes:
        signs: Whether each rotated component is positive.
        correction: Cosine similarity between the rotated vector and its sign vector.
        levels: Each rotated component quantised to 0-15, with zero at the midpoint.
        step: Quantisation step size.
    """

    signs: np.ndarray
    correction: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int) -> Self:
        """Encode a matrix of non-zero row vectors. Codes are comparable only if they use the same seed."""
        rotation, dither = _generate_rotation_and_dither(vectors.shape[1], seed)
        rotated = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation
        correction = np.abs(rotated).sum(axis=1) / math.sqrt(len(rotation))
        step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.floor(
            rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + dither
        ).clip(0, _MAX_QUANTIZATION_LEVEL)
        return cls(
            rotated > 0,
            correction.astype(np.float32),
            levels.astype(np.uint8),
            step.astype(np.float32),
        )

    def columns(self) -> dict[str, pa.Array]:
        """Pack the codes into Arrow arrays matching ``CODE_COLUMNS``."""
        n_rows, dims = self.signs.shape
        padded_levels = np.pad(self.levels, ((0, 0), (0, dims % 2)))
        return {
            "dims": pa.array(np.full(n_rows, dims, np.int32)),
            "signs": matrix_to_binary_array(np.packbits(self.signs, axis=1)),
            "correction": pa.array(self.correction),
            "levels": matrix_to_binary_array(
                padded_levels[:, ::2] << 4 | padded_levels[:, 1::2]
            ),
            "step": pa.array(self.step),
        }

    @classmethod
    def from_columns(cls, table: pa.Table) -> Self:
        """Unpack codes serialised by ``columns``."""
        dims = table["dims"][0].as_py()
        packed = binary_array_to_matrix(table["levels"])
        levels = np.stack(
            [packed >> 4, packed & _MAX_QUANTIZATION_LEVEL], axis=2
        ).reshape(len(table), -1)[:, :dims]
        signs = np.unpackbits(
            binary_array_to_matrix(table["signs"]), axis=1, count=dims
        ).view(bool)
        return cls(
            signs, table["correction"].to_numpy(), levels, table["step"].to_numpy()
        )

    def corrected_signs(self) -> np.ndarray:
        """Return an unbiased estimate of each rotated vector from its sign bits."""
        scale = 1 / (self.correction * np.float32(math.sqrt(self.signs.shape[1])))
        return np.where(self.signs, scale[:, None], -scale[:, None])

    def rounded(self) -> np.ndarray:
        """Dequantise the levels into an unbiased estimate of each rotated vector.

        The dot product with another vector's ``corrected_signs`` estimates their cosine similarity.
        """
        return (self.levels - np.float32(_MAX_QUANTIZATION_LEVEL / 2)) * self.step[
            :, None
        ]

    def least_estimates(self, cosine: float, miss_probability: float) -> np.ndarray:
        """Return each vector's lower confidence bound on the sign-based estimate for a pair of similarity ``cosine``.

        An estimate falls below the bound with probability at most ``miss_probability``. The rotation and rounding
        errors are both sub-Gaussian, so their variance bounds are additive.
        """
        rotation_var = (
            (1 - cosine**2)
            * np.maximum(1 - self.correction**2, 0)
            / max(self.signs.shape[1] - 1, 1)
        )
        rounding_var = self.step.max() ** 2 / 4
        return (
            cosine
            - np.sqrt(-2 * math.log(miss_probability) * (rotation_var + rounding_var))
            / self.correction
        )


@lru_cache(maxsize=4)
def _generate_rotation_and_dither(
    dims: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, dims])
    q, r = np.linalg.qr(rng.standard_normal((dims, dims)))
    return q * np.sign(np.diag(r)), rng.random(dims)
