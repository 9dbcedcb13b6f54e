"""4-bit scalar quantization of unit vectors, with the exact quantization error of each vector."""

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import flatten_strings

_QUANTIZATION_LEVELS = 7
_ROUNDING_MARGIN = 1e-3


def encode(unit_vectors: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Quantize unit vectors, returning their codes and the Euclidean distances to their normalised reconstructions."""
    quantized = np.rint(
        unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
        * _QUANTIZATION_LEVELS
    )
    errors = np.linalg.norm(
        unit_vectors - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
        axis=1,
    )
    nibbles = (
        np.pad(quantized, ((0, 0), (0, quantized.shape[1] % 2))) + _QUANTIZATION_LEVELS
    ).astype(np.uint8)
    return [code.tobytes() for code in nibbles[:, ::2] << 4 | nibbles[:, 1::2]], errors


def decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    """Decode equal-length codes into unit vectors. Vectors of odd dimension are padded with a trailing 0."""
    packed = flatten_strings(codes)[0]
    quantized = (
        np.stack([packed >> 4, packed & 15], axis=1)
        .reshape(len(codes), -1)
        .astype(np.float32)
        - _QUANTIZATION_LEVELS
    )
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def find_candidate_pairs(
    radius: float,
    left: np.ndarray,
    left_errors: np.ndarray,
    right: np.ndarray,
    right_errors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose original vectors may be within ``radius``, pruning by the triangle inequality."""

    def cosine_threshold(errors: np.ndarray) -> np.ndarray:
        return 1 - (radius + errors) ** 2 / 2 - _ROUNDING_MARGIN

    cosines = left @ right.T
    prefiltered = np.flatnonzero(
        cosines
        >= cosine_threshold(left_errors.max(initial=0) + right_errors.max(initial=0))
    )
    rows, columns = np.divmod(prefiltered, len(right))
    is_candidate = cosines[rows, columns] >= cosine_threshold(
        left_errors[rows] + right_errors[columns]
    )
    return rows[is_candidate], columns[is_candidate]
