"""Variable-byte encoding of unsigned 32-bit integers, with separate control and data streams.

Each integer is written as its 1 to 4 low bytes in little-endian order. A control byte stores ``length - 1`` for four
integers in two bits each, starting from the lowest bits. This is the "Stream VByte" layout (Lemire, Kurz and Rupp,
2018). One table lookup per control byte yields all four lengths, so decoding is fully vectorized.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Maps each control byte to a mask of which of its four integers' 16 bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` into control bytes and data bytes."""
    extra_bytes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for threshold in (2**8, 2**16, 2**24):
        extra_bytes[: len(values)] += values >= threshold
    control = np.zeros(len(extra_bytes) // 4, np.uint8)
    for i, shift in enumerate(_SHIFTS):
        control |= extra_bytes[i::4] << shift
    return control, values.astype("<u4").view(np.uint8)[_written(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the ``control`` and ``data`` bytes produced by :func:`encode`."""
    decoded_bytes = np.zeros(4 * count, np.uint8)
    decoded_bytes[_written(control, count)] = data
    return decoded_bytes.view("<u4")


def _written(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
