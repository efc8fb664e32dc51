"""Invertible bit mixing for unsigned integers of a given width."""

import numpy as np

# The odd multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_bits(values: np.ndarray, bits: int = 64) -> np.ndarray:
    """Apply a bijection on `bits`-bit integers where each output bit depends on all input bits."""
    for multiplier in _MULTIPLIERS:
        values = _multiply_mod(_xorshift(values, bits), multiplier, bits)
    return _xorshift(values, bits)


def unmix_bits(values: np.ndarray, bits: int = 64) -> np.ndarray:
    """Invert `mix_bits`."""
    for multiplier in reversed(_MULTIPLIERS):
        values = _multiply_mod(
            _xorshift(values, bits), pow(multiplier, -1, 2**bits), bits
        )
    return _xorshift(values, bits)


def low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Return the values modulo `2**bits`."""
    return values & np.uint64(2**bits - 1)


def _xorshift(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR the upper half of the bits into the lower half. This operation is its own inverse."""
    return values ^ (values >> np.uint64((bits + 1) // 2))


def _multiply_mod(values: np.ndarray, factor: int, bits: int) -> np.ndarray:
    return low_bits(values * np.uint64(factor), bits)
