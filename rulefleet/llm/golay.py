"""The binary Golay code of 23 bits, as tables that give fault-tolerant keys.

The code is perfect: every 23-bit word is at most three bits from exactly one
codeword.  A word's keys are the codewords to which it or any word one bit away
decodes, six at most.  Two words that differ in two bits or fewer always share
a key: the codeword of a word between them.
"""

import numpy as np

BITS = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
KEYS = 6


def _remainder(word: int) -> int:
    """The word modulo the generator polynomial: zero for codewords."""
    for bit in range(BITS - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << bit - _CHECK_BITS
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper bits, and by remainder the changes that lead to key codewords."""
    upper = np.array([_remainder(n << _CHECK_BITS) for n in range(1 << BITS - _CHECK_BITS)])
    single = [1 << b for b in range(BITS)]
    errors = [0] + single
    errors += [a | b for a in single for b in single if a < b]
    errors += [e | c for e in errors[BITS + 1:] for c in single if c > e]
    decode = {_remainder(e): e for e in errors}
    changes = np.zeros((1 << _CHECK_BITS, KEYS), np.int64)
    for remainder in range(1 << _CHECK_BITS):
        near = dict.fromkeys(bit ^ decode[remainder ^ _remainder(bit)] for bit in (0, *single))
        changes[remainder] = (list(near) * KEYS)[:KEYS]
    return upper, changes


_UPPER, _CHANGES = _tables()


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """The 12-bit numbers of each word's key codewords, ``KEYS`` columns with repeats.

    The word's own codeword, the nearest, is in the first column; a word with
    fewer keys repeats them.
    """
    upper = words >> _CHECK_BITS
    remainder = _UPPER[upper] ^ (words & (1 << _CHECK_BITS) - 1)
    return (words[:, None] ^ _CHANGES[remainder]) >> _CHECK_BITS
