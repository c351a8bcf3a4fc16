"""Locality-sensitive hashing (LSH) of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest*. Its *nearby*
codewords are those within distance 4: either one or six. Two words at distance 1 have each other's
nearest codeword nearby, and two words at distance 2 both have that of an intermediate word nearby.

A fingerprint is split into three segments. If two fingerprints differ in at most 4 bits, then by
the pigeonhole principle either

* one segment is equal, and another differs in at most 2 bits, or
* two segments differ in 1 bit each, and the third in at most 2.

One family of keys covers each case, so such fingerprints always share a key. The keys have 33 to 36
bits, so the collision probability for two unrelated fingerprints is below one in a million.
"""

import itertools

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and length of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, sorted by weight, padded with -1."""
    bit_flips = (
        bits for n in range(5) for bits in itertools.combinations(range(_WORD_BITS), n)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per 23-bit word, nearest first and padded with -1."""
    patterns = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> _CHECK_BITS)


def compute_lsh_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of about 100 keys per ``int64`` fingerprint. Negative values are padding."""
    segments = [
        (fingerprints >> offset) & ((1 << length) - 1) for offset, length in _SEGMENTS
    ]
    nearby = [find_nearby_codewords(segment).T for segment in segments]

    keys = [
        nearby[0][i] << 2 * _INDEX_BITS | nearby[1][j] << _INDEX_BITS | nearby[2][k]
        for i, j, k in itertools.product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
        # Each fingerprint of a pair supplies its nearest codeword for one segment at distance 1.
        if 0 in (i, j, k)
    ]
    for family, (exact_idx, fuzzy_idx) in enumerate(
        itertools.permutations(range(3), 2), start=1
    ):
        keys.extend(
            family << 3 * _INDEX_BITS
            | segments[exact_idx] << _INDEX_BITS
            | nearby[fuzzy_idx]
        )
    return np.stack(keys, axis=1)
