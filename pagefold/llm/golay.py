"""Fuzzy hash keys based on the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4096 codewords. Decoding a word
and its 23 one-bit neighbours yields one or six codeword indices. Two words within Hamming distance 2
share a neighbour, and therefore an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from pagefold.llm.batches import RaggedArray

MAX_DISTANCE = 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


_BITS = [1 << bit for bit in range(_WORD_BITS)]
_ERROR_PATTERNS = np.array(
    [sum(bits) for weight in range(4) for bits in combinations(_BITS, weight)]
)
# Maps each syndrome to the bits in which a word differs from its nearest codeword.
_ERRORS_BY_SYNDROME = _ERROR_PATTERNS[np.argsort(_syndromes(_ERROR_PATTERNS))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _ERRORS_BY_SYNDROME[_syndromes(words)]) >> _CHECK_BITS


# XOR offsets from a word's index to its neighbours' indices. The code is linear, so they depend only on the syndrome.
_NEIGHBOUR_OFFSETS = np.array(
    [
        np.resize(np.unique(row), 6)
        for row in decode(_ERRORS_BY_SYNDROME[:, None] ^ np.array([0, *_BITS]))
    ]
)


def nearby_indices(words: np.ndarray, max_distance: int) -> np.ndarray:
    """Return six indices per word, possibly repeated, such that words within ``max_distance`` (1 or 2) bits share one.

    Of two words one bit apart, exactly one has odd parity, so only that one needs to probe its neighbours.
    """
    probe_neighbours = (np.bitwise_count(words) % 2 == 1) | (max_distance > 1)
    return (
        decode(words)[:, None]
        ^ _NEIGHBOUR_OFFSETS[_syndromes(words)] * probe_neighbours[:, None]
    )


def fuzzy_keys(fingerprints: np.ndarray) -> RaggedArray:
    """Generate about 37 keys of 30 to 35 bits per 64-bit fingerprint. Fingerprints within Hamming distance 3 share a key.

    Each fingerprint is split into two Golay words and an 18-bit remainder. Three bit errors fall into one of three cases:

    * none in the remainder, so one of the words has at most one;
    * some in the remainder, none in one word and at most two in the other;
    * one in each word and one in the remainder, which leaves half of the remainder unchanged.
    """
    low = fingerprints & 2**_WORD_BITS - 1
    high = fingerprints >> _WORD_BITS & 2**_WORD_BITS - 1
    remainder = fingerprints >> 2 * _WORD_BITS & 2**18 - 1
    low_indices = nearby_indices(low, 1)
    high_indices = nearby_indices(high, 1)
    index_pairs = (
        low_indices[:, :, None] << _INDEX_BITS | high_indices[:, None, :]
    ).reshape(len(fingerprints), 36)
    key_families = [
        (remainder, low_indices),
        (remainder, high_indices),
        (high, nearby_indices(low, 2)),
        (low, nearby_indices(high, 2)),
        (remainder >> 9, index_pairs),
        (remainder & 2**9 - 1, index_pairs),
    ]
    keys = np.hstack(
        [
            family_id << 48 | exact_bits[:, None] << 24 | indices
            for family_id, (exact_bits, indices) in enumerate(key_families)
        ]
    )
    keys.sort(axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return RaggedArray.of_lengths(keys[is_first_occurrence], is_first_occurrence.sum(1))
