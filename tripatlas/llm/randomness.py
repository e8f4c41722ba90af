"""Statistical tests that distinguish randomly generated tokens from human-written identifiers.

A token's encoding is the smallest alphabet containing all its symbols. Three statistics are computed over that
alphabet: symbol uniformity (chi-squared), the number of character-class runs (digits, uppercase, lowercase and
punctuation), and serial correlation. Each is tested against two hypotheses: a random source and an identifier.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tripatlas.llm.batches import sizes_to_offsets, expand_ranges

# Alphabets in ascending order of size, with symbols ordered by value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed base64": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

# Assumed limits on how random an identifier can be: its index of coincidence (or twice that of a random token,
# if greater), its run count relative to a random token's, and its serial correlation. With these values, about
# 1% of long identifiers in Python source code get a p-value below 0.01, as expected of a calibrated test.
_IDENTIFIER_COINCIDENCE_RATE = 0.05
_IDENTIFIER_RUNS_RATIO = 0.5
_IDENTIFIER_CORRELATION = 0.3

_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
_SYMBOL_VALUES = np.array(
    [
        [alphabet.find(chr(code)) for code in range(128)]
        for alphabet in ENCODINGS.values()
    ],
    np.int8,
)
_ENCODING_MASKS = (
    ((_SYMBOL_VALUES >= 0) << np.arange(len(ENCODINGS))[:, None])
    .sum(axis=0)
    .astype(np.int16)
)
_CHAR_CLASSES = np.array(
    [
        chr(code).isdigit() + 2 * chr(code).isupper() + 3 * chr(code).islower()
        for code in range(128)
    ]
)
_CHAR_CLASS_PROBABILITIES = (
    np.array(
        [
            np.bincount(_CHAR_CLASSES[values >= 0], minlength=4)
            for values in _SYMBOL_VALUES
        ]
    )
    / _ALPHABET_SIZES[:, None]
)


@dataclass(frozen=True)
class RandomnessResults:
    """Per-token test results: an index into ``ENCODINGS`` and two p-values.

    ``p_random`` is the probability that a random token looks at least this structured. ``p_name`` is the
    probability that a human-written identifier of the same length looks at least this random.
    """

    encoding: np.ndarray
    p_random: np.ndarray
    p_name: np.ndarray


def run_randomness_tests(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RandomnessResults:
    """Test the tokens at the given offsets in an array of ASCII codes. Each must have at least two symbols."""
    lengths = ends - starts
    token_idx, positions = expand_ranges(starts, lengths)
    symbols = codes[positions]
    encoding_mask = np.bitwise_and.reduceat(
        _ENCODING_MASKS[symbols], sizes_to_offsets(lengths)[:-1]
    )
    encoding = np.bitwise_count((encoding_mask & -encoding_mask) - 1).astype(np.int64)
    values = _SYMBOL_VALUES[encoding[token_idx], symbols]
    structure_z, randomness_z = zip(
        _uniformity_test(token_idx, values, lengths, _ALPHABET_SIZES[encoding]),
        _runs_test(
            token_idx,
            _CHAR_CLASSES[symbols],
            lengths,
            _CHAR_CLASS_PROBABILITIES[encoding],
        ),
        _serial_correlation_test(token_idx, values, lengths),
        strict=True,
    )
    # Any one test can reject randomness, so apply a Bonferroni correction. Evidence against an identifier is summed.
    p_random = np.minimum(
        1, len(structure_z) * _normal_upper_tail(np.max(structure_z, axis=0))
    )
    return RandomnessResults(
        encoding,
        p_random,
        _normal_upper_tail(np.sum(randomness_z, axis=0) / math.sqrt(len(randomness_z))),
    )


# Each test returns two z-scores: structure relative to a random token, and randomness relative to an identifier.
Scores = tuple[np.ndarray, np.ndarray]


def _uniformity_test(
    token_idx: np.ndarray, values: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> Scores:
    cells, counts = np.unique(
        token_idx * _ALPHABET_SIZES.max() + values, return_counts=True
    )
    sum_squares = np.bincount(cells // _ALPHABET_SIZES.max(), counts**2, len(lengths))
    chi_squared = sizes * sum_squares / lengths - lengths
    dof = sizes - 1
    # Low cell counts make the statistic more skewed than usual, so compare it with the chi-squared distribution
    # that matches its first three moments. Its cube root is approximately normal (Wilson-Hilferty transformation).
    variance = 2 * dof * (1 - 1 / lengths)
    third_moment = variance * (4 + 2 * (sizes - 6) / lengths)
    matched_dof = 8 * variance**3 / third_moment**2
    ratio = 1 + (chi_squared - dof) * np.sqrt(2 / (matched_dof * variance))
    std = np.sqrt(2 / (9 * matched_dof))
    structure_z = (np.cbrt(ratio) - 1) / std + std
    excess = (lengths - 1) * np.maximum(sizes * _IDENTIFIER_COINCIDENCE_RATE - 1, 1)
    return structure_z, (dof + excess - chi_squared) / np.sqrt(2 * dof + 4 * excess)


def _runs_test(
    token_idx: np.ndarray,
    classes: np.ndarray,
    lengths: np.ndarray,
    class_probs: np.ndarray,
) -> Scores:
    changes = _sum_adjacent_pairs(token_idx, classes[1:] != classes[:-1], len(lengths))
    n_pairs = lengths - 1
    p_same_pair = (class_probs**2).sum(axis=1)
    p_same_triple = (class_probs**3).sum(axis=1)
    std = np.sqrt(
        n_pairs * p_same_pair * (1 - p_same_pair)
        + 2 * (n_pairs - 1) * (p_same_triple - p_same_pair**2)
    )
    expected = n_pairs * (1 - p_same_pair)
    return (expected - changes) / std, (
        np.minimum(changes, expected + std) - _IDENTIFIER_RUNS_RATIO * expected
    ) / std


def _serial_correlation_test(
    token_idx: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> Scores:
    centred = (
        values - (np.bincount(token_idx, values, len(lengths)) / lengths)[token_idx]
    )
    variance = np.bincount(token_idx, centred**2, len(lengths))
    covariance = _sum_adjacent_pairs(
        token_idx, centred[1:] * centred[:-1], len(lengths)
    )
    correlation = (
        np.divide(covariance, variance, out=np.ones(len(lengths)), where=variance > 0)
        + 1 / lengths
    )
    # Clamp at zero: negative correlation is no stronger evidence of randomness than zero correlation.
    randomness_z = (_IDENTIFIER_CORRELATION - np.maximum(correlation, 0)) * np.sqrt(
        lengths
    )
    return np.abs(correlation) * np.sqrt(lengths), randomness_z


def _sum_adjacent_pairs(
    token_idx: np.ndarray, pair_values: np.ndarray, n_tokens: int
) -> np.ndarray:
    return np.bincount(
        token_idx[1:], pair_values * (token_idx[1:] == token_idx[:-1]), n_tokens
    )


def _normal_upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float, len(z_scores)) / 2
    )
