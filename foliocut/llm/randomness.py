"""Statistical tests of whether a token was sampled uniformly from an encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets commonly used to encode keys, ordered by size.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains every character of `token`, or None."""
    return next(
        (name for name, alphabet in ENCODINGS.items() if not token.strip(alphabet)),
        None,
    )


def battery_p_value(token: str, alphabet: str) -> float:
    """Return the combined p-value of all tests, under the null hypothesis of a random token.

    The two frequency tests are strongly correlated, as are the two ordering tests, so each pair
    gets a Bonferroni correction. The pairs are nearly independent and are combined with Fisher's
    method.
    """
    test_pairs = ((symbol_uniformity, class_uniformity), (runs, serial_correlation))
    p_values = (
        min(1.0, *(2 * test(token, alphabet) for test in pair)) for pair in test_pairs
    )
    return chi_squared_tail(
        sum(-2 * math.log(max(p, 1e-300)) for p in p_values), 2 * len(test_pairs)
    )


def symbol_uniformity(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test that all symbols are equally likely."""
    return _goodness_of_fit_p_value(Counter(token), Counter(alphabet))


def class_uniformity(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value over character classes: lowercase, uppercase and other.

    Using only three classes gives the test statistical power on short tokens.
    """

    def count_classes(text: str) -> Counter:
        return Counter(zip(map(str.islower, text), map(str.isupper, text)))

    return _goodness_of_fit_p_value(count_classes(token), count_classes(alphabet))


def runs(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of a runs test over the two halves of the alphabet."""
    lower_half = set(alphabet[: len(alphabet) // 2])
    num_pairs = len(token) - 1
    transitions = sum(
        (a in lower_half) != (b in lower_half) for a, b in pairwise(token)
    )
    return _two_sided_normal_p_value(
        max(abs(transitions - num_pairs / 2) - 0.5, 0) / math.sqrt(num_pairs / 4)
    )


def serial_correlation(token: str, alphabet: str) -> float:
    """Return the two-sided p-value of the correlation between the ranks of adjacent symbols."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    product_sum = sum(
        (a - mean) * (b - mean) for a, b in pairwise(map(alphabet.index, token))
    )
    return _two_sided_normal_p_value(
        product_sum / (variance * math.sqrt(len(token) - 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return P(X > `statistic`) for chi-squared X with `dof` degrees of freedom (finite series)."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(s * math.log(half) - half - math.lgamma(s + 1)) for s in shapes
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0))


def _goodness_of_fit_p_value(observed: Counter, weights: Counter) -> float:
    scale = observed.total() / weights.total()
    statistic = sum(
        (observed[category] - w * scale) ** 2 / (w * scale)
        for category, w in weights.items()
    )
    return chi_squared_tail(statistic, len(weights) - 1)


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
