"""Tests for secret scanning. All keys and passwords in this file are fake."""

import random
import re

import pytest

from foliocut.llm import randomness
from tests.llm.support import sha256

HEX_SECRET = "3f9a0c7be1d24856f0b7c39e5a1d8e62"
KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
SECRET_RULES = [
    (
        "assign",
        KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXTS = [
    f'😀 é token = "{HEX_SECRET}" and {HEX_SECRET[:31]} then x{HEX_SECRET}0',
    "API_KEY':  'AKIAMADEUP0123456 AKIASHORT012345 PassWd=1234567 password=12345678",
    "token:token: abcdefghij, ſecret=abcdefghij, toKen=abcdefghij, secret\t=abcdefghij",
]
STRUCTURED_TEXTS = [
    "getElementsByTagNameNamespace",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "how-to-bake-bread-in-2024",
    "/usr/local/share/applications",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 5000,
    "00000000000000000000000a",
]


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_randomness_battery_rarely_rejects_random_tokens(encoding):
    rng = random.Random(encoding)
    alphabet = randomness.ENCODINGS[encoding]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 80))) for _ in range(2000)
    ]
    assert (
        sum(randomness.battery_p_value(token, alphabet) < 0.02 for token in tokens) < 60
    )


def test_each_randomness_test_detects_its_target_pattern():
    hex_alphabet = randomness.ENCODINGS["hex"]
    assert randomness.symbol_uniformity("0a0a1b0a0a0a1b0a0a0a", hex_alphabet) < 1e-6
    assert randomness.class_uniformity("fbadcecfdabefcadbefa", hex_alphabet) < 1e-6
    assert randomness.runs("7878787878787878787878787878", hex_alphabet) < 1e-6
    assert (
        randomness.serial_correlation("".join(sorted(hex_alphabet * 2)), hex_alphabet)
        < 1e-6
    )
    assert [randomness.infer_encoding(t) for t in ("0f", "Z2", "aZ", "+_")] == [
        "hex",
        "base32",
        "base62",
        None,
    ]


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.841, 1), (5.991, 2), (15.507, 8), (24.996, 15)]
)
def test_chi_squared_tail_matches_published_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-4
    )
