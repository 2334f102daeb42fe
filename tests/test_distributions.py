"""Tail probabilities against closed forms."""

from __future__ import annotations

import math

import pytest

from quarry.functions.distributions import beta_regularized, chi2_sf, continued_fraction, f_sf, t_two_sided


@pytest.mark.parametrize("x", [0.01, 0.5, 1.9, 2.1, 7.0, 60.0, 300.0])
def test_chi_square_tails(x):
    assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-11)
    assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-11)
    assert chi2_sf(x, 6) == pytest.approx(math.exp(-x / 2) * (1 + x / 2 + x * x / 8), rel=1e-11)


@pytest.mark.parametrize("t", [0.01, 0.7, 3.0, 40.0])
def test_student_tails(t):
    assert t_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)
    assert t_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9)
    assert t_two_sided(t, 2_000_000) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-3)


def test_beta_is_a_binomial_tail():
    for n, k, p in ((10, 3, 0.2), (40, 31, 0.6), (60, 2, 0.4)):
        tail = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))
        assert beta_regularized(k, n - k + 1, p) == pytest.approx(tail, rel=1e-11)
    assert f_sf(2.5, 2, 8) == pytest.approx((8 / (8 + 2 * 2.5)) ** 4)


def test_fraction_that_never_settles_is_an_error(monkeypatch):
    monkeypatch.setattr("quarry.functions.distributions.DEEPEST", 64)
    with pytest.raises(ArithmeticError):
        continued_fraction(lambda i: (float(i * i * i), 1.0))
