"""Upper-tail probabilities for the statistical tests.

Spark does the counting and summing; these helpers turn the one aggregated
statistic per group into a p-value. They are applied through pandas UDFs, so
they run on the executors over Arrow batches of already-aggregated rows.
The tails are computed directly (not as 1 - cdf) so that values as small as
1e-60 keep their precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Relative change at which a sum or fraction counts as settled, and the most levels a fraction may need.
SETTLED = 1e-15
DEEPEST = 1 << 22


def continued_fraction(level: Callable[[int], tuple[float, float]]) -> float:
    """a1 / (b1 + a2 / (b2 + …)) with ``level(i)`` = (ai, bi), worked out from the innermost level.

    The depth doubles until two results agree; a fraction that never settles is an error.
    """
    depth, before = 16, math.nan
    while depth <= DEEPEST:
        value = 0.0
        for i in range(depth, 0, -1):
            a, b = level(i)
            value = a / (b + value)
        if abs(value - before) <= 4 * SETTLED * abs(value):
            return value
        depth, before = 2 * depth, value
    raise ArithmeticError("the continued fraction does not settle")


def _gamma_density(a: float, x: float) -> float:
    return math.exp(a * math.log(x) - x - math.lgamma(a))


def _gamma_below(a: float, x: float) -> float:
    """P(a, x) as density · Σ xⁿ / (a·(a + 1)·…·(a + n)); terms shrink from the start where x < a + 1."""
    n, term = 0, 1.0 / a
    total = term
    while term > SETTLED * total:
        n += 1
        term *= x / (a + n)
        total += term
    return _gamma_density(a, x) * total


def _gamma_above(a: float, x: float) -> float:
    """Q(a, x) as density / (x + 1 − a − 1·(1 − a) / (x + 3 − a − 2·(2 − a) / …))."""
    return _gamma_density(a, x) * continued_fraction(
        lambda i: (1.0 if i == 1 else (i - 1) * (a - i + 1), x - a + 2 * i - 1))


def gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Γ(a, x) / Γ(a)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_below(a, x))
    return _gamma_above(a, x)


def chi2_sf(x: float, dof: float) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return float("nan")
    if math.isinf(x):
        return 0.0
    return gamma_upper(dof / 2.0, x / 2.0)


def normal_sf(z: float) -> float:
    """P(Z > z) for a standard normal variable."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / …)), the factor of the incomplete beta function beside its leading power."""
    def level(i: int) -> tuple[float, float]:
        m, odd = divmod(i - 1, 2)
        if i == 1:
            return 1.0, 1.0
        if odd:  # d1, d3, …
            return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), 1.0
    return continued_fraction(level)


def beta_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| > |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return beta_regularized(dof / 2.0, 0.5, dof / (dof + t * t))


def f_sf(f: float, dof1: float, dof2: float) -> float:
    """P(F > f) for an F variable with (dof1, dof2) degrees of freedom."""
    if f is None or math.isnan(f) or dof1 <= 0 or dof2 <= 0:
        return float("nan")
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return beta_regularized(dof2 / 2.0, dof1 / 2.0, dof2 / (dof2 + dof1 * f))


def kolmogorov_sf(lam: float) -> float:
    """2·Σ (−1)^(k−1)·exp(−2k²λ²), clipped to [0, 1].

    For small λ the alternating series converges slowly, so the equal theta
    form 1 − √(2π)/λ·Σ exp(−(2k−1)²π²/(8λ²)) is used there instead.
    """
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam <= 0.0:
        return 1.0
    if lam < 1.18:
        s = 0.0
        for k in range(1, 200):
            term = math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * lam * lam))
            s += term
            if term < 1e-17:
                break
        p = 1.0 - math.sqrt(2.0 * math.pi) / lam * s
    else:
        p = 0.0
        for k in range(1, 200):
            term = math.exp(-2.0 * k * k * lam * lam)
            p += term if k % 2 == 1 else -term
            if term < 1e-17:
                break
        p *= 2.0
    return min(1.0, max(0.0, p))


def _finite(value) -> float | None:
    if value is None:
        return None
    v = float(value)
    return None if math.isnan(v) else v


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(_finite(fn(*[float(v) for v in values])))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorize(chi2_sf, x, dof)


@F.pandas_udf(DoubleType())
def _normal_sf_udf(z: pd.Series) -> pd.Series:
    return _vectorize(normal_sf, z)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorize(t_two_sided, t, dof)


@F.pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, dof1: pd.Series, dof2: pd.Series) -> pd.Series:
    return _vectorize(f_sf, f, dof1, dof2)


@F.pandas_udf(DoubleType())
def _kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return _vectorize(kolmogorov_sf, lam)


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Column: chi-square upper tail; null where the statistic is null."""
    return F.when(stat.isNotNull() & dof.isNotNull(), _chi2_sf_udf(stat.cast("double"), dof.cast("double")))


def normal_upper_tail(z: Column) -> Column:
    return F.when(z.isNotNull(), _normal_sf_udf(z.cast("double")))


def t_two_sided_tail(t: Column, dof: Column) -> Column:
    return F.when(t.isNotNull() & dof.isNotNull(), _t_two_sided_udf(t.cast("double"), dof.cast("double")))


def f_upper_tail(f: Column, dof1: Column, dof2: Column) -> Column:
    return F.when(f.isNotNull(), _f_sf_udf(f.cast("double"), dof1.cast("double"), dof2.cast("double")))


def kolmogorov_upper_tail(lam: Column) -> Column:
    return F.when(lam.isNotNull(), _kolmogorov_sf_udf(lam.cast("double")))


@F.pandas_udf(DoubleType())
def _determinant_ratio_udf(part: pd.Series, whole: pd.Series) -> pd.Series:
    def scaled(values):
        """Determinant as a correlation matrix, 0 where all points lie in a plane, and the product of the variances."""
        matrix = np.reshape(values, (math.isqrt(len(values)),) * 2).astype(float)
        spread = np.sqrt(np.maximum(np.diag(matrix), 0))
        if not spread.all():
            return 0.0, 0.0
        determinant = np.linalg.det(matrix / np.outer(spread, spread))
        return determinant if determinant > 1e-12 else 0.0, float(np.prod(spread)) ** 2

    def ratio(w, t):
        if w is None or t is None:
            return math.nan
        (above, size), (below, whole_size) = scaled(w), scaled(t)
        return above / below * (size / whole_size) if below else math.nan
    return pd.Series([ratio(w, t) for w, t in zip(part, whole)], dtype=float)


def determinant_ratio(part: Column, whole: Column) -> Column:
    """det ``part`` / det ``whole`` of square matrices given as arrays; null where ``whole`` has no spread in some direction."""
    return F.nanvl(_determinant_ratio_udf(part, whole), F.lit(None).cast("double"))
