"""Critical values for two-sided 95% confidence intervals."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from hearthline.functions.columns import literal

NORMAL_95 = 1.96

# Above this many degrees of freedom, the series expansion is accurate to ten decimal places.
_MAX_EXACT_DEGREES = 100


def t_critical_95(degrees: str) -> str:
    """Return the 97.5% quantile of Student's t-distribution; null for fewer than one degree of freedom."""
    exact_quantiles = ", ".join(
        literal(_solve_t_quantile(dof)) for dof in range(1, _MAX_EXACT_DEGREES + 1)
    )
    series = " + ".join(
        f"{literal(coefficient)} / pow({degrees}, {power})"
        for power, coefficient in enumerate(_series_terms())
    )
    return f"IF({degrees} > {_MAX_EXACT_DEGREES}, {series}, get(array({exact_quantiles}), int({degrees}) - 1))"


def _series_terms() -> list[float]:
    """Return the quantile's coefficients in inverse powers of the degrees of freedom (Abramowitz and Stegun 26.7.5)."""
    z = NormalDist().inv_cdf(0.975)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _solve_t_quantile(degrees: int) -> float:
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        low, high = (
            (angle, high)
            if _coverage_probability(angle, degrees) < 0.95
            else (low, angle)
        )
    return math.sqrt(degrees) * math.tan(angle)


def _coverage_probability(angle: float, degrees: int) -> float:
    """Return the probability that ``|t| < sqrt(degrees) * tan(angle)`` (Abramowitz and Stegun 26.7.3-4)."""
    is_odd = degrees % 2
    term = math.sin(angle) * math.cos(angle) ** is_odd
    total = 0.0
    for power in range(is_odd, degrees - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return 2 / math.pi * (angle + total) if is_odd else total
