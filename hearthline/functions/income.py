"""Household-level expressions for equivalised income, poverty measures and quantile groups."""

from __future__ import annotations

from collections.abc import Sequence

from hearthline.functions.recodes import classify, dummy


def equivalise_income(income: str, units: str) -> str:
    """Compute income per consumption unit or per member; null if ``units`` is 0."""
    return f"try_divide({income}, {units})"


def consumption_units(household_size: str, num_aged_14_plus: str) -> str:
    """Apply the modified OECD scale: 1 for the first adult, 0.5 per additional adult and 0.3 per child."""
    return f"(1 + 0.5D * ({num_aged_14_plus} - 1) + 0.3D * ({household_size} - {num_aged_14_plus}))"


def poverty_terms(income: str, poverty_line: str) -> dict[str, str]:
    """Return the row-level terms whose means are the Foster-Greer-Thorbecke headcount, gap and severity.

    An income equal to the poverty line does not count as poor. Gaps are not capped, so a negative
    income gives a gap above 1. They are null if the poverty line is 0.
    """
    is_poor = dummy(f"({income}) < ({poverty_line})")
    # Adding zero normalises -0.0 to 0.0 for households above the poverty line.
    gap = f"(try_divide({is_poor} * (({poverty_line}) - ({income})), {poverty_line}) + 0D)"
    return {"pov": is_poor, "pov_gap": gap, "pov_gap_sq": f"{gap} * {gap}"}


def quantile_group(income: str, boundaries: Sequence[str]) -> str:
    """Return the lowest one-based group whose upper bound is at least ``income``; null outside the boundaries.

    Unlike ``ntile``, this respects weights and always assigns equal incomes to the same group.
    """
    group = classify(
        {
            number: f"{income} <= {upper_bound}"
            for number, upper_bound in enumerate(boundaries[1:], start=1)
        }
    )
    return f"IF({income} >= {boundaries[0]}, {group}, NULL)"
