"""Brute-force reference implementations of the estimators, for small inputs. A sample is a list of (value, weight)."""

from __future__ import annotations

import csv
import gzip
import lzma
import math
import re
from fractions import Fraction

import numpy as np


def to_fraction(number: float) -> Fraction:
    """Convert a float's decimal representation to an exact fraction."""
    return Fraction(str(number))


def value_at_cumulative_weight(sample, target) -> float:
    """Return the smallest value whose cumulative weight reaches ``target``, or the largest value if none does."""
    cumulative_weight = 0
    for value, weight in sorted(sample):
        cumulative_weight += to_fraction(weight)
        if cumulative_weight >= target:
            return value
    return max(sample)[0]


def total_weight(sample) -> Fraction:
    return sum(to_fraction(weight) for _, weight in sample)


def step_quantile(sample, p: float) -> float:
    return value_at_cumulative_weight(sample, to_fraction(p) * total_weight(sample))


def frequency_quantile(sample, p: float) -> float:
    position = 1 + (total_weight(sample) - 1) * to_fraction(p)
    low = value_at_cumulative_weight(sample, math.floor(position))
    high = value_at_cumulative_weight(sample, math.floor(position) + 1)
    return low + float(position % 1) * (high - low)


def mean(sample) -> float:
    return sum(value * weight for value, weight in sample) / sum(
        weight for _, weight in sample
    )


def mean_standard_error(sample, n_units: int) -> float:
    weighted_mean = mean(sample)
    sum_of_squares = sum(
        (weight * (value - weighted_mean)) ** 2 for value, weight in sample
    )
    return math.sqrt(n_units / (n_units - 1) * sum_of_squares) / sum(
        weight for _, weight in sample
    )


def gini(sample) -> float | None:
    values, weights = np.array(sample).T
    denominator = 2 * weights.sum() * (weights @ values)
    return (
        float(weights @ np.abs(values[:, None] - values) @ weights / denominator)
        if denominator
        else None
    )


def poverty_rate(sample) -> float:
    poverty_line = 0.6 * step_quantile(sample, 0.5)
    return mean([(value < poverty_line, weight) for value, weight in sample])


def student_95(degrees_of_freedom: int) -> float:
    """Compute the two-sided 95% Student's t critical value by bisection on the numerically integrated density."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    scale = math.exp(
        math.lgamma((degrees_of_freedom + 1) / 2) - math.lgamma(degrees_of_freedom / 2)
    ) / math.sqrt(degrees_of_freedom * math.pi)
    low, high = 1.0, 13.0
    for _ in range(60):
        t = (low + high) / 2
        area = (
            t
            / 2
            * weights
            @ (
                scale
                * (1 + ((nodes + 1) * t / 2) ** 2 / degrees_of_freedom)
                ** (-(degrees_of_freedom + 1) / 2)
            )
        )
        low, high = (t, high) if area < 0.475 else (low, t)
    return low


def read_archive_lines(payload: bytes | None) -> list[str] | None:
    """Return the lines of a compressed file, header first, or None if it is unreadable."""
    for decompress in (gzip.decompress, lzma.decompress):
        try:
            return re.split("\r?\n", decompress(payload or b"none").decode("utf-8-sig"))
        except (OSError, EOFError, lzma.LZMAError, UnicodeDecodeError):
            continue
    return None


def parse_csv_line(line: str) -> list[str]:
    return [field.strip(" ") for field in next(csv.reader([line])) or [""]]


def cast_field(field: str | None, data_type: str) -> str | int | float | None:
    if field in (None, "", "NA"):
        return None
    if data_type == "string":
        return field
    if data_type == "double":
        return (
            float(field)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field, re.ASCII)
            else None
        )
    limit = 2 ** (31 if data_type == "int" else 63)
    return (
        int(field)
        if re.fullmatch(r"[+-]?\d+", field, re.ASCII) and -limit <= int(field) < limit
        else None
    )
