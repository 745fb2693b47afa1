"""Estimate how many guesses a pattern-aware attacker needs to find a string, following Wheeler (2016).

The string is segmented into words, dates, repeats, keyboard walks and brute-force spans. Guess counts multiply across
segments, so their logarithms add, and dynamic programming finds the minimum-cost segmentation in linear time.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from math import comb, inf, log2
from typing import NamedTuple

# Common values in credential fields, most likely first: weak passwords, placeholders and type names.
COMMON_VALUES = """
    password secret token key api your my test example admin changeme change me here pass passwd user root login default
    null none true false undefined string str value name access auth private public dummy sample fake placeholder
    redacted hidden required optional insert enter replace todo env var config get new old foo bar welcome letmein
    hello master dragon monkey love spring summer autumn winter
""".split()

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in half-key widths).
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (2 * column + offset, row)
    for row, (*layers, offset) in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD))
_ALPHABET_POSITIONS = {
    letter: (2 * ord(letter.lower()), 0) for letter in string.ascii_letters
}
_ADJACENT_OFFSETS = frozenset({(2, 0), (-2, 0), (1, 1), (-1, 1), (1, -1), (-1, -1)})

# Map leetspeak characters back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("@4310!$57", "aaeioisst")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MARK = "[-./_]?"
# Date patterns, each with the number of dates it can represent.
_DATES = [
    (re.compile(f"(?=({_MARK.join(fields)}))"), count)
    for *fields, count in (
        (_YEAR, 200),
        (_YEAR, _MONTH, _DAY, 200 * 366),
        (_DAY, _MONTH, _YEAR, 200 * 366),
        (_MONTH, _DAY, _YEAR, 200 * 366),
        (_DAY, _MONTH, "[0-9]{2}", 100 * 366),
        (_MONTH, _DAY, "[0-9]{2}", 100 * 366),
    )
]

# Per-segment cost of choosing one of the five pattern types.
SEGMENT_PENALTY_BITS = log2(5)
MAX_WORD_LENGTH = 24
# Longer walks are split, and longer repeat units incur their full cost on every occurrence.
_LONGEST_WALK = _LONGEST_UNIT = 32


class PatternMatch(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary of ``COMMON_VALUES`` followed by ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys(chain(COMMON_VALUES, words)), 1)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses for ``value``, or 0 for an empty string."""
        return sum(SEGMENT_PENALTY_BITS + match.bits for match in self.segment(value))

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation, breaking ties in favour of a trailing brute-force segment."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits(value)
        min_costs, backpointers = [0.0], [None]
        brute_cost, brute_start = inf, 0
        for end in range(1, len(value) + 1):
            brute_cost, brute_start = min(
                (brute_cost, brute_start),
                (min_costs[-1] + SEGMENT_PENALTY_BITS, end - 1),
            )
            brute_cost += bits_per_char
            brute_match = PatternMatch(
                "brute force", brute_start, end, (end - brute_start) * bits_per_char
            )
            best_match = min(
                [brute_match, *matches_by_end[end]],
                key=lambda match: min_costs[match.start] + match.bits,
            )
            min_costs.append(
                min_costs[best_match.start] + SEGMENT_PENALTY_BITS + best_match.bits
            )
            backpointers.append(best_match)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = segments[-1].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[PatternMatch]:
        """Return all word, date, repeat and walk matches in ``value``."""
        walks = (
            _match_walks(value, positions)
            for positions in (_KEY_POSITIONS, _ALPHABET_POSITIONS)
        )
        return chain(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        )

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Yield dictionary matches, scored by rank and capitalisation.

        Each leetspeak substitution adds one bit, and a trailing separator adds two.
        """
        lowercased = value.translate(_LOWER)
        normalised = lowercased.translate(_LEET_SUBSTITUTIONS)
        for start in range(len(value)):
            for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1):
                if rank := self._ranks.get(normalised[start:end]):
                    n_substitutions = sum(
                        map(str.__ne__, lowercased[start:end], normalised[start:end])
                    )
                    bits = (
                        log2(rank)
                        + _shift_bits([letter.isupper() for letter in value[start:end]])
                        + n_substitutions
                    )
                    yield PatternMatch("word", start, end, bits)
                    if value.startswith(("_", "-", ".", " "), end):
                        yield PatternMatch("word", start, end + 1, bits + 2)

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        """Yield repeat matches, scored by unit cost and repeat count. The last repetition may be partial."""
        for period in range(1, min(_LONGEST_UNIT, len(value) // 2) + 1):
            start, unit_bits = 0, inf
            for end in range(period + 1, len(value) + 1):
                if value[end - 1] != value[end - 1 - period]:
                    start, unit_bits = end - period, inf
                elif (
                    end - start == 2 * period
                    and (value[start:end]).find(value[start : start + period], 1)
                    == period
                ):
                    unit_bits = (
                        self.bits(value[start : start + period]) - SEGMENT_PENALTY_BITS
                    )
                if unit_bits < inf:
                    yield PatternMatch(
                        "repeat", start, end, unit_bits + log2((end - start) / period)
                    )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost in bits per character, based on the character classes present in ``value``."""
    if re.fullmatch("[0-9]*[a-f][0-9a-f]*|[0-9]*[A-F][0-9A-F]*", value):
        return 4.0
    char_classes = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))
    return log2(
        sum(size for regex, size in char_classes if re.search(regex, value)) or 1
    )


def _shift_bits(is_shifted: list[bool]) -> float:
    n, n_shifted = len(is_shifted), sum(is_shifted)
    if not n_shifted:
        return 0.0
    return (
        1.0
        if n_shifted == n or (n_shifted == 1 and is_shifted[0])
        else 1 + log2(comb(n, n_shifted))
    )


def _match_dates(value: str) -> Iterator[PatternMatch]:
    return (
        PatternMatch("date", *match.span(1), log2(count))
        for regex, count in _DATES
        for match in regex.finditer(value)
    )


def _match_walks(
    value: str, positions: dict[str, tuple[int, int]]
) -> Iterator[PatternMatch]:
    """Yield runs of adjacent keys, scored by starting key, length, turn positions and directions, and shifted keys."""
    coords = [positions.get(key, (inf, inf)) for key in value]
    offsets = [
        (x - prev_x, y - prev_y) for (prev_x, prev_y), (x, y) in zip(coords, coords[1:])
    ]
    for start in range(len(offsets)):
        turns = 0
        for step in range(start, min(start + _LONGEST_WALK - 1, len(offsets))):
            if offsets[step] not in _ADJACENT_OFFSETS:
                break
            turns += step > start and offsets[step] != offsets[step - 1]
            if step > start:
                length = step + 2 - start
                guesses = (
                    len(positions)
                    // 2
                    * length
                    * comb(length - 2, turns)
                    * len(_ADJACENT_OFFSETS) ** (turns + 1)
                )
                shift_cost = _shift_bits(
                    [key in _SHIFTED_KEYS for key in value[start : step + 2]]
                )
                yield PatternMatch("walk", start, step + 2, log2(guesses) + shift_cost)
