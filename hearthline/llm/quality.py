"""Quality rules applied as a short-circuit cascade, ordered by rejections per unit of cost.

A *measure* is a function of Columns, and a *rule* is a predicate that is true for texts to reject. Dependencies are
resolved by parameter name: each must name a measure or ``text``. Only built-in Spark functions are used.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    flatten,
    get,
    inline,
    isnull,
    java_method,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthline.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    unused_prefix,
    sliding_windows,
    words_of,
)

Formula = Callable[..., Column]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting by hash makes duplicate trigrams adjacent."""
    hashed_trigrams = transform(
        sliding_windows(words, 3),
        lambda trigram, pos: struct(
            xxhash64(trigram).alias("hash"), pos.alias("place")
        ),
    )

    def find_duplicate_positions(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["hash"].isin(
                get(trigrams, index - 1)["hash"], get(trigrams, index + 1)["hash"]
            )

        return F.filter(trigrams, is_duplicate)["place"]

    positions = transform(
        bind_once(sort_array(hashed_trigrams), find_duplicate_positions),
        lambda i: array(i, i + 1, i + 2),
    )
    return size(array_distinct(flatten(positions))).cast("long")


MEASURES: Mapping[str, Formula] = {
    "words": words_of,
    "lines": lambda text: F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_words": lambda words: size(words).cast("long"),
    "word_chars": lambda words: length(array_join(words, "")).cast("long"),
    "n_symbols": lambda text: _count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text: _count_matches(text, r"\p{Lu}"),
    "n_non_letters": lambda text: _count_matches(text, r"[^\p{L}\p{M}\s]"),
    "n_lines": lambda lines: size(lines).cast("long"),
    "n_dup_lines": lambda lines, n_lines: n_lines - size(array_distinct(lines)),
    "n_repeat_words": _count_repeated_words,
}

RULES: Mapping[str, Formula] = {
    "too_short": lambda n_words: n_words < 50,
    "repeated_phrases": lambda n_repeat_words, n_words: 2 * n_repeat_words > n_words,
    "repeated_lines": lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines,
    "symbols": lambda n_symbols, n_words: 4 * n_symbols > n_words,
    "word_length": lambda word_chars, n_words: ~word_chars.between(
        2 * n_words, 15 * n_words
    ),
    "shouting": lambda n_capitals, word_chars: 2 * n_capitals > word_chars,
    "few_letters": lambda n_non_letters, word_chars: 2 * n_non_letters > word_chars,
}


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: text counts per set of failed rules, and nanoseconds spent per formula."""

    outcomes: Mapping[frozenset[str], int]
    nanoseconds: Mapping[str, int]


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, and the measures they depend on."""

    rules: Mapping[str, Formula] = field(default_factory=lambda: RULES)
    measures: Mapping[str, Formula] = field(default_factory=lambda: MEASURES)

    def __post_init__(self) -> None:
        if conflicts := sorted({*self.rules} & {*self.measures, "text"}):
            raise ValueError(
                f"Rules and measures need different names: {', '.join(conflicts)}"
            )

    def profile(self, documents: DataFrame, sample_rows: int = 2_000) -> RuleProfile:
        """Evaluate every rule on about ``sample_rows`` texts, timing each formula on the executors."""
        fraction = min(1.0, sample_rows / max(documents.count(), 1))
        nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        sample_df = documents.select(text_or_empty().alias("text")).sample(
            fraction=fraction, seed=0
        )
        steps = self._steps(self.rules)
        for name in steps:
            sample_df = sample_df.select(
                "*",
                nano_time.alias(f"_{name}_0"),
                self._column(name).alias(name),
                nano_time.alias(f"_{name}_1"),
            )
        failed_rules = array_compact(
            array(*(when(col(name), name) for name in self.rules))
        )
        durations = (
            F.sum(col(f"_{name}_1") - col(f"_{name}_0")).alias(name) for name in steps
        )
        rows = (
            sample_df.groupBy(failed_rules.alias("_broken"))
            .agg(count("*").alias("_texts"), *durations)
            .collect()
        )
        return RuleProfile(
            {frozenset(row["_broken"]): row["_texts"] for row in rows},
            {name: sum(row[name] for row in rows) for name in steps},
        )

    def ordered(self, profile: RuleProfile, free: Sequence[str] = ()) -> RuleCascade:
        """Return a cascade with the rules greedily ordered by additional rejections per nanosecond.

        A rule's rejections exclude texts rejected by earlier rules. Its cost excludes measures that are already
        computed or listed in ``free``. Ties keep the current order.
        """
        order: list[str] = []

        def rejections_per_cost(rule: str) -> float:
            n_rejected = sum(
                n
                for failed, n in profile.outcomes.items()
                if rule in failed and failed.isdisjoint(order)
            )
            new_steps = {*self._steps([rule])} - {*self._steps([*free, *order])}
            return n_rejected / max(
                sum(profile.nanoseconds[name] for name in new_steps), 1
            )

        while len(order) < len(self.rules):
            order.append(
                max(
                    (rule for rule in self.rules if rule not in order),
                    key=rejections_per_cost,
                )
            )
        return RuleCascade({rule: self.rules[rule] for rule in order}, self.measures)

    def apply(self, documents: DataFrame, report: Sequence[str] = ()) -> DataFrame:
        """Add the measures in ``report``, ``rejected_by`` (the first rule that a text fails) and ``kept``.

        Once a text is rejected, no further rule or unreported measure is computed for it. A rule that evaluates to
        null does not reject the text.
        """
        prefix = unused_prefix(documents)
        reason_col = f"{prefix}_verdict"
        df = documents.withColumns(
            {f"{prefix}text": text_or_empty(), reason_col: lit(None).cast("string")}
        )
        report_steps = self._steps(report)
        steps = self._steps([*report, *self.rules])
        for name in steps:
            value = self._column(name, prefix)
            if name in self.rules:
                df = df.withColumn(reason_col, coalesce(reason_col, when(value, name)))
            else:
                df = df.withColumn(
                    prefix + name,
                    value if name in report_steps else when(isnull(reason_col), value),
                )
        # Emit the results through a generator so predicate pushdown can't inline and recompute them in a later filter.
        results = [
            *(col(prefix + name).alias(name) for name in report),
            col(reason_col).alias("rejected_by"),
        ]
        return (
            df.drop(*report, "rejected_by", "kept")
            .select(
                "*", inline(array(struct(*results, isnull(reason_col).alias("kept"))))
            )
            .drop(reason_col, *(prefix + name for name in ["text", *steps]))
        )

    def _formula(self, name: str) -> Formula:
        return self.rules[name] if name in self.rules else self.measures[name]

    def _needs(self, name: str) -> list[str]:
        return list(inspect.signature(self._formula(name)).parameters)

    def _column(self, name: str, prefix: str = "") -> Column:
        return self._formula(name)(
            *(col(prefix + dependency) for dependency in self._needs(name))
        )

    def _steps(self, names: Iterable[str]) -> list[str]:
        """Return ``names`` and their transitive dependencies, deduplicated and in topological order."""
        chains = (
            [*self._steps(self._needs(name)), name] for name in names if name != "text"
        )
        return list(dict.fromkeys(step for chain in chains for step in chain))


def apply_quality_rules(
    documents: DataFrame,
    cascade: RuleCascade = RuleCascade(),
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Order the rules by profiling a sample, then apply them to every row in one scan, without a shuffle.

    Sampling and timing affect only the rule order. They can change which of several failed rules ``rejected_by``
    reports, but never ``kept``. Rows are evaluated independently, regardless of ids or duplicates. Under the default
    rules, a null or empty text has measures of 0 and is rejected as too short.
    """
    return cascade.ordered(cascade.profile(documents, sample_rows), free=report).apply(
        documents, report
    )
