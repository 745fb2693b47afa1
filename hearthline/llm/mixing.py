"""Mix sources to target weights using capped water-filling, without shuffling document text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.expressions import text_or_empty, words_of
from hearthline.operators.linking import join_group_statistics, null_safe_join
from hearthline.sources.scratch import stage

_DRAW_BITS, _BITS_PER_PASS = 60, 12


@dataclass(frozen=True)
class Mixture:
    """A sampling plan from ``plan_mixture`` that determines how many times each document is included.

    ``quotas`` has one row per source: ``source_size`` and ``target`` in words, the number of full ``epochs``, and a
    ``cutoff``. Documents whose sampling hash is below the cutoff get one extra copy.
    """

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def repetitions(self) -> DataFrame:
        """Return each planned row's ``size``, ``source_size``, ``target``, ``copies`` and words sampled (``taken``)."""
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        ]
        return self._with_copies(self.sizes).selectExpr(*columns)

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated the planned number of times. Sources not in the plan are dropped."""
        with_copies = self._with_copies(
            documents.select("source", "doc_id", struct("*").alias("row"))
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(True), col("copies")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("epochs") + (_sampling_hash(self.seed) < col("cutoff")).cast("int")
        return join_group_statistics(df, self.quotas, ["source"], "inner").withColumn(
            "copies", copies.cast("int")
        )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` times the corpus word count across ``source`` values using ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its word count. Every document is included once per full epoch. For
    the fractional epoch, documents are sampled in a random order, seeded by ``seed`` and their ids, until the total is
    closest to the target, so a source is off by at most half a document. The result is independent of partitioning.

    A null source is treated as a regular source. Sources with no positive weight or no words are excluded. Null or
    empty text has size 0. Rows with the same id, including null, are all counted and are sampled together.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget can't be negative, and max_epochs must be positive"
        )
    sizes = stage(
        documents.select(
            "doc_id",
            "source",
            size(words_of(text_or_empty())).cast("long").alias("size"),
        )
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stage(
        null_safe_join(source_sizes, source_weights, ["source"]).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    targets = water_fill(sources, budget, max_epochs).withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "source", "target - epochs * source_size AS missing"
    ).filter("missing > 0")
    quotas = null_safe_join(
        targets, _find_sampling_cutoffs(sizes, remainders, seed), ["source"]
    ).fillna({"cutoff": 0})
    return Mixture(sizes, stage(quotas), seed)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count for each source, based on its ``source_size`` and ``weight``.

    Sources whose share exceeds their cap are clamped to it, and the remaining budget is redistributed by weight
    until no source exceeds its cap. If all sources are clamped, part of the budget is left unallocated.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_clamped = weight * level > cap
        total_words, clamped_words, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_clamped, cap).otherwise(0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        next_level = (
            (budget * total_words - clamped_words) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code-point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(value) for value in cycle])[source_idx % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), col("doc_id").cast("long")), 64 - _DRAW_BITS
    )


def _find_sampling_cutoffs(
    sizes: DataFrame, remainders: DataFrame, seed: int
) -> DataFrame:
    """Find the hash cutoff for each source that brings its sampled word count closest to ``missing``.

    Successively finer histograms of the hashes locate the boundary document, which avoids sorting each source.
    """
    doc_hashes = sizes.select("source", "size", _sampling_hash(seed).alias("draw"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("low")
    ) - col("words")
    hash_ranges = remainders.withColumns({"low": lit(0), "high": lit(1 << _DRAW_BITS)})
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_PASS)):
        hash_ranges = stage(
            join_group_statistics(
                doc_hashes,
                hash_ranges.select("source", "missing", "low", "high"),
                ["source"],
                "inner",
            )
            .filter("draw BETWEEN low AND high")
            .groupBy("source", "missing", shiftright("draw", shift).alias("cell"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("missing", col("missing") - preceding_words)
            .filter("missing > 0 AND missing <= words")
        )
        if hash_ranges.filter("low < high").isEmpty():
            break
    return hash_ranges.selectExpr(
        "source", "if(2 * missing >= words, low + 1, low) AS cutoff"
    )
