"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with block tables (Manku, Jain and Das Sarma, 2007).

Only built-in Spark functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lower,
    posexplode,
    struct,
)

from hearthline.llm.execution import join_skewed_aggregate
from hearthline.llm.expressions import (
    array_literal,
    text_or_empty,
    sliding_windows,
    words_of,
)
from hearthline.sources.scratch import stage

FINGERPRINT_BITS = 64

# Long words are rarer and more informative, but the weight is capped so that no single word dominates.
_MAX_WORD_WEIGHT = 16
# Skewed buckets of a block table are compared in tiles of about this many fingerprints.
_TILE = 256


def compute_fingerprints(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return one row per ``doc_id`` with its 64-bit ``fingerprint``, which depends only on the text.

    Texts are lower-cased and split into shingles of ``shingle_words`` words; a shorter text is one shingle. Each
    occurrence is weighted by the length of its words, positively for the bits set in its hash and negatively for the
    rest. A fingerprint bit is set if its weighted sum is positive, so a tie clears it and a null or empty text gives 0.

    Rows with the same id, including null, are aggregated together, so duplicating a row changes nothing. Weights are
    aggregated map-side, and one row per document is shuffled.
    """
    word_cols = [f"`{position}`" for position in range(shingle_words)]
    weight = " + ".join(
        f"least(coalesce(octet_length({word}), 0), {_MAX_WORD_WEIGHT})"
        for word in word_cols
    )
    shingles = (
        documents.select("doc_id", words_of(lower(text_or_empty())).alias("words"))
        .select(
            "doc_id",
            inline_outer(sliding_windows(col("words"), shingle_words, at_least=1)),
        )
        .selectExpr(
            "doc_id",
            f"xxhash64({', '.join(word_cols)}) AS hash",
            f"bigint({weight}) AS weight",
        )
    )
    # The two shifts sign-extend one hash bit into a full mask, which avoids an unpredictable branch.
    bit_sums = (
        f"sum(weight & shiftright(shiftleft(hash, {FINGERPRINT_BITS - 1 - bit}), 63)) AS ayes_{bit}"
        for bit in range(FINGERPRINT_BITS)
    )
    bit_weights = shingles.groupBy("doc_id").agg(
        F.sum("weight").alias("votes"), *map(expr, bit_sums)
    )
    bit_exprs = ", ".join(
        f"if(ayes_{bit} > votes - ayes_{bit}, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return bit_weights.selectExpr(
        "doc_id",
        f"aggregate(array({bit_exprs}), 0L, (bits, bit) -> bits | bit) AS fingerprint",
    )


def distance(fingerprint: Column, other: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(fingerprint.bitwiseXOR(other))


def hamming_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(fingerprint, other) / FINGERPRINT_BITS


def find_near_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once: ``doc_id``, ``other_id``, ``distance``.

    A fingerprint is represented by its smallest id; use ``fingerprints`` to look up the documents that share it.
    """
    pairs = _find_neighbours(_deduplicate_fingerprints(fingerprints), radius).select(
        "one", explode("near").alias("other")
    )
    return pairs.filter("one.fingerprint < other.fingerprint").select(
        least("one.doc_id", "other.doc_id").alias("doc_id"),
        greatest("one.doc_id", "other.doc_id").alias("other_id"),
        distance(col("one.fingerprint"), col("other.fingerprint")).alias("distance"),
    )


def with_neighbour_stats(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the smallest id within the radius, including the row's own. No pairs are materialised.
    ``fingerprints`` is read twice, so it should be a stored table. Rows with a null fingerprint get nulls.
    """
    distinct_df = _deduplicate_fingerprints(fingerprints)
    neighbour_stats = _find_neighbours(distinct_df, radius).selectExpr(
        "one.fingerprint",
        "array_min(near.doc_id) AS doc_id",
        "aggregate(near.n_rows, 0L, (total, n) -> total + n) AS n_rows",
    )
    totals = (
        distinct_df.unionByName(neighbour_stats)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_rows") - 1).alias("n_near"),
            F.min("doc_id").alias("first_near_id"),
        )
    )
    return join_skewed_aggregate(
        fingerprints.drop("n_near", "first_near_id"), totals, "fingerprint", "left"
    )


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return a signed 64-bit mask for each table, selecting the bits that its permutation moves to the front.

    Fingerprints within ``radius`` differ in at most that many blocks, so with a table for every combination of the
    remaining blocks they collide in at least one. More blocks mean more tables but longer keys; just enough are used
    to make collisions between unrelated fingerprints rare. The block count does not affect the search results.
    """
    if not 0 <= radius <= FINGERPRINT_BITS // 4:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS // 4}")
    n_blocks = radius + 1
    while (
        n_blocks < FINGERPRINT_BITS
        and FINGERPRINT_BITS * (n_blocks - radius) // n_blocks
        < n_fingerprints.bit_length()
    ):
        n_blocks += 1
    block_masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // n_blocks)
        - (1 << FINGERPRINT_BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint. Duplicates are merged before the shuffle, so they cannot skew a bucket."""
    groups = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return stage(
        groups.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
    )


def _find_neighbours(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return fingerprints (``one``) with partial neighbour lists (``near``). Each neighbour is in exactly one list."""
    masks = array_literal(table_masks(radius, distinct_df.count()), "bigint")
    entries = distinct_df.select(
        struct("*").alias("entry"), posexplode(masks).alias("table", "mask")
    ).selectExpr("entry", "table", "entry.fingerprint & mask AS key")
    candidate_buckets = entries.groupBy("table", "key").count().filter("count > 1")
    tiles = stage(
        join_skewed_aggregate(entries, candidate_buckets, ["table", "key"])
        .selectExpr(
            "entry", "struct(table, key) AS bucket", f"ceil(count / {_TILE}) AS tiles"
        )
        .groupBy(
            "bucket", "tiles", expr("pmod(xxhash64(entry.fingerprint), tiles) AS tile")
        )
        .agg(collect_list("entry").alias("entries"))
    ).select(
        "bucket.*",
        "tile",
        "entries",
        explode(expr("sequence(0L, tiles - 1)")).alias("partner"),
    )
    other_tiles = tiles.selectExpr(
        "table", "key", "partner AS tile", "tile AS partner", "entries AS others"
    )

    def is_new_neighbour(other: Column) -> Column:
        differing_bits = col("one.fingerprint").bitwiseXOR(other["fingerprint"])
        matched_earlier_table = exists(
            F.slice(masks, 1, col("table")),
            lambda mask: differing_bits.bitwiseAND(mask) == 0,
        )
        return bit_count(differing_bits).between(1, radius) & ~matched_earlier_table

    return (
        tiles.join(other_tiles, ["table", "key", "tile", "partner"])
        .select("table", "others", explode("entries").alias("one"))
        .select("one", F.filter("others", is_new_neighbour).alias("near"))
    )
