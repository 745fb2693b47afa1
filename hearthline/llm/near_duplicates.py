"""Near-duplicate clustering using LSH banding of BagMinHash signatures and full-text verification of candidates.

Two texts share an edge if the weighted Jaccard similarity of their bags of word shingles meets the threshold, and
clusters are the connected components. Every edge is verified exactly. The false negative rate is at most about
1 in 10,000 for pairs at the threshold, and much lower for more similar pairs.

Three steps avoid all-pairs comparison within large groups of duplicates:

1. Identical bags are deduplicated before any join.
2. Each bag is verified against one *leader*, the bag with the most collisions among those it shares a bucket with.
   This resolves a group of near-duplicates with one comparison per member.
3. Only members not assigned to a bucket's most common leader are then paired with the others, and skewed buckets
   are split across tasks. Before any text is fetched, a signature sketch prunes most of these pairs, and an exact
   bound from parity bitmaps prunes nearly all remaining false positives, so no candidate is skipped. These checks
   materialise no rows, but their count is the bucket size times its number of near misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from hearthline.llm.arrays import matrix_to_list_array, mix64
from hearthline.llm.bagminhash import build_shingle_bags, compute_signatures
from hearthline.llm.components import connected_components
from hearthline.llm.execution import (
    SLICE_BYTES,
    join_skewed_aggregate,
    lengths,
    stage_bulk,
    slice_by_size,
    rebatch_by_text_size,
)
from hearthline.llm.expressions import bind_once, text_or_empty
from hearthline.operators.linking import anti_join, semi_join
from hearthline.sources.scratch import unstage

SIGNATURE_SIZE = 128

# Applies separately to banding and to the sketch filter, for pairs exactly at the threshold.
_MAX_FALSE_NEGATIVE_RATE = 5e-5
# Number of bits a sketch keeps from each signature position.
_SKETCH_BITS = 4
_SKETCH_WORDS = SIGNATURE_SIZE // 64
# With at least this many bits per shingle, a bitmap underestimates the difference between near-duplicates by under 10%.
_PARITY_BITS = 3
# Skewed buckets are salted into slices of about this many members.
_BUCKET_SLICE = 512


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``is_duplicate`` (the ids differ).

    Case and whitespace are ignored. Texts shorter than ``shingle_words`` words only match texts with the same words, so
    null and empty texts form one cluster. Rows with the same id are treated as one document, merging their clusters.
    Rows with a null id are not compared: they get a null ``class_id`` and are not marked as duplicates.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    signatures = stage_bulk(
        _compute_text_signatures(texts, shingle_words, choose_band_width(threshold))
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL")
    bags = stage_bulk(
        valid_signatures.groupBy(valid_signatures.drop("doc_id").columns).agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    doc_buckets = bags.select("doc_id", explode("buckets").alias("bucket"))
    members = stage_bulk(
        join_skewed_aggregate(
            doc_buckets,
            doc_buckets.groupBy("bucket").count().filter("count > 1"),
            "bucket",
        )
    )
    candidate_texts = stage_bulk(
        semi_join(texts, stage_bulk(members.select("doc_id").distinct())).distinct()
    )
    leader_edges = stage_bulk(
        _verify_pairs(
            _assign_leaders(members), candidate_texts, threshold, shingle_words
        )
    )
    candidate_pairs = _find_remaining_candidates(members, leader_edges, bags, threshold)
    remaining_edges = stage_bulk(
        _verify_pairs(candidate_pairs, candidate_texts, threshold, shingle_words)
    )
    unstage(candidate_texts)

    exact_matches = valid_signatures.select("doc_id", "digest").join(
        bags.selectExpr("digest", "doc_id AS other_id"), "digest"
    )
    edges = stage_bulk(
        exact_matches.drop("digest")
        .filter("doc_id != other_id")
        .unionByName(leader_edges)
        .unionByName(remaining_edges)
    )
    return (
        signatures.select("doc_id")
        .join(connected_components(edges), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS class_id",
            "root IS NOT NULL AS is_duplicate",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate with ``cluster_near_duplicates``, keeping one row per cluster (smallest id) and all null-id rows."""
    clusters = cluster_near_duplicates(documents, threshold, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    duplicates = stage_bulk(
        clusters.groupBy("doc_id", "is_duplicate")
        .count()
        .filter("is_duplicate OR count > 1")
    )
    deduplicated = anti_join(documents, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("NOT is_duplicate").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            semi_join(documents, repeated_ids).dropDuplicates(["doc_id"])
        )
    return deduplicated.to(documents.schema)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width within the false negative limit, which minimises false positives."""
    widths = range(1, SIGNATURE_SIZE + 1)
    return max(
        (
            n
            for n in widths
            if (1 - threshold**n) ** (SIGNATURE_SIZE // n) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def _compute_text_signatures(
    texts: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    n_bands = SIGNATURE_SIZE // band_width

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, row_bytes=16 * SIGNATURE_SIZE):
            bags = build_shingle_bags(batch["text"], shingle_words)
            hashes = compute_signatures(bags, SIGNATURE_SIZE)
            bands = mix64(
                hashes[:, : n_bands * band_width]
                .reshape(-1, n_bands, band_width)
                .sum(axis=2)
            )
            bit_planes = [
                np.packbits(hashes & np.uint64(1 << bit) > 0, axis=1)
                for bit in range(_SKETCH_BITS)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": pa.StructArray.from_arrays(
                        [bags.digests(0), bags.digests(1)], ["high", "low"]
                    ),
                    "size": bags.totals(),
                    "buckets": matrix_to_list_array(bands.view(np.int64)),
                    "sketch": matrix_to_list_array(
                        np.hstack(bit_planes).view(np.int64)
                    ),
                    "parities": bags.parities(_PARITY_BITS),
                }
            )

    array_fields = "buckets array<bigint>, sketch array<bigint>, parities array<bigint>"
    return texts.mapInArrow(
        hash_batches,
        f"doc_id bigint, digest struct<high bigint, low bigint>, size bigint, {array_fields}",
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Pair each bag with its leader (``other_id``), the bag with the most collisions in any of its buckets.

    An original collides with its edited copies more often than they collide with each other.
    """
    collision_counts = members.groupBy("doc_id").agg(
        F.sum("count").alias("meetings"), collect_list("bucket").alias("buckets")
    )
    scored_members = collision_counts.select(
        "doc_id", "meetings", explode("buckets").alias("bucket")
    )
    bucket_leaders = scored_members.groupBy("bucket").agg(
        F.max(struct("meetings", "doc_id")).alias("best")
    )
    leader_pairs = (
        join_skewed_aggregate(members, bucket_leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("other_id"))
    )
    return leader_pairs.filter("doc_id != other_id")


def _find_remaining_candidates(
    members: DataFrame, leader_edges: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs of bags that share a bucket but no verified leader and may meet the threshold."""
    assignments = members.join(leader_edges, "doc_id", "left").selectExpr(
        "bucket", "count", "doc_id", "coalesce(other_id, doc_id) AS team"
    )
    unresolved_buckets = (
        assignments.groupBy("bucket", "team")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "team"))["team"].alias("main_team"),
            count("*").alias("teams"),
        )
        .filter("teams > 1")
    )
    enriched_members = join_skewed_aggregate(
        assignments.join(bags.drop("digest"), "doc_id"), unresolved_buckets, "bucket"
    )
    unresolved_members = stage_bulk(
        enriched_members.withColumn("slices", ceil(col("count") / _BUCKET_SLICE))
    )
    minority_members = unresolved_members.filter("team != main_team").withColumn(
        "slice", expr("explode(sequence(0L, slices - 1))")
    )
    salted_members = unresolved_members.withColumn(
        "slice", expr("pmod(xxhash64(doc_id), slices)")
    )
    bands = range(SIGNATURE_SIZE // choose_band_width(threshold))
    shared_buckets_sql = ", ".join(
        f"IF(a.buckets[{band}] = b.buckets[{band}], a.buckets[{band}], NULL)"
        for band in bands
    )
    is_first_shared_bucket = expr(f"coalesce({shared_buckets_sql}, NULL) = bucket")
    return (
        minority_members.alias("a")
        .join(salted_members.alias("b"), ["bucket", "slice"])
        .filter("a.team < b.team OR b.team = b.main_team")
        .filter(
            when(
                _sketches_agree(threshold) & is_first_shared_bucket,
                _similarity_upper_bound() >= threshold,
            )
        )
        .selectExpr("a.doc_id", "b.doc_id AS other_id")
    )


def _similarity_upper_bound() -> Column:
    """Return an upper bound on the similarity of bags ``a`` and ``b`` from their sizes and parity bitmaps."""
    parities = concat("a.parities", "b.parities")
    n = least(size("a.parities"), size("b.parities"))

    def count_differing_bits(words: Column) -> Column:
        def xor_fold(offset: Column) -> Column:
            # A sequence with an explicit step can throw, which would stop Spark from pushing this bound into the join.
            blocks = sequence(lit(1), (size(words) / n).cast("int") - 1)
            return aggregate(
                blocks,
                words[offset],
                lambda acc, block: acc.bitwiseXOR(words[block * n + offset]),
            )

        return aggregate(
            sequence(lit(0), n - 1), lit(0), lambda acc, i: acc + bit_count(xor_fold(i))
        )

    total_size = col("a.size") + col("b.size")
    min_difference = greatest(
        bind_once(parities, count_differing_bits), F.abs(col("a.size") - col("b.size"))
    )
    return (total_size - min_difference) / (total_size + min_difference)


def _sketches_agree(threshold: float) -> Column:
    """Check that mismatches between ``a.sketch`` and ``b.sketch`` are within the binomial bound at the threshold."""
    n = SIGNATURE_SIZE
    mismatch_prob = (1 - threshold) * (1 - 0.5**_SKETCH_BITS)
    pmf = [
        comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
        for k in range(n + 1)
    ]
    max_mismatches = next(
        k for k in range(n + 1) if sum(pmf[k + 1 :]) <= _MAX_FALSE_NEGATIVE_RATE
    )
    index_groups = (
        range(word, _SKETCH_BITS * _SKETCH_WORDS, _SKETCH_WORDS)
        for word in range(_SKETCH_WORDS)
    )
    mismatch_masks = (
        " | ".join(f"(a.sketch[{i}] ^ b.sketch[{i}])" for i in indices)
        for indices in index_groups
    )
    return (
        expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks))
        <= max_mismatches
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                lengths(batch["text"]) + lengths(batch["other_text"]), 2 * SLICE_BYTES
            ):
                encoded_texts = pa.concat_arrays(
                    [batch["text"][rows], batch["other_text"][rows]]
                ).dictionary_encode()
                bags = build_shingle_bags(encoded_texts.dictionary, shingle_words)
                similarities = np.fromiter(
                    map(
                        bags.similarity,
                        *encoded_texts.indices.to_numpy().reshape(2, -1),
                    ),
                    float,
                )
                yield batch[rows].select(["doc_id", "other_id"]).filter(
                    similarities >= threshold
                )

    pairs_with_texts = pairs.join(texts, "doc_id").join(
        texts.selectExpr("doc_id AS other_id", "text AS other_text"), "other_id"
    )
    return pairs_with_texts.mapInArrow(
        filter_by_similarity, "doc_id bigint, other_id bigint"
    )
