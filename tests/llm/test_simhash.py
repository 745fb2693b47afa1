import random
from itertools import combinations

import pytest
import xxhash

from hearthline.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    replace_words,
    get_executed_plan,
    prose,
    uses_python_udf,
    split_words,
)

MASK = 2**64 - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words, votes = [word.encode() for word in split_words((text or "").lower())], [
        0
    ] * 64
    for start in range(max(len(words) - 4, 1)):
        shingle, digest = words[start : start + 5], 42
        for word in shingle:
            digest = xxhash.xxh64_intdigest(word, digest)
        weight = sum(min(len(word), 16) for word in shingle)
        votes = [
            total + (weight if digest >> bit & 1 else -weight)
            for bit, total in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, total in enumerate(votes) if total > 0))


def test_fingerprints_match_reference(frame):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    fingerprints = simhash.compute_fingerprints(
        frame(SCHEMA, rows).selectExpr("*", "1 AS words", "2 AS fingerprint")
    )
    assert dict(fingerprints.collect()) == {
        doc_id: reference_fingerprint(text) for doc_id, text in rows
    }
    assert not uses_python_udf(fingerprints)


def test_hamming_distance_increases_with_edits(frame):
    text = prose(1, 2_000)
    rows = enumerate(
        [
            text,
            text.upper().replace("SS", "ß"),
            replace_words(text, 1, 3),
            replace_words(text, 2, 150),
            prose(2, 2_000),
        ]
    )
    fingerprints = dict(
        simhash.compute_fingerprints(frame(SCHEMA, list(rows))).collect()
    )
    case_only, few_edits, many_edits, unrelated = (
        ((fingerprints[0] ^ fingerprints[n]) & MASK).bit_count() for n in range(1, 5)
    )
    assert 0 == case_only <= few_edits < 6 < many_edits < 22 < unrelated


@pytest.mark.parametrize("radius", [0, 3])
def test_block_tables_match_brute_force_radius_search(frame, monkeypatch, radius):
    monkeypatch.setattr(simhash, "_TILE", 8)
    rng = random.Random(radius)
    centres = [0, *(rng.getrandbits(64) for _ in range(4))]
    values = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    ]
    fingerprints = frame(
        "doc_id bigint, fingerprint bigint",
        [*enumerate(map(signed, values)), (-1, None)],
    )

    neighbours = [
        [n for n, other in enumerate(values) if (value ^ other).bit_count() <= radius]
        for value in values
    ]
    actual = simhash.with_neighbour_stats(
        fingerprints.selectExpr("*", "'old' AS n_near"), radius
    ).collect()
    expected = {n: (len(ids) - 1, ids[0]) for n, ids in enumerate(neighbours)} | {
        -1: (None, None)
    }
    assert {row.doc_id: (row.n_near, row.first_near_id) for row in actual} == expected

    representative_ids = sorted(map(values.index, set(values)))
    pairs = [
        (a, b, (values[a] ^ values[b]).bit_count())
        for a, b in combinations(representative_ids, 2)
    ]
    assert sorted(simhash.find_near_pairs(fingerprints, radius).collect()) == [
        pair for pair in pairs if pair[2] <= radius
    ]


@pytest.mark.parametrize("n_fingerprints", [1, 10**6, 10**11])
def test_any_three_bit_flips_preserve_at_least_one_table_key(n_fingerprints):
    masks = simhash.table_masks(3, n_fingerprints)
    assert all(
        any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)
        for a, b, c in combinations(range(64), 3)
    )


def test_empty_input(frame):
    assert (
        simhash.with_neighbour_stats(
            simhash.compute_fingerprints(frame(SCHEMA, []))
        ).collect()
        == []
    )


def test_hot_fingerprint_triggers_skew_join(cluster):
    fingerprints = cluster.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "xxhash64(least(id, 50)) AS fingerprint"
    )
    result = simhash.with_neighbour_stats(fingerprints)
    assert {
        (row.n_near, row.first_near_id) for row in result.collect() if row.doc_id >= 50
    } == {(29_949, 50)}
    assert "skew=true" in get_executed_plan(result)
