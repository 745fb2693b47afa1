import random
from collections import Counter

import pytest

from hearthline.llm import mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.04, [20, 10, 10, 0, 0]),
        (0.3, [20, 140, 140, 0, 0]),
        (1, [20, 180, 800, 0, 0]),
        (9, [20, 180, 1600, 0, 0]),
    ],
)
def test_water_fill_matches_hand_computed_targets(frame, budget, expected):
    rows = [
        ("a", 10, 2.0),
        ("b", 90, 1.0),
        ("c", 800, 1.0),
        ("d", 0, 5.0),
        ("e", 100, 0.0),
    ]
    targets = mixing.water_fill(
        frame("source string, source_size bigint, weight double", rows),
        budget,
        max_epochs=2,
    )
    assert [row.target for row in targets.collect()] == pytest.approx(expected)


def test_weights_cycle_by_code_point_with_null_last(frame):
    documents = frame("source string", [("é",), (None,), ("a",), ("Z",), ("a",), ("",)])
    assert dict(mixing.assign_cyclic_weights(documents, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_each_source_is_within_half_a_document_of_target(frame, monkeypatch):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot"] * 5 + ["rare", "unweighted", None]),
            "w " * rng.randint(0, 40),
        )
        for n in range(3_000)
    ]
    documents = frame(SCHEMA, rows)
    weights = frame(
        WEIGHTS_SCHEMA, [("hot", 2.0), ("rare", 9.0), (None, 1.0), ("absent", 4.0)]
    )
    planned = (
        mixing.plan_mixture(documents, weights, budget=1.1, max_epochs=2.5)
        .repetitions()
        .collect()
    )
    assert sorted((row.doc_id, row.size) for row in planned) == [
        (n, len(split_words(text))) for n, _, text in rows
    ]
    for source in ("hot", "rare", "unweighted", None):
        source_rows = [row for row in planned if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert sum({row.target for row in planned}) == pytest.approx(
        1.1 * sum(row.size for row in planned)
    )

    monkeypatch.setattr(mixing, "_BITS_PER_PASS", 4)
    same_seed, reseeded = (
        mixing.plan_mixture(documents.repartition(3), weights, 1.1, 2.5, seed)
        for seed in (0, 1)
    )
    assert (
        Counter(same_seed.repetitions().collect())
        == Counter(planned)
        != Counter(reseeded.repetitions().collect())
    )


def test_mixture_repeats_edge_case_rows_unchanged(frame):
    rows = [
        *((n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None, "no id"),
        (50, "b", "x y"),
        (50, "b", "x y"),
    ]
    documents = frame(SCHEMA, rows).selectExpr(
        "*", "'mine' AS copies", "1 AS row", "2 AS cutoff"
    )
    mixture = mixing.plan_mixture(
        documents,
        frame(WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0), (None, 1.0)]),
        budget=5,
        max_epochs=2,
    )
    assert Counter(mixture.apply(documents).collect()) == Counter(
        documents.collect() * 2
    )


def test_empty_input(frame):
    documents = frame(SCHEMA, [])
    mixture = mixing.plan_mixture(
        documents, mixing.assign_cyclic_weights(documents, [1])
    )
    assert mixture.repetitions().collect() == mixture.apply(documents).collect() == []
