from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm import near_duplicates
from hearthline.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from hearthline.llm.components import connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, replace_words, prose, split_words


def plain_bag(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(left, right):
    overlap = (
        sum(min(n, right[key]) for key, n in left.items())
        if len(left) < len(right)
        else (right & left).total()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [2]),
        ([5], [7]),
        ([1000], [900]),
        ([3, 20, 0], [30, 7, 1]),
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([6, 0], [0, 6]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    trials, weights = 200, np.array([one, other])
    elements = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (trials, 1, len(one)), np.uint64)
    )
    elements, weights = np.broadcast_arrays(elements, weights)
    bags = Bags(
        elements[weights > 0],
        weights[weights > 0],
        np.append(0, np.cumsum((weights > 0).sum(axis=2))),
    )
    signatures = compute_signatures(bags, 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    expected_std = np.sqrt(jaccard * (1 - jaccard) / 128)
    assert abs(estimates.mean() - jaccard) <= 4 * expected_std / np.sqrt(trials)
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_bags_match_reference_and_signatures_are_batch_independent():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "again " * 1_500,
            "ONE",
            replace_words(EDGE_CASE_TEXTS[-1], 1, 500),
        ]
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    reference_bags = list(map(plain_bag, texts))
    for a, b in combinations(range(len(texts)), 2):
        assert bags.similarity(a, b) == reference_similarity(
            reference_bags[a], reference_bags[b]
        )
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 128)[0]
        for text in texts
    ]
    assert np.array_equal(compute_signatures(bags, 128), unbatched_signatures)


def test_parities_give_tight_similarity_upper_bound(spark):
    texts = [
        *(replace_words(prose(1, n), n, n % 5) for n in range(160, 180)),
        prose(1, 700),
        "",
        "again " * 9,
        "again " * 11,
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    parities_df = spark.createDataFrame(
        pa.table(
            {
                "n": range(len(texts)),
                "size": bags.totals(),
                "parities": bags.parities(3),
            }
        )
    )
    pairs = (
        parities_df.alias("a")
        .join(parities_df.alias("b"))
        .select("a.n", "b.n", near_duplicates._similarity_upper_bound())
    )
    for left, right, bound in pairs.collect():
        similarity = bags.similarity(left, right)
        assert similarity <= bound and (similarity < 0.7 or bound < similarity + 0.07)


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(100, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (7000, 7000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        frame("doc_id bigint, other_id bigint", edges)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_clusters_match_all_pairs_comparison(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BUCKET_SLICE", 4)
    revisions = [prose(1, 200)]
    for step in range(8):
        revisions.append(replace_words(revisions[-1], step, 4))
    numbers = [str(n) for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *revisions[::2],
        *revisions[1::2],
        *(replace_words(prose(2, 150), n, n % 6) for n in range(60)),
        *(f"{prose(3, 100)} {prose(100 + n, 4 + n)}" for n in range(30)),
        *(
            " ".join(numbers[start:end])
            for start, end in [(0, 104), (0, 84), (21, 104)]
        ),
        *("again " * n for n in (1_700, 1_000)),
        *(prose(n, 80) for n in range(200, 230)),
    ]
    bags = list(map(plain_bag, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_similarity(bags[a], bags[b]) >= 0.8
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    actual = near_duplicates.cluster_near_duplicates(
        frame(SCHEMA, list(enumerate(texts)))
    ).collect()
    assert sorted(actual) == [(n, root, n != root) for n, root in expected.items()]


def test_deduplication_keeps_one_row_per_cluster(frame):
    text = prose(1, 100)
    rows = [
        (5, text),
        (3, replace_words(text, 1, 1)),
        (3, replace_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (1, "alone"),
    ]
    documents = frame(SCHEMA, rows).selectExpr("'mine' AS class_id", "*", "0 AS count")
    deduplicated = near_duplicates.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(deduplicated.collect()) == Counter(
        ("mine", *rows[n], 0) for n in (1, 3, 4, 6)
    )


def test_empty_input(frame):
    assert near_duplicates.drop_near_duplicates(frame(SCHEMA, [])).collect() == []
