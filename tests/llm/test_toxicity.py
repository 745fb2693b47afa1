import random

import numpy as np
import pytest

from hearthline.llm.positive_unlabelled import risk_gradients, sigmoid
from hearthline.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose, split_words

# Synthetic insults used only for testing.
INSULTS = ["blorg", "Snazzle!", "grumpwit", "frobnik", "frobnaks", "FROBNUT,"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = split_words(prose(seed, n_words))
    for _ in range(max(2, n_words // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_corpus(doc_ids):
    return [(n, (prose if n % 10 else insulting)(n, 20 + n % 37 * 10)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(frame):
    positive_ids = frame(
        "doc_id bigint", [(n,) for n in [*range(0, 1_500, 30), 0, None, -5]]
    )
    return fit_toxicity(
        frame(SCHEMA, [*make_corpus(range(1_500)), (None, "x"), (-1, None)]),
        positive_ids,
        0.1,
        max_unlabelled=1_000,
    )


def test_classifies_unseen_documents_without_negative_labels(frame, model):
    scored = model.score(frame(SCHEMA, make_corpus(range(2_000, 2_600)))).collect()
    assert [row.doc_id for row in scored if row.toxicity >= 0.5] == list(
        range(2_000, 2_600, 10)
    )


def test_detects_stem_variants_and_insults_at_end_of_text(frame, model):
    texts = [
        f"{prose(1, 60)} frobnesque/«Frobnish»",
        prose(2, 5_000) + " blorg snazzle" * 80,
    ]
    assert all(
        row.toxicity > 0.5
        for row in model.score(frame(SCHEMA, list(enumerate(texts)))).collect()
    )


def test_learns_rare_insult_from_two_positive_examples(frame):
    # "zwurk" is a synthetic insult used only for testing.
    rare_rows = [
        (n, f"{prose(n, 80)} zwurk {prose(-n, 40)} zwurk") for n in range(5_000, 5_003)
    ]
    positive_ids = frame(
        "doc_id bigint", [(n,) for n in [*range(0, 1_000, 30), 5_000, 5_001]]
    )
    model = fit_toxicity(
        frame(SCHEMA, [*make_corpus(range(1_000)), *rare_rows]), positive_ids, 0.1
    )
    unseen = frame(
        SCHEMA,
        [*make_corpus(range(2_000, 2_300)), (9_000, f"Zwurk! {prose(7, 90)} zwurk")],
    )
    toxic_ids = [
        row.doc_id for row in model.score(unseen).collect() if row.toxicity >= 0.5
    ]
    assert 9_000 in toxic_ids and all(n % 10 == 0 for n in toxic_ids)


def test_drop_toxic_preserves_edge_case_rows(frame, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    documents = frame(SCHEMA, [*clean_rows, (None, insulting(1, 80))]).selectExpr(
        "*", "'mine' AS toxicity", "1 AS row"
    )
    assert model.drop_toxic(documents).collect() == [
        (*row, "mine", 1) for row in clean_rows
    ]


@pytest.mark.parametrize(
    "unlabelled, is_overfitted", [([0.5, -1.0, 2.0], False), ([-6.0, -5.0, -4.0], True)]
)
def test_non_negative_risk_gradients_match_finite_differences(
    unlabelled, is_overfitted
):
    def objective(margins):
        negative_risk = sigmoid(margins[2:]).mean() - 0.3 * sigmoid(margins[:2]).mean()
        assert (negative_risk < 0) == is_overfitted
        return (
            -negative_risk
            if is_overfitted
            else 0.3 * sigmoid(-margins[:2]).mean() + negative_risk
        )

    margins = np.array([1.0, 3.0, *unlabelled])
    expected = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert np.concatenate(
        risk_gradients(margins[:2], margins[2:], 0.3)
    ) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "rows, confirmed", [([], []), ([(1, "a")], []), ([(1, None), (2, "b")], [(1,)])]
)
def test_drops_no_rows_without_usable_positive_examples(frame, rows, confirmed):
    documents = frame(SCHEMA, rows)
    assert (
        fit_toxicity(documents, frame("doc_id bigint", confirmed), 0.1)
        .drop_toxic(documents)
        .collect()
        == rows
    )
