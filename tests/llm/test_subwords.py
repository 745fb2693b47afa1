from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import subwords
from hearthline.llm.piece_lattice import PieceModel
from hearthline.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer(None, "piece_bpe_32k.model")
    )


def all_segmentations(tokenizer, text):
    if not text:
        return [()]
    splits = (
        (tokenizer.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    )
    return [
        (piece_id, *tail)
        for piece_id, rest in splits
        if piece_id
        for tail in all_segmentations(tokenizer, rest)
    ]


@pytest.mark.parametrize(
    "text, alpha", [("there", 0.0), ("unrelated", 0.3), ("été  là", 0.1), ("a.b", 1.0)]
)
def test_sampled_segmentations_match_expected_distribution(model, library, text, alpha):
    paths = all_segmentations(library, f" {text}".replace(" ", "▁"))
    n = 40_000
    weights = np.array(
        [np.exp(alpha * model.log_probabilities[list(path)].sum()) for path in paths]
    )
    sample_counts = Counter(
        map(tuple, model.sample(pa.array([text] * n), np.arange(n), alpha).to_pylist())
    )
    assert set(sample_counts) <= set(paths)
    for path, probability in zip(paths, weights / weights.sum()):
        assert (
            abs(sample_counts[path] - n * probability)
            <= 5 * np.sqrt(n * probability) + 3
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\n\rab<0x>漢😀"), min_size=1, max_size=4))
def test_encoding_round_trips_and_is_batch_independent(model, library, texts):
    ids = model.sample(pa.array(texts), np.arange(len(texts)), 0.2)
    assert (
        [text.decode() for text in model.decode(ids).to_pylist()]
        == texts
        == list(map(library.decode, ids.to_pylist()))
    )
    assert (
        model.sample(pa.array(texts[-1:]), np.array([len(texts) - 1]), 0.2)[0]
        == ids[-1]
    )


def test_decodes_ids_encoded_by_sentencepiece(model, library):
    text = "  Plain ids,\n\tfrom the library: 😀"
    assert (
        model.decode(pa.array([[1, *library.encode(text), 2]]))[0].as_py().decode()
        == text
    )


def test_rows_round_trip_and_sampling_is_deterministic_per_key(frame, model):
    text = prose(1, 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (51, text),
        (None, text),
    ]
    documents = frame(SCHEMA, rows).selectExpr(
        "*", "'old' AS piece_ids", "'mine' AS _work_sample"
    )
    encoded = subwords.encode(documents, model)
    decoded = subwords.decode(encoded.drop("text"), model).collect()
    assert [
        (row.doc_id, row.text, row.lossless, row["_work_sample"]) for row in decoded
    ] == [(doc_id, text or "", True, "mine") for doc_id, text in rows]
    ids = [row.piece_ids for row in decoded]
    assert ids[0] == ids[1] == [] and ids[-4] == ids[-3] != ids[-2] != ids[-1]

    def collect_piece_ids(df):
        return dict(df.select("doc_id", "piece_ids").collect())

    assert collect_piece_ids(encoded) == collect_piece_ids(
        subwords.encode(documents.repartition(3), model)
    )
    assert collect_piece_ids(encoded) != collect_piece_ids(
        subwords.encode(documents, model, seed=1)
    )


def test_decode_handles_nulls_and_invalid_utf8(spark, model):
    df = spark.createDataFrame(
        [(None,), ([None, 1],), ([int(model.byte_ids[0xFF])],)], "piece_ids array<int>"
    )
    assert [row.text for row in subwords.decode(df, model).collect()] == ["", "", "�"]


def test_empty_input(frame, model):
    assert (
        subwords.decode(subwords.encode(frame(SCHEMA, []), model), model).collect()
        == []
    )
