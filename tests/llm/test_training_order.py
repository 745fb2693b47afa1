import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import training_order
from hearthline.llm.byte_bpe import ByteBpe
from hearthline.llm.feistel import FeistelPermutation
from hearthline.llm.training_order import write_training_shards, read_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, prose(n, 40)) for n in range(200)),
    (None, "no id"),
    (4, "one"),
]
OPTIONS = {"key": "k", "sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe()


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr(training_order, "_GROUP_DOCUMENTS", 20)
    monkeypatch.setattr(training_order, "_ENCODE_BYTES", 1_000)


def read_shard_bytes(folder):
    return {path.name: path.read_bytes() for path in folder.glob("shard-*.bin")}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.slots(indices)), indices)
    assert np.array_equal(permutation.indices(permutation.slots(indices)), indices)


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).slots(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r\x1c \u0085 　 a'slé1.…😀", max_size=12), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    tokens, end_offsets = tokenizer.encode(pa.array(texts))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, end_offsets[:-1])
    ] == expected


def test_documents_round_trip_through_shards(frame, tmp_path, tokenizer):
    documents_df = frame(SCHEMA, ROWS).selectExpr("*", "1 AS slot", "2 AS tokens")
    index = (
        write_training_shards(documents_df, str(tmp_path), **OPTIONS)
        .orderBy("slot")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path)))
    shard_bytes = read_shard_bytes(tmp_path)
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row, sequence in zip(index, sequences):
        assert (
            shard_bytes[f"shard-{row.shard:08d}.bin"][row.byte_offset :][:128]
            == sequence.tobytes()
        )
        assert zlib.crc32(sequence) == row.crc32

    decoded_docs, token_buffer = [], []
    for slot in FeistelPermutation(len(index), "k").slots(np.arange(len(index))):
        doc_ids = iter(index[slot].doc_ids)
        for token in sequences[slot][: index[slot].n_tokens].tolist():
            if token == tokenizer.end_id:
                decoded_docs.append(
                    (next(doc_ids), tokenizer.encoding.decode(token_buffer))
                )
                token_buffer = []
            else:
                token_buffer.append(token)
    assert Counter(decoded_docs) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )
    for start in (1, 100, 257, len(index), len(index) + 500):
        assert np.array_equal(
            list(read_sequences(str(tmp_path), start)), sequences[start:]
        )


def test_interrupted_run_resumes_with_identical_output_regardless_of_partitioning(
    frame, tmp_path, monkeypatch
):
    baseline_df = write_training_shards(
        frame(SCHEMA, ROWS), str(tmp_path / "whole"), passes=1, **OPTIONS
    )
    documents_df = frame(SCHEMA, ROWS[::-1]).repartition(3)
    write_range = training_order._write_range
    calls = []

    def interrupt_second_write(sequences, layout, shards, uri):
        calls.append(shards)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return write_range(sequences, layout, shards, uri)

    monkeypatch.setattr(training_order, "_write_range", interrupt_second_write)
    with pytest.raises(KeyboardInterrupt):
        write_training_shards(
            documents_df, str(tmp_path / "resumed"), passes=2, **OPTIONS
        )
    assert not (tmp_path / "resumed" / "layout.json").exists()
    resumed_df = write_training_shards(
        documents_df, str(tmp_path / "resumed"), passes=2, **OPTIONS
    )
    assert len(calls) == 3 and calls[1] == calls[2]
    assert read_shard_bytes(tmp_path / "resumed") == read_shard_bytes(
        tmp_path / "whole"
    )
    assert resumed_df.orderBy("slot").collect() == baseline_df.orderBy("slot").collect()
    with pytest.raises(FileExistsError):
        write_training_shards(
            frame(SCHEMA, ROWS[1:]), str(tmp_path / "whole"), passes=1, **OPTIONS
        )


def test_empty_input_produces_no_sequences(frame, tmp_path):
    assert (
        write_training_shards(frame(SCHEMA, []), str(tmp_path)).collect()
        == list(read_sequences(str(tmp_path)))
        == []
    )
