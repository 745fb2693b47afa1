from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col

from hearthline.llm import language_model, record_blocks, vocabulary
from hearthline.llm.elias_fano import BLOCK_SIZE, EliasFano
from hearthline.llm.ngram_trie import TrieLevel
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose, split_words

END_TOKEN = None


class ReferenceModel:
    def __init__(self, texts):
        self.trigrams = Counter(
            trigram for text in texts for trigram in self.trigrams_of(text)
        )
        self.unigrams = Counter()
        self.bigrams = Counter()
        self.after_one = Counter()
        self.after_two = Counter()
        for (u, v, w), n in self.trigrams.items():
            self.unigrams[w] += n
            self.bigrams[v, w] += n
            self.after_one[v] += n
            self.after_two[u, v] += n
        self.divisor = self.unigrams.total() + len(self.unigrams) + 1

    @staticmethod
    def trigrams_of(text):
        tokens = [
            END_TOKEN,
            END_TOKEN,
            *(word.encode().lower() for word in split_words(text)),
            END_TOKEN,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w):
        return (self.unigrams[w] + 1) / self.divisor

    def factors(self, u, v, w):
        prior = 8 * max(self.after_one[v], 1) ** 0.75
        bigram = (self.bigrams[v, w] + prior * self.unigram(w)) / (
            self.after_one[v] + prior
        )
        return bigram + self.trigrams[u, v, w] / 1000, 1000 / (
            self.after_two[u, v] + 1000
        )

    def row(self, text):
        trigrams = self.trigrams_of(text)
        return (
            len(trigrams),
            sum(w in self.unigrams for _, _, w in trigrams),
            pytest.approx(sum(log10(self.unigram(w)) for _, _, w in trigrams)),
            sum(
                round(128 * log10(factor))
                for trigram in trigrams
                for factor in self.factors(*trigram)
            )
            / 128,
        )


@pytest.mark.parametrize("size", [1, 2, BLOCK_SIZE, BLOCK_SIZE + 1, 5 * BLOCK_SIZE + 7])
@pytest.mark.parametrize("gap", [1, 2, 300, 2**40])
def test_elias_fano_matches_uncompressed_array_within_size_bound(size, gap):
    rng = np.random.default_rng(size)
    values = np.cumsum(rng.integers(0, gap, size))
    encoded = EliasFano.encode(values)
    assert np.array_equal(encoded.at(np.arange(size)), values)
    for n_queries in (0, 2, 500):
        indices = rng.integers(0, size, n_queries)
        targets = rng.integers(0, values[-1] + 1, n_queries)
        positions = np.searchsorted(values, targets)
        assert np.array_equal(encoded.at(indices), values[indices])
        assert np.array_equal(
            encoded.successor(targets), (positions, values[positions])
        )
    assert 8 * len(encoded.data) <= size * (2.1 + np.log2(gap)) + 200


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 8))))
def test_trie_level_finds_word_only_under_its_parent(pairs):
    nodes = sorted(pairs)
    level = TrieLevel.from_arrays(
        "x",
        TrieLevel.encode(*np.array(nodes, np.int64).reshape(-1, 2).T, 6).to_arrays("x"),
    )
    queries = [(parent, word) for parent in range(-1, 6) for word in range(20)]
    assert level.find(*np.array(queries).T).tolist() == [
        nodes.index(pair) if pair in pairs else -1 for pair in queries
    ]


@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2)))
def test_record_blocks_round_trip(records):
    assert np.array_equal(
        record_blocks.decode_block(record_blocks.encode_block(records)), records
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel([prose(n, 50) for n in range(20)] + ["", "ka lo"])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, b"ka"),
        (b"ka", b"lo"),
        (b"new", b"ka"),
        (b"ka", b"new"),
    ]:
        assert sum(
            np.prod(reference.factors(*context, w))
            for w in [*reference.unigrams, b"unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("in_many_shards", [False, True])
def test_scores_match_reference_model(
    frame, cluster, monkeypatch, tmp_path, in_many_shards
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n % 70, 60) for n in range(90)),
        "ONE One one É é",
        "words that nobody knows",
    ]
    rows = [(n or None, text, n % 4 != 3) for n, text in enumerate(texts)] + [
        (4, "one", True),
        (200, "one", None),
    ]
    documents = frame(f"{SCHEMA}, score boolean", rows)
    if in_many_shards:
        documents = cluster.createDataFrame(documents.toArrow())
        monkeypatch.setattr(language_model, "_SHARD_TOKENS", 700)
        monkeypatch.setattr(vocabulary, "_SHARD_RECORDS", 1_000)
        monkeypatch.setattr(vocabulary, "_CHUNK_BYTES", 2_000)
        monkeypatch.setattr(record_blocks, "FAN_OUT", 5)
        monkeypatch.setattr(record_blocks, "_MERGED_RECORDS", 100)
    model, corpus = language_model.train(documents, col("score"), str(tmp_path))
    assert (model.n_shards > 5 and model.vocabulary.n_shards > 5) == in_many_shards
    reference = ReferenceModel(text for _, text, is_train in rows if is_train)
    expected = [
        (doc_id, bool(is_train), *reference.row(text))
        for doc_id, text, is_train in sorted(rows, key=lambda row: row[0] or 0)
    ]
    assert language_model.score(corpus, model).orderBy("doc_id").collect() == expected

    train_text = prose(5, 60)
    eval_texts = [train_text, " ".join(sorted(split_words(train_text))), "zz " * 60]
    scored = language_model.score(
        frame(SCHEMA, list(enumerate(eval_texts))),
        language_model.LanguageModel.load(str(tmp_path)),
    )
    actual = scored.orderBy("doc_id").collect()
    assert actual == [
        (n, False, *reference.row(text)) for n, text in enumerate(eval_texts)
    ]
    assert actual[0].score > actual[1].score > actual[2].score
    with pytest.raises(FileExistsError):
        language_model.train(documents, out=str(tmp_path))


def test_scoring_handles_shards_without_trigrams(frame, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 100)
    texts = ["again " * 2_000, prose(1, 100)]
    model, corpus = language_model.train(
        frame(SCHEMA, list(enumerate(texts))), col("doc_id") == 0
    )
    actual = language_model.score(corpus, model).orderBy("doc_id").collect()
    assert [row[2:] for row in actual] == list(
        map(ReferenceModel(texts[:1]).row, texts)
    )


def test_training_on_empty_input(frame):
    model, corpus = language_model.train(frame(SCHEMA, []))
    assert language_model.score(corpus, model).collect() == []
    assert language_model.score(frame(SCHEMA, [(1, "a b")]), model).collect() == [
        (1, False, 3, 0, 0.0, 0.0)
    ]
