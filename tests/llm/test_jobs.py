"""Integration tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from hearthline.llm import jobs, subwords
from hearthline.llm.__main__ import main
from hearthline.llm.piece_lattice import PieceModel
from hearthline.llm.statements import QUALITY_VERDICTS_SQL
from hearthline.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import assert_same_rows, read_input_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts(larger_sample):
    return {
        row["doc_id"]: row["text"]
        for row in read_input_table(larger_sample, "documents").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(larger_sample):
    return {
        row["doc_id"]: row
        for row in read_input_table(larger_sample, "labels").to_pylist()
    }


def test_quality_verdicts_match_reference_sql_and_labels(spark, larger_sample, labels):
    verdicts = jobs.quality_verdicts(spark, larger_sample).toArrow()
    with duckdb.connect() as conn:
        conn.register("documents", read_input_table(larger_sample, "documents"))
        assert_same_rows(verdicts, pa.table(conn.sql(QUALITY_VERDICTS_SQL)))
    labelled_rows = [
        row
        for row in verdicts.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert all(row["kept"] == labels[row["doc_id"]]["quality"] for row in labelled_rows)


def test_cli_writes_balanced_shards(spark, larger_sample, texts, tmp_path, monkeypatch):
    monkeypatch.setattr("hearthline.llm.__main__.build_session", lambda: spark)
    main(["balanced_shards", larger_sample, str(tmp_path / "out")])
    rows = spark.read.parquet(str(tmp_path / "out" / "balanced_shards")).collect()
    sizes = Counter()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    for row in rows:
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max(row.size for row in rows)
        for shard in range(16)
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, larger_sample, texts
):
    rows = jobs.language_model_scores(spark, larger_sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2
    }
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(texts[row.doc_id])) + 1 for row in rows if not row.held_out)
    }
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.9 * len(held_out)


def test_toxicity_on_held_out_labels(spark, samples):
    toxic_by_id = {
        row["doc_id"]: row["toxic"]
        for row in read_input_table(f"{samples}/sf0.1", "labels").to_pylist()
    }
    rows = jobs.toxicity_scores(spark, f"{samples}/sf0.1").filter("held_out").collect()
    confusion_matrix = Counter(
        (toxic_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in toxic_by_id
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )


def test_secret_findings_report_exactly_the_sample_tokens(spark, larger_sample, texts):
    rows = jobs.secret_findings(spark, larger_sample).collect()
    for row in rows:
        matches = re.finditer('(token = "([0-9a-f]{40}))"', texts[row.doc_id])
        spans = [
            ("%d:%d" % match.span(1), "%d:%d" % match.span(2)) for match in matches
        ]
        if len(spans) == row.n_hex:
            assert row.spans == ",".join(
                f"assign:{assign},hex:{token},credential:{token}"
                for assign, token in spans
            )
            base_spans = ",".join(
                f"assign:{assign},hex:{token}" for assign, token in spans
            )
            assert (row.n_assign, row.base_sha256) == (
                len(spans),
                hashlib.sha256(base_spans.encode()).hexdigest(),
            )
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)


def test_pipeline_output_reflects_every_stage(spark, larger_sample, texts, labels):
    rows = subwords.decode(
        corpus_pipeline.run(spark, larger_sample), PieceModel()
    ).collect()
    assert all(
        row.lossless
        and row.text == re.sub("[0-9a-f]{40}", "[SECRET]", texts[row.doc_id])
        for row in rows
    )
    assert any("[SECRET]" in row.text for row in rows)
    output_ids = {row.doc_id for row in rows}
    toxic_ids = {n for n, label in labels.items() if label["toxic"]}
    assert len(output_ids & toxic_ids) < 0.25 * len(toxic_ids)
    assert len({texts[n] for n in output_ids}) == len(output_ids) > 0.5 * len(texts)
    assert {row.copy for row in rows} == {0, 1}
    long_sequences = [tuple(row.piece_ids) for row in rows if row.n_pieces > 100]
    assert len(set(long_sequences)) == len(long_sequences)


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, frame, small_sample, is_empty
):
    rows = [
        *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (4, "one"),
        (None, "no id", "en", "a", 5),
    ]
    docs = frame(SCHEMA, [] if is_empty else rows).selectExpr(
        "*", "1 AS toxicity", "2 AS copy", "3 AS count", "4 AS `a.b`"
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result = stage(transform(spark, docs, small_sample))
        assert result.dtypes == docs.dtypes and set(result.collect()) <= set(
            docs.collect()
        )
        docs = result
    encoded = corpus_pipeline.encode_pieces(spark, docs, small_sample).collect()
    assert len(encoded) == docs.count() and all(row.lossless for row in encoded)
    assert {row.doc_id for row in encoded} == (
        set() if is_empty else {None, 0, *range(4, len(EDGE_CASE_TEXTS))}
    )
