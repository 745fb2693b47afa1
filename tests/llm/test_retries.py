"""Check that file-writing operators are idempotent under Spark task retries."""

from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark import TaskContext

from hearthline.llm import language_model, shared_files, training_order
from hearthline.session import build_session
from tests.llm.corpus import SCHEMA, prose
from tests.support import make_arrow_table


def collect_outputs(spark, folder):
    documents = spark.createDataFrame(
        make_arrow_table(SCHEMA, [(n, prose(n, 10 * n)) for n in range(40)])
    )
    index = training_order.write_training_shards(
        documents, str(folder), sequence_length=128, sequences_per_shard=32, passes=1
    )
    model, corpus = language_model.train(documents)
    return {
        "index": sorted(map(tuple, index.collect())),
        "shards": {path.name: path.read_bytes() for path in folder.glob("*.bin")},
        "scores": sorted(
            (row.doc_id, row.score)
            for row in language_model.score(corpus, model).collect()
        ),
    }


def outcome_with_failures(folder, failures):
    """Collect outputs while injecting a write failure into each task's first attempt.

    Must run in a separate process because the shared Spark session doesn't retry tasks.
    """
    create_file = shared_files.create_file

    @contextmanager
    def fail_on_first_attempt(uri):
        with create_file(uri) as stream:
            yield stream
            if (task := TaskContext.get()) and not task.attemptNumber():
                stream.write(b"damage that is made up for the test")
                (failures / Path(uri).name).touch()
                raise OSError("The task was lost")

    shared_files.create_file = training_order.create_file = fail_on_first_attempt
    with build_session("local[2,2]", {"spark.sql.shuffle.partitions": "3"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return collect_outputs(spark, folder)


def test_retried_writes_produce_identical_output(spark, tmp_path, tmp_path_factory):
    failures = tmp_path_factory.mktemp("failures")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(
            outcome_with_failures, tmp_path / "retried", failures
        )
        assert collect_outputs(spark, tmp_path / "calm") == retry_future.result()
    assert {path.name.partition("-")[0] for path in failures.iterdir()} == {
        "shard",
        "words",
        "ids",
        "trie",
    }
    assert not list(tmp_path.rglob("_draft-*"))


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    (tmp_path / "file").write_bytes(b"earlier")
    with pytest.raises(OSError), shared_files.create_file(
        str(tmp_path / "file")
    ) as stream:
        stream.write(b"half")
        raise OSError("The task was lost")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("file", b"earlier")
    ]
