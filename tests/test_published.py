import csv
from pathlib import Path
from unittest import mock

import pytest

from hearthline.plans.households import export_yearly_extracts, household_table
from hearthline.sources.extracts import YearlyExtracts
from hearthline.sources.files import Folder
from hearthline.sources.published import PublishedTable
from hearthline.sources.scratch import new_scratch_path
from tests.support import assert_same_rows, stop_while_publishing

SCHEMA = "year int, name string"


def test_writes_are_atomic(spark, frame, tmp_path):
    table = PublishedTable(spark, tmp_path / "names")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(SCHEMA, [(1, "a")]), tag="first")
    with stop_while_publishing("names"):
        table.replace(frame(SCHEMA, [(2, "b")]), tag="second")
    assert (table.tag(), table.read().collect(), len(table.superseded())) == (
        "first",
        [(1, "a")],
        1,
    )


def test_table_can_be_overwritten_by_query_on_itself(spark, frame, tmp_path):
    table = (
        PublishedTable(spark, tmp_path)
        .append(frame(SCHEMA, [(1, "a")]))
        .append(frame(SCHEMA, [(2, None)]))
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("year = 2"))
    assert_same_rows(table.read(), [(2, None)])
    assert_same_rows(snapshot_df, [(1, "a"), (2, None)])


def test_resolves_latest_of_many_releases(spark, frame, tmp_path):
    table = PublishedTable(spark, tmp_path)
    assert [table.replace(frame(SCHEMA, []), tag).tag() for tag in range(10)] == list(
        range(10)
    )


def test_overwrites_only_specified_partitions(spark, frame, tmp_path):
    table = PublishedTable(spark, tmp_path, "year").replace(
        frame(SCHEMA, [(1, "a"), (2, "b"), (3, "c")])
    )
    unchanged_path = table.paths()[0]
    table.replace_partitions(frame(SCHEMA, [(2, "B"), (4, "D")]), [2, 3, 4])
    assert_same_rows(table.read(), frame(SCHEMA, [(1, "a"), (2, "B"), (4, "D")]))
    assert unchanged_path in table.paths()
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(frame(SCHEMA, [(1, "doubled")]), [2])
    assert_same_rows(table.replace(frame(SCHEMA, [])).read(), frame(SCHEMA, []))


def test_second_write_of_same_release_fails(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("record", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("record", "second")
    assert folder.read_text("record") == "first"


def test_cluster_requires_shared_checkpoint_dir():
    cluster = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster, "anything")


def test_extracts_round_trip_exactly_and_are_overwritten_on_rerun(
    spark, tmp_path, small_sample, awkward_sample
):
    years = [2008, 2021, 2022]
    export_yearly_extracts(spark, small_sample, tmp_path, years)
    export_yearly_extracts(spark, awkward_sample, tmp_path, years)
    extracts = YearlyExtracts(spark, tmp_path / "extracts")
    expected = (
        household_table(spark, awkward_sample)
        .filter(f"survey_year IN {tuple(years)}")
        .toArrow()
    )
    assert_same_rows(extracts.read(), expected, tolerance=0)
    assert (
        spark.read.csv(str(tmp_path / "extracts"), header=True).count()
        == expected.num_rows
    )
    for year, folder in zip(years, map(Path, extracts.paths()), strict=True):
        (file,) = folder.glob("*.csv")
        header, *rows = csv.reader(file.read_text().splitlines())
        assert (folder, header) == (
            tmp_path / "extracts" / f"year={year}",
            expected.column_names,
        )
        assert [row[0] for row in rows] == [str(year)] * expected[
            "survey_year"
        ].to_pylist().count(year)


def test_reexporting_one_year_preserves_other_extracts(spark, tmp_path, small_sample):
    export_yearly_extracts(spark, small_sample, tmp_path, [2008, 2009])
    paths_before = sorted(tmp_path.glob("extracts/*/*.csv"))
    assert_same_rows(
        export_yearly_extracts(spark, small_sample, tmp_path, [2009]).select(
            "survey_year"
        ),
        [(2009,)],
    )
    assert [
        path in paths_before for path in sorted(tmp_path.glob("extracts/*/*.csv"))
    ] == [True, False]


def test_extracts_respect_sheet_row_limit_and_empty_year_is_header_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearthline.sources.extracts.ROWS_PER_SHEET", 20)
    df = spark.range(30, numPartitions=3).selectExpr("2020 AS survey_year", "id")
    extracts = YearlyExtracts(spark, tmp_path)
    assert_same_rows(extracts.replace_partitions(df, [2020]).read(), df)
    assert sorted(
        len(file.read_text().splitlines()) for file in tmp_path.glob("year=2020/*.csv")
    ) == [11, 21]
    assert extracts.replace_partitions(df.filter("id < 0"), [2020]).read().isEmpty()
    assert [file.read_text() for file in tmp_path.glob("year=2020/*.csv")] == [
        "survey_year,id\n"
    ]


def test_export_does_not_overwrite_user_files(spark, tmp_path):
    (tmp_path / "year=2020").mkdir()
    (tmp_path / "year=2020" / "mine.xlsx").write_text("notes")
    with pytest.raises(FileExistsError, match="mine.xlsx"):
        YearlyExtracts(spark, tmp_path).replace_partitions(
            spark.sql("SELECT 2020 AS survey_year"), [2020]
        )
    assert (tmp_path / "year=2020" / "mine.xlsx").exists()


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_direct_parquet_read_fails_instead_of_mixing_releases(
    spark, frame, tmp_path, partition_by
):
    PublishedTable(spark, tmp_path, partition_by).replace(
        frame(SCHEMA, [(1, "a")])
    ).replace(frame(SCHEMA, [(1, "a")]))
    with pytest.raises(
        Exception, match="UNABLE_TO_INFER_SCHEMA|CONFLICTING_DIRECTORY_STRUCTURES"
    ):
        spark.read.parquet(str(tmp_path))


def test_refresh_rebuilds_only_partitions_with_changed_sources(spark, frame, tmp_path):
    table = PublishedTable(spark, tmp_path, "year")
    build_calls = []

    def build_partitions(years):
        build_calls.append(years)
        return frame(SCHEMA, [(year, "a") for year in years])

    initial_sources = {"rules": "x", "input": {1: "a", 2: "a"}}
    for sources in (
        initial_sources,
        initial_sources,
        {"input": {1: "a", 2: "b", 3: "a"}},
        {"rules": "y"},
    ):
        table.refresh(sources, build_partitions)
    assert build_calls == [[1, 2], [2, 3], [1, 2, 3]]
