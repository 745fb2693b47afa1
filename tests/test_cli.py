import pytest

from hearthline.cli import main
from hearthline.sources.published import PublishedTable


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("hearthline.cli.build_session", lambda master: spark)


def test_describe_prints_job_parameters(capsys):
    main(["describe", "bootstrap_indicator_intervals"])
    assert "n_replicates = 200" in capsys.readouterr().out


def test_tables_lists_current_and_superseded_paths(spark, tmp_path, capsys):
    top_table, nested_table = (
        PublishedTable(spark, tmp_path / name).replace(spark.range(1))
        for name in ("top", "under/nested")
    )
    (old_path,), (new_path,) = (
        nested_table.paths(),
        nested_table.replace(spark.range(2)).paths(),
    )
    main(["tables", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        f"top\t{top_table.paths()[0]}",
        f"under/nested\t{new_path}",
    ]
    main(["tables", str(tmp_path), "--superseded"])
    assert capsys.readouterr().out.splitlines() == [f"under/nested\t{old_path}"]


def test_run_prints_regions_in_report_order(awkward_sample, capsys):
    main(["run", "gini_by_region", awkward_sample, "--show=1000"])
    rows = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|2")
    ]
    sort_keys = [(int(row[1]), int(row[3])) for row in rows]
    assert len(sort_keys) > 30 and sort_keys == sorted(sort_keys)
