"""Test that jobs reading raw files match the stored-table jobs run on the cleaned records."""

import gzip
import os
from datetime import UTC, datetime

import pytest
from hearthline.harmonise.stored import read_household_table_if_fresh
from hearthline.plans.end_to_end import (
    DeliveryRejectedError,
    raw_waves_to_poverty_report,
    wave_inequality_report,
)
from hearthline.plans.poverty import unweighted_poverty_report, yearly_poverty_report
from hearthline.plans.updates import merge_late_archives
from hearthline.sources.published import PublishedTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_data_folder,
    append_input_file,
    read_input_table,
    read_published_table,
    create_raw_folder,
    get_changed_partitions,
)


def test_rerun_rewrites_partitions_by_record_year_and_preserves_late_archives(
    spark, tmp_path, small_sample
):
    delivery_dir = create_raw_folder(tmp_path / "delivery", small_sample, [])
    output_dir = tmp_path / "out"
    (tmp_path / "delivery" / "manifest.csv").write_text(
        "year,type,filename\n2017,d,d.csv\n2018,d,d.csv\n"
    )

    def write_wave_file(year, lines):
        (tmp_path / "delivery" / str(year)).mkdir(exist_ok=True)
        (tmp_path / "delivery" / str(year) / "d.csv").write_text(
            f"DB010,DB030,DB090\n{lines}"
        )

    write_wave_file(2017, "2016,1,1\n2017,1,1")
    write_wave_file(2018, "2018,1,1\n2017,1,2")
    raw_waves_to_poverty_report(spark, delivery_dir, output_dir)
    late_archive = (
        1,
        2018,
        "d",
        "late.gz",
        datetime(2025, 1, 1, tzinfo=UTC),
        gzip.compress(b"DB010,DB030,DB090\n2018,1,9"),
    )
    append_input_file(tmp_path / "late", "wave_archives", [late_archive])
    append_input_file(
        tmp_path / "late",
        "dictionary_lines",
        read_input_table(small_sample, "dictionary_lines"),
    )
    merge_late_archives(spark, str(tmp_path / "late"), output_dir)
    assert read_household_table_if_fresh(spark, str(output_dir)) is None

    households = PublishedTable(spark, output_dir / "household_table")
    old_versions = households.versions()
    write_wave_file(2018, "2018,1,3\n2018,2,3\n18,3,3")
    raw_waves_to_poverty_report(spark, delivery_dir, output_dir)
    assert get_changed_partitions(old_versions, households) == [0, 2017, 2018]
    weights_df = households.read().select("survey_year", "hh_id", "hh_weight")
    assert_same_rows(
        weights_df,
        [(2016, 1, 1.0), (2017, 1, 1.0), (2018, 1, 9.0), (2018, 2, 3.0), (18, 3, 3.0)],
    )


def test_redelivered_file_overwrites_wave_records(spark, tmp_path, small_sample):
    delivery_dir = create_raw_folder(tmp_path / "delivery", small_sample, [2008, 2018])
    raw_waves_to_poverty_report(spark, delivery_dir, tmp_path)
    # Use one synthetic line that is valid for all four record types.
    header = (
        "DB010,DB030,DB090,HB010,HB030,HX040,HX240,vhRentaa,RB010,RB030,PB010,PB030"
    )
    for file in (tmp_path / "delivery" / "2018").iterdir():
        file.write_text(f"{header}\n2018,1,2.5,2018,1,1,1,700,2018,101,2018,101\n")
    report_df = raw_waves_to_poverty_report(spark, delivery_dir, tmp_path)
    assert report_df.count() == 2
    assert_same_rows(
        report_df.filter("survey_year = 2018").select("n_households", "inc_mean"),
        [(1, 700.0)],
    )


@pytest.fixture
def disputed_delivery(tmp_path, small_sample):
    """Create a synthetic wave with every kind of record that must be deduplicated, retained or quarantined."""
    register = [
        "2018,1,2",
        " 2018 ,1,2.0",
        "2018,2,1",
        "2018,3,1",
        "2018,3,NA",
        "2018,,5",
        "junk,4,1",
        "2018,5,",
    ]
    detail = [
        "2018,1,1,1,100",
        "2018,2,1,1,10",
        "2018,3,1,1,999",
        "2018,4,1,1,400",
        "2018,5,1,1,7",
        "2018,6,1,1,7",
    ]
    lines = [("d.gz", text) for text in register] + [("h.gz", text) for text in detail]
    return create_data_folder(
        tmp_path / "disputed",
        dictionary_lines=read_input_table(small_sample, "dictionary_lines"),
        wave_files=[
            (2018, "d", "d.gz", "DB010,DB030,DB090"),
            (2018, "h", "h.gz", "HB010,HB030,HX040,HX240,vhRentaa"),
        ],
        wave_lines=[(line_id, 2018, *line) for line_id, line in enumerate(lines)],
    )


def test_keyless_and_conflicting_records_are_quarantined(
    spark, tmp_path, disputed_delivery
):
    report_df = raw_waves_to_poverty_report(spark, disputed_delivery, tmp_path)
    assert_same_rows(
        report_df.select("n_households", "inc_mean", "inc_med", "pov"),
        [(3, 70.0, 100.0, 1 / 3)],
    )
    quarantined_df = read_published_table(
        spark, tmp_path, "quarantine/hh_register"
    ).select("line_id", "reason")
    assert_same_rows(
        quarantined_df,
        [(3, "conflicting"), (4, "conflicting"), (5, "keyless"), (6, "keyless")],
    )
    assert_same_rows(
        read_published_table(spark, tmp_path, "households_left_out"),
        [(2018, "missing_weight", 1)],
    )


def test_delivery_above_rejection_threshold_publishes_no_estimates(
    spark, tmp_path, disputed_delivery
):
    with pytest.raises(DeliveryRejectedError, match="4 of 8 records"):
        raw_waves_to_poverty_report(
            spark, disputed_delivery, tmp_path, max_rejected_share=0.4
        )
    assert not PublishedTable(spark, tmp_path / "household_table").exists()
    assert (
        raw_waves_to_poverty_report(
            spark, disputed_delivery, tmp_path, max_rejected_share=0.5
        ).count()
        == 1
    )


def test_wave_report_ignores_record_year(spark, disputed_delivery):
    sample = [(100, 2), (10, 1), (400, 1)]
    report_df = wave_inequality_report(spark, disputed_delivery).select(
        "n_households", "mean_all", "mean_women", "gini"
    )
    assert_same_rows(
        report_df, [(3, brute_force.mean(sample), None, brute_force.gini(sample))]
    )


def test_wave_report_is_empty_without_valid_households(spark, awkward_sample):
    assert wave_inequality_report(spark, awkward_sample, year=2004).isEmpty()
