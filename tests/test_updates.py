import gzip
from datetime import UTC, datetime
from operator import itemgetter
from unittest import mock

import pyarrow.compute as pc
import pytest
from hearthline.codebook import RECORD_TYPES
from hearthline.plans import updates
from hearthline.sources import archives as late_archives
from hearthline.sources.published import PublishedTable
from tests.support import (
    assert_same_rows,
    create_data_folder,
    append_input_file,
    read_input_table,
    read_published_table,
    get_changed_partitions,
    stop_while_publishing,
)

_DELIVERY_SORT_KEY = itemgetter("received_at", "archive_id")


def create_folder_with_corrections(folder, data_dir, corrections):
    household_tables = {
        name: read_input_table(data_dir, name) for name in ("hh_register", "hh_detail")
    }
    return create_data_folder(folder, hh_corrections=corrections, **household_tables)


def test_append_backfills_missing_wave(spark, tmp_path):
    register = [(year, 1, "N", 1.0) for year in (2021, 2022, 2023, 2024)]
    updates.append_new_wave(
        spark, create_data_folder(tmp_path / "then", hh_register=register[:2]), tmp_path
    )
    table = PublishedTable(spark, tmp_path / "household_table")
    versions_before = table.versions()
    summary_df = updates.append_new_wave(
        spark, create_data_folder(tmp_path / "now", hh_register=register), tmp_path
    )
    assert_same_rows(
        summary_df.select("survey_year", "n_rows"),
        [(2021, 1), (2022, 1), (2023, 1), (2024, 1)],
    )
    assert get_changed_partitions(versions_before, table) == [2023, 2024]


@pytest.fixture
def contested_sample(tmp_path, small_sample):
    """Create synthetic archives with conflicting versions of the same records."""

    def make_archive(archive_id, day, text, rec_type="d"):
        received_at = datetime(2025, 1, day, tzinfo=UTC)
        return (
            archive_id,
            1999,
            rec_type,
            "late.csv.gz",
            received_at,
            gzip.compress(text.encode()),
        )

    return create_data_folder(
        tmp_path / "contested",
        dictionary_lines=read_input_table(small_sample, "dictionary_lines"),
        hh_register=[(2020, 1, "N", 1.0, 1), (2020, 2, "N", 2.0, 1)] * 2,
        wave_archives=[
            make_archive(9, 1, "DB010,DB030,DB090\n2020,1,9\n2020,3,9"),
            make_archive(
                3, 2, "DB090,DB030,DB010\n3,1,2020\n3,4,2020\n3,,2020\n3,5,3000000000"
            ),
            make_archive(
                4, 2, "DB010,DB030,DB090,DB100\n2020,1,4.1,1\n2020,1,4.2,3000000000"
            ),
            make_archive(5, 3, "DB010,DB030\n2020,2", rec_type="x"),
            make_archive(
                6, 3, "HB010,HB030,HB080\n2020,1,101\n2020,2,1.5", rec_type="h"
            ),
            (7, 2020, "d", "lost.csv.gz", datetime(2025, 1, 9, tzinfo=UTC), None),
        ],
    )


def test_in_place_archive_merge_is_idempotent(spark, tmp_path, contested_sample):
    updates.merge_late_archives(spark, contested_sample, tmp_path)
    first_result = read_published_table(spark, tmp_path, "hh_register").toArrow()
    for name in ("wave_archives", "dictionary_lines"):
        append_input_file(tmp_path, name, read_input_table(contested_sample, name))
    assert {
        row.n_inserted
        for row in updates.merge_late_archives(spark, str(tmp_path), tmp_path).collect()
    } == {0}
    assert_same_rows(read_published_table(spark, tmp_path, "hh_register"), first_result)


def create_folder_with_archives(folder, data_dir, archives):
    names = [
        "dictionary_lines",
        "region_codes",
        *(record_type.table for record_type in RECORD_TYPES),
    ]
    return create_data_folder(
        folder,
        wave_archives=archives,
        **{name: read_input_table(data_dir, name) for name in names},
    )


def test_out_of_order_archive_batches_match_single_merge(
    spark, tmp_path, contested_sample
):
    expected_df = updates.merge_late_archives(
        spark, contested_sample, tmp_path / "whole"
    )
    archives = read_input_table(contested_sample, "wave_archives")
    updates.merge_late_archives(
        spark,
        create_folder_with_archives(tmp_path / "first", contested_sample, archives[2:]),
        tmp_path,
    )
    with stop_while_publishing("archive_ids"):
        updates.merge_late_archives(spark, contested_sample, tmp_path)
    with mock.patch.object(
        late_archives, "LateArchives", wraps=late_archives.LateArchives
    ) as late_archives_spy:
        assert_same_rows(
            updates.merge_late_archives(spark, contested_sample, tmp_path), expected_df
        )
    assert_same_rows(
        late_archives_spy.call_args.args[0].select("archive_id"), [(9,), (3,)]
    )
    for name in (
        "hh_register",
        "hh_detail",
        "quarantine/archives",
        "quarantine/archived_lines",
    ):
        assert_same_rows(
            read_published_table(spark, tmp_path, name),
            read_published_table(spark, tmp_path / "whole", name),
        )


def test_refresh_rebuilds_only_affected_households(spark, tmp_path, small_sample):
    # Synthetic households with one employee each. Households 2 and 3 reference a head in another household.
    hh_ids = range(1, 51)
    head_ids = {2: 101, 3: 401}
    received_at = datetime(2025, 1, 1, tzinfo=UTC)
    late_csvs = {
        "p": b"PB010,PB030,PL211A\n2020,101,5",
        "d": b"DB010,DB030,DB040,DB090\n2020,3,N,2\n2020,51,N,1",
    }
    tables = {
        "dictionary_lines": read_input_table(small_sample, "dictionary_lines"),
        "hh_register": [(2020, hh_id, "N", 1.0) for hh_id in hh_ids],
        "hh_detail": [
            (2020, hh_id, head_ids.get(hh_id, hh_id * 100 + 1)) for hh_id in hh_ids
        ],
        "adult_detail": [
            {"pb010": 2020, "pb030": hh_id * 100 + 1, "pl211a": 1} for hh_id in hh_ids
        ],
        "wave_archives": [
            (archive_id, 2020, rec_type, "late.gz", received_at, gzip.compress(content))
            for archive_id, (rec_type, content) in enumerate(late_csvs.items())
        ],
    }

    def run_refresh(region_label):
        data_dir = create_data_folder(
            tmp_path / region_label, region_codes=[("N", region_label, 1)], **tables
        )
        return updates.refresh_household_table(spark, data_dir, tmp_path).select(
            "hh_id", "changed_columns"
        )

    with mock.patch.object(
        updates, "differences", wraps=updates.differences
    ) as differences_spy:
        changes_df = run_refresh("NOR")
    head_cols = "head_unem,head_wage_full"
    assert_same_rows(
        changes_df,
        [
            (1, f"{head_cols},hh_unem,hh_wage_full"),
            (2, head_cols),
            (3, "hh_weight"),
            (51, None),
        ],
    )
    assert_same_rows(
        differences_spy.call_args.args[1].select("hh_id"), [(1,), (2,), (3,), (51,)]
    )
    assert_same_rows(
        run_refresh("NEW"), [(hh_id, "hh_region") for hh_id in range(1, 52)]
    )
