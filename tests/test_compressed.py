import gzip
import lzma

import pytest
from hearthline.operators import linking
from hearthline.sources import compressed
from hearthline.sources.delivery import open_delivery
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_table,
    get_query_plan,
    create_raw_folder,
)


def expected_scan(data_dir):
    for archive in read_input_table(data_dir, "wave_archives").to_pylist():
        payload = archive["payload"] or b""
        codec = (
            "gz"
            if payload.startswith(b"\x1f\x8b")
            else "xz" if payload.startswith(b"\xfd7zXZ\0") else None
        )
        if lines := brute_force.read_archive_lines(payload):
            records = [line for line in lines[1:] if line.strip(" ")]
            yield archive["archive_id"], codec, True, lines[0], len(records), sum(
                map(len, records)
            )
        else:
            yield archive["archive_id"], codec, False, None, None, None


def test_line_numbers_are_preserved_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(compressed, "BLOCK_BYTES", 20)
    lines = [str(line_no) * (line_no % 4) for line_no in range(1, 200)]
    blocks_df = compressed.unpack_payloads(
        frame("payload binary", [(lzma.compress("\n".join(["A", *lines]).encode()),)])
    )
    assert blocks_df.count() > 10
    assert_same_rows(
        compressed.explode_block_lines(blocks_df), enumerate(lines, start=1)
    )


def create_archive_folder(folder, data_dir, manifest_lines, files):
    """Create a delivery folder with the dictionaries from ``data_dir`` and the given manifest and files."""
    delivery_dir = create_raw_folder(folder, data_dir, [])
    (folder / "manifest.csv").write_text(
        "\n".join(["year,type,filename", *manifest_lines])
    )
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return delivery_dir


def test_reads_wave_with_over_ten_thousand_part_files(
    spark, tmp_path, small_sample, monkeypatch
):
    monkeypatch.setattr(linking, "MAX_BROADCAST_ROWS", 1_000)
    part_ids = range(10_001)
    files = {
        f"2030/{part_id}": f"DB010,DB030\n2030,{part_id}".encode()
        for part_id in part_ids
    }
    delivery_dir = create_archive_folder(
        tmp_path, small_sample, [f"2030,d,{part_id}" for part_id in part_ids], files
    )
    records_df = open_delivery(spark, delivery_dir).records("d")
    assert "MapInArrow" in get_query_plan(
        records_df
    ) and "line_text:string" not in get_query_plan(records_df)
    assert_same_rows(records_df.select("db030"), [(part_id,) for part_id in part_ids])
