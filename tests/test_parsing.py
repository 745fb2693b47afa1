import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.functions.fields import parse_header, cast_field
from tests.support import assert_same_rows, create_data_folder

FIELD = st.text(' ,"\\$1aé\t\u2028😀', max_size=6)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    records=st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=30, max_size=60)
)
def test_parses_csv_writer_output(frame, records):
    expected = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for record in records:
            line = io.StringIO()
            csv.writer(line, quoting=quoting, lineterminator="").writerow(record)
            expected.append((line.getvalue(), [field.strip(" ") for field in record]))
    lines_df = frame("line string", [(line,) for line, _ in expected])
    assert_same_rows(lines_df.selectExpr("line", parse_header("line")), expected)


def test_parses_long_fields_and_lines_without_truncation(frame):
    long_field = 'a, "b" ' * 30_000
    lines = ['1,"' + long_field.replace('"', '""') + '",2', ",".join(['"7"'] * 30_000)]
    fields_df = frame("line string", [(line,) for line in lines]).selectExpr(
        parse_header("line")
    )
    assert_same_rows(fields_df, [(["1", long_field.strip(), "2"],), (["7"] * 30_000,)])


def test_numeric_casts_accept_only_plain_numbers(frame):
    invalid_numbers = [
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1 2",
        "\t4",
        ".",
        "-",
        "٣",
        "na",
    ]
    expected = [
        # raw field, as bigint, as double, as string
        ("7", 7, 7.0, "7"),
        ("-007", -7, -7.0, "-007"),
        ("+12", 12, 12.0, "+12"),
        ("2.5", None, 2.5, "2.5"),
        ("-.5E+2", None, -50.0, "-.5E+2"),
        (str(-(2**63)), -(2**63), -(2.0**63), str(-(2**63))),
        (str(2**63), None, 2.0**63, str(2**63)),
        *((invalid, None, None, invalid) for invalid in invalid_numbers),
        *((missing, None, None, None) for missing in ["", "NA", None]),
    ]
    fields_df = frame("field string", [row[:1] for row in expected])
    cast_exprs = [
        cast_field("field", data_type) for data_type in ("bigint", "double", "string")
    ]
    assert_same_rows(fields_df.selectExpr("field", *cast_exprs), expected)


@pytest.fixture(scope="module")
def drifting(tmp_path_factory):
    """Create synthetic files with schema drift: reordered, duplicate, differently cased and missing columns."""
    entries = [
        "# wanted",
        "var,type",
        " ID , i # the key",
        "",
        "Pay,d,extra",
        "NOTE,",
        "ID,c",
        "LONE",
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("drifting"),
        dictionary_lines=[
            ("d", line_number, text)
            for line_number, text in enumerate(entries, start=1)
        ],
        wave_files=[
            (2001, "d", "a.gz", '"ID", Pay ,NOTE'),
            (2002, "d", "a.gz", "NOTE,PAY,ID,,ID"),
            (2005, "d", "b.xz", "Pay"),
        ],
        wave_lines=[
            (1, 2001, "a.gz", '1," 2.5 ","x, ""y"""'),
            (2, 2001, "a.gz", "1O"),
            (3, 2001, "a.gz", "   "),
            (4, 2002, "a.gz", "NA,junk,4,,5,surplus"),
            (5, 2002, "A.gz", "1,2,3"),
        ],
    )
