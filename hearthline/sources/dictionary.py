"""Parse the manually maintained data dictionaries that declare each record type's schema."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.functions.fields import field_at
from hearthline.functions.recodes import translate
from hearthline.sources.tables import collect_metadata_rows

# Spark type for each type letter. Blank or unknown letters default to string to avoid data loss.
TYPE_LETTERS = {"i": "bigint", "d": "double", "c": "string"}


class Variable(NamedTuple):
    """A variable's name in the source files and the Spark type to read it as."""

    name: str
    data_type: str

    @property
    def column(self) -> str:
        return self.name.lower()


def parse_dictionaries(dictionary_lines: DataFrame) -> DataFrame:
    """Return one row per record type and ``variable``, with its ``var_no``, ``type_letter`` and ``data_type``.

    Comments, blank lines and headers are dropped. Variables are deduplicated, keeping the first entry.
    """
    window_spec = "PARTITION BY rec_type ORDER BY line_no"
    entries = (
        dictionary_lines.selectExpr(
            "rec_type", "line_no", "trim(substring_index(line_text, '#', 1)) AS entry"
        )
        .filter("entry <> ''")
        .selectExpr(
            "*",
            "split(entry, ',') AS parts",
            f"row_number() OVER ({window_spec}) AS entry_no",
        )
        .filter("entry_no > 1")
        .selectExpr(
            "*",
            f"{field_at('parts', 0)} AS variable",
            f"nullif({field_at('parts', 1)}, '') AS type_letter",
        )
    )
    entries_with_first_line = entries.selectExpr(
        "*", "min(line_no) OVER (PARTITION BY rec_type, variable) AS first_line_no"
    )
    return entries_with_first_line.filter("line_no = first_line_no").selectExpr(
        "rec_type",
        "variable",
        f"row_number() OVER ({window_spec}) AS var_no",
        "type_letter",
        f"{translate('type_letter', TYPE_LETTERS, 'string')} AS data_type",
    )


def get_declared_variables(dictionary: DataFrame) -> dict[str, list[Variable]]:
    """Collect the output of ``parse_dictionaries`` into an ordered list of variables per record type."""
    variables_by_rec_type = defaultdict(list)
    for row in sorted(
        collect_metadata_rows(dictionary, "variables"), key=lambda row: row.var_no
    ):
        variables_by_rec_type[row.rec_type].append(
            Variable(row.variable, row.data_type)
        )
    return variables_by_rec_type
