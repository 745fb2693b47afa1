"""Parse CSV lines into typed columns using the header of each line's source file.

Field indexes are stored per line in the ``positions`` column rather than hard-coded in the query,
so a single plan reads all waves regardless of schema drift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.codebook import RecordType
from hearthline.functions.columns import literal, alias_expressions, without_codegen
from hearthline.functions.fields import (
    field_at,
    parse_header,
    has_value,
    split_fields,
    cast_field,
)
from hearthline.sources.dictionary import Variable


def with_field_positions(
    headers: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Parse ``header_line`` to add ``n_fields`` and ``positions`` (each variable's first index, or -1 if absent)."""
    positions_sql = ", ".join(
        f"int(array_position(names, {literal(variable.name)})) - 1"
        for variable in variables
    )
    parsed_headers = headers.selectExpr("*", f"{parse_header('header_line')} AS names")
    return parsed_headers.selectExpr(
        "* EXCEPT (names)",
        "size(names) AS n_fields",
        f"array({positions_sql}) AS positions",
    )


def parse_lines(
    lines: DataFrame, variables: Sequence[Variable], flag_malformed: bool = False
) -> DataFrame:
    """Add one typed column per variable to lines that have ``line_text``, ``n_fields`` and ``positions``.

    A value is null if its file lacks the variable, the line is too short, or the field is missing
    or unparsable. With ``flag_malformed``, an ``is_damaged`` column flags lines that have the wrong
    number of fields or an unparsable field.
    """
    # Disable codegen on every eighth column so any wide projection skips whole-stage codegen, even after pruning.
    indexes = [
        without_codegen(str(index)) if index % 8 == 7 else index
        for index in range(len(variables))
    ]
    field_exprs = [field_at("_fields", f"get(positions, {index})") for index in indexes]
    column_exprs = {
        variable.column: cast_field(field_expr, variable.data_type)
        for variable, field_expr in zip(variables, field_exprs)
    }
    if flag_malformed:
        cast_failures = [
            f"{cast_expr} IS NULL AND {has_value(field_expr)}"
            for cast_expr, field_expr in zip(column_exprs.values(), field_exprs)
        ]
        column_exprs["is_damaged"] = (
            f"array_contains(array(size(_fields) <> n_fields, {', '.join(cast_failures)}), true) IS TRUE"
        )
    lines_with_fields = lines.selectExpr("*", f"{split_fields('line_text')} AS _fields")
    return lines_with_fields.selectExpr(
        "* EXCEPT (_fields)", *alias_expressions(column_exprs)
    )


def storage_cast_exprs(
    variables: Sequence[Variable], record_type: RecordType
) -> dict[str, str]:
    """Build casts from parsed columns to the stored table's types. Failed casts and missing columns become null."""
    parsed_types = {variable.column: variable.data_type for variable in variables}

    def build_cast_expr(column: str, data_type: str) -> str:
        if parsed_types.get(column) == "string" and data_type != "string":
            return cast_field(column, data_type)
        return (
            f"try_cast({column if column in parsed_types else 'NULL'} AS {data_type})"
        )

    return {
        column: build_cast_expr(column, data_type)
        for column, data_type in record_type.column_types.items()
    }
