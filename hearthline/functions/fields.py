"""Expressions for parsing CSV lines into typed values.

Spark's CSV reader applies a schema by position, accepts ``1d`` and ``NaN`` as numbers and doesn't
report a line's field count. The yearly files need different behaviour in all three cases.
"""

from __future__ import annotations

_QUOTED_FIELD = r' *+"((?:[^"]++|"")*+)" *+'
_BARE_FIELD = r'((?:[^,"]++|"[^"]*+"|")*+)'
_FIELD_AND_COMMA = rf"\G(?:{_QUOTED_FIELD}|{_BARE_FIELD}),"
# Matches lines where quotes only wrap fields with no embedded commas or quotes, so they can safely be stripped.
_PLAINLY_QUOTED = r'\A(?:[^"]*+(?<![^,])"[^",]*+"(?![^,]))*+[^"]*+\z'

_INTEGER = r"\A[+-]?+[0-9]++\z"
_DOUBLE = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def is_non_blank(line: str) -> str:
    """Check whether a line contains anything other than spaces."""
    return f"trim({line}) <> ''"


def split_fields(line: str) -> str:
    """Split a line on commas outside double quotes. Fields are unquoted but not trimmed."""
    # Fields never span lines, so a line feed is safe to use as a temporary delimiter.
    delimited = f"regexp_replace(concat({line}, ','), r'{_FIELD_AND_COMMA}', '\\n$1$2')"
    unquoted = f"""replace(substring({delimited}, 2), '""', '"')"""
    can_strip_quotes = (
        f"""NOT contains({line}, '"') OR {line} RLIKE r'{_PLAINLY_QUOTED}'"""
    )
    return f"""IF({can_strip_quotes}, split(replace({line}, '"', ''), ','), split({unquoted}, '\\n'))"""


def parse_header(header_line: str) -> str:
    """Parse a header line into an ordered array of column names."""
    return f"transform({split_fields(header_line)}, name -> trim(name))"


def field_at(fields: str, index: str | int) -> str:
    """Return the trimmed field at a zero-based index; null if the index is out of bounds."""
    return f"trim(get({fields}, {index}))"


def has_value(field: str) -> str:
    """Check that a trimmed field is not a missing-value marker."""
    return f"{field} NOT IN ('', 'NA')"


def cast_field(field: str, data_type: str) -> str:
    """Cast a trimmed field to a string, double or integer type; null if missing, unparsable or out of range."""
    if data_type == "string":
        return f"IF({has_value(field)}, {field}, NULL)"
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"IF({field} RLIKE r'{_DOUBLE}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    # Fast path: most responses are a single digit, which is much cheaper to check without the regex.
    is_digit = f"octet_length({field}) = 1 AND {field} >= '0' AND {field} <= '9'"
    return f"IF({is_digit} OR {field} RLIKE r'{_INTEGER}', {cast_expr}, NULL)"
