"""Read yearly CSV files with schema drift, using their manifest and the data dictionaries of variables to load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearthline.codebook import YEAR, RecordType
from hearthline.functions.columns import (
    identifier,
    literal,
    alias_expressions,
    struct_array,
)
from hearthline.functions.fields import (
    field_at,
    is_non_blank,
    parse_header,
    has_value,
    split_fields,
    cast_field,
)
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.session import memoize
from hearthline.sources.dictionary import (
    TYPE_LETTERS,
    Variable,
    get_declared_variables,
    parse_dictionaries,
)
from hearthline.sources.parsing import (
    storage_cast_exprs,
    parse_lines,
    with_field_positions,
)
from hearthline.sources.tables import ensure_parallelism, get_distinct_years

FILE_KEY = [YEAR, "filename"]
WAVE_KEY = [YEAR, "rec_type"]

DataFrameLoader = Callable[[], DataFrame]


class RawWaves:
    """Reader for raw survey wave files. Metadata is loaded lazily, and lines are read only for requested files.

    ``lines_of`` takes a subset of ``files`` and returns at least their ``line_id``, ``survey_year``,
    ``filename`` and ``line_text``. A wave's data for one record type may span several part files.
    """

    def __init__(
        self,
        files: DataFrameLoader,
        dictionary_lines: DataFrameLoader,
        lines_of: Callable[[DataFrame], DataFrame],
    ):
        self._files = memoize(files)
        self._lines_of = lines_of
        self._years = memoize(lambda: get_distinct_years(self.files))
        self._dictionary = memoize(
            lambda: materialize_statistics(parse_dictionaries(dictionary_lines()))
        )
        self._variables = memoize(lambda: get_declared_variables(self.dictionary))

    @property
    def files(self) -> DataFrame:
        """The manifest: ``survey_year``, ``rec_type``, ``filename`` and ``header_line``."""
        return self._files()

    @property
    def years(self) -> list[int]:
        """The survey years listed in the manifest."""
        return self._years()

    @property
    def dictionary(self) -> DataFrame:
        """The data dictionary, with one row per record type and declared variable."""
        return self._dictionary()

    @property
    def variables(self) -> dict[str, list[Variable]]:
        """The declared variables, keyed by record type."""
        return self._variables()

    def with_lines(self, lines_df: DataFrame) -> RawWaves:
        """Return a copy that shares this reader's metadata but reads its lines from ``lines_df``."""
        reader = copy(self)
        reader._lines_of = lambda files: filter_lines_by_files(lines_df, files)
        return reader

    def catalog(self) -> DataFrame:
        """Return each wave's header fields, with a 1-based ``field_no`` and a ``variable`` name (null if empty)."""
        fields_df = _merge_wave_headers(self.files).selectExpr(
            *WAVE_KEY, "posexplode(names) AS (place, name)"
        )
        return fields_df.selectExpr(
            *WAVE_KEY, "place + 1 AS field_no", "nullif(name, '') AS variable"
        )

    def coverage(self) -> DataFrame:
        """Return one row per wave, record type and declared variable; ``field_no`` is null if not in the header."""
        return self._places_in(_merge_wave_headers(self.files), YEAR)

    def records(
        self, rec_type: str, *extra_exprs: str, mark_damage: bool = False
    ) -> DataFrame:
        """Parse the declared variables of one record type across all waves, one row per non-blank line.

        ``extra_exprs`` may reference the source line's columns and, with ``mark_damage``, ``is_damaged``.
        """
        if not self.variables[rec_type]:
            raise ValueError(
                f"The dictionaries name no variable of record type {rec_type}"
            )
        return self._parse(
            self._files_of(rec_type),
            self.variables[rec_type],
            *extra_exprs,
            mark_damage=mark_damage,
        )

    def stored_records(self, record_type: RecordType, *extra_columns: str) -> DataFrame:
        """Return ``records`` cast to the stored table's schema."""
        cast_exprs = storage_cast_exprs(self.variables[record_type.letter], record_type)
        return self.records(record_type.letter, *extra_columns).selectExpr(
            *alias_expressions(cast_exprs), *extra_columns
        )

    def scan_by_position(
        self, year: int, rec_type: str, type_letters: str
    ) -> DataFrame:
        """Read one file, casting the k-th field by the k-th type letter. The header only supplies column names."""
        manifest_df, names = self._one_file(year, rec_type)
        if len(type_letters) > len(names):
            raise ValueError(
                f"{len(type_letters)} types were given for {len(names)} columns"
            )
        variables = [
            Variable(name, TYPE_LETTERS[letter])
            for name, letter in zip(names, type_letters)
        ]
        if len({variable.column for variable in variables}) < len(variables):
            raise ValueError(
                f"The header of the {year} file of type {rec_type} repeats a name"
            )
        return self._parse(manifest_df, variables)

    def scan_all_columns(
        self, year: int, rec_type: str, default_type: str, overrides: Mapping[str, str]
    ) -> DataFrame:
        """Read every variable of one file, using its type letter from ``overrides`` or else ``default_type``."""
        manifest_df, names = self._one_file(year, rec_type)
        type_letters = {
            name: overrides.get(name, default_type) for name in names if name
        }
        return self._parse(
            manifest_df,
            [
                Variable(name, TYPE_LETTERS[letter])
                for name, letter in type_letters.items()
            ],
        )

    def problems(self) -> DataFrame:
        """Report malformed data that loading silently converts to nulls.

        Returns one row per ``short`` or ``long`` line, and per ``unparsable`` value of a declared numeric variable.
        """
        part_files_df = self.files.selectExpr(
            "*", f"{parse_header('header_line')} AS names"
        )
        numeric_fields_df = self._places_in(part_files_df, *FILE_KEY).filter(
            "field_no IS NOT NULL AND data_type <> 'string'"
        )
        checks_df = numeric_fields_df.groupBy(*FILE_KEY, "rec_type").agg(
            expr(
                "collect_list(struct(variable, field_no - 1 AS place, data_type = 'double' AS is_double)) AS checks"
            )
        )
        headers_df = part_files_df.selectExpr(
            "* EXCEPT (names, header_line)", "size(names) AS n_fields"
        )
        # A null variable marks the line-level field count check.
        line_check = struct_array(
            {"variable": "NULL", "place": "-1", "is_double": "false"}
        )
        layouts_df = headers_df.join(
            checks_df, [*FILE_KEY, "rec_type"], "left"
        ).withColumn("checks", expr(f"concat({line_check}, coalesce(checks, array()))"))
        fields_df = (
            self._listed_lines(layouts_df)
            .selectExpr("*", f"{split_fields('line_text')} AS fields")
            .selectExpr("*", "inline(checks)")
            .selectExpr("*", f"{field_at('fields', 'place')} AS raw_value")
        )
        problem_expr = f"""
            CASE WHEN variable IS NULL
                 THEN CASE WHEN size(fields) < n_fields THEN 'short' WHEN size(fields) > n_fields THEN 'long' END
                 WHEN {has_value("raw_value")}
                      AND IF(is_double, {cast_field("raw_value", "double")}, {cast_field("raw_value", "bigint")}) IS NULL
                 THEN 'unparsable' END"""
        results_df = fields_df.selectExpr(
            "line_id",
            YEAR,
            "rec_type",
            f"{problem_expr} AS problem",
            "variable",
            "raw_value",
        )
        return results_df.filter("problem IS NOT NULL")

    def _places_in(self, headers_df: DataFrame, *key_columns: str) -> DataFrame:
        return headers_df.join(self.dictionary, "rec_type").selectExpr(
            *key_columns,
            "rec_type",
            "variable",
            "data_type",
            "nullif(int(array_position(names, nullif(variable, ''))), 0) AS field_no",
        )

    def _files_of(self, rec_type: str) -> DataFrame:
        return self.files.filter(f"rec_type = {literal(rec_type)}")

    def _one_file(self, year: int, rec_type: str) -> tuple[DataFrame, list[str]]:
        manifest_df = materialize_statistics(
            self._files_of(rec_type).filter(col(YEAR) == year)
        )
        header = _merge_wave_headers(manifest_df).select("names").first()
        if header is None:
            raise FileNotFoundError(
                f"The manifest lists no file of type {rec_type} for {year}"
            )
        return manifest_df, header[0]

    def _parse(
        self,
        files: DataFrame,
        variables: Sequence[Variable],
        *extra_exprs: str,
        mark_damage: bool = False,
    ) -> DataFrame:
        layouts_df = with_field_positions(files, variables).drop(
            "rec_type", "header_line"
        )
        parsed_df = parse_lines(self._listed_lines(layouts_df), variables, mark_damage)
        return parsed_df.selectExpr(
            *(identifier(variable.column) for variable in variables), *extra_exprs
        )

    def _listed_lines(self, layouts_df: DataFrame) -> DataFrame:
        """Return the non-blank lines of the files in ``layouts_df``, each joined to its file's layout."""
        layouts_df = materialize_statistics(layouts_df)
        return join_group_statistics(
            self._lines_of(layouts_df).filter(is_non_blank("line_text")),
            layouts_df,
            FILE_KEY,
            "inner",
        )


def filter_lines_by_files(lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Prepare lines for parsing, pushing a filename filter down to the scan if ``files`` is a small local relation."""
    if files.isLocal():
        lines_df = lines_df.filter(
            col("filename").isin(
                sorted({name for (name,) in files.select("filename").collect()})
            )
        )
    # Keep adjacent lines in the same partition, so each task writes to only a few wave partitions.
    return ensure_parallelism(lines_df, "line_id DIV 1024")


def _merge_wave_headers(files: DataFrame) -> DataFrame:
    """Merge header ``names`` per wave and record type: the first part by filename, then new names from later parts."""
    distinct_headers_df = files.groupBy(*WAVE_KEY, "header_line").agg(
        F.min("filename").alias("filename")
    )
    headers_expr = f"sort_array(collect_list(struct(filename, {parse_header('header_line')} AS names))).names"
    merge_expr = "(known, names) -> IF(known IS NULL, names, concat(known, array_except(names, known)))"
    return distinct_headers_df.groupBy(*WAVE_KEY).agg(
        expr(
            f"aggregate({headers_expr}, CAST(NULL AS array<string>), {merge_expr}) AS names"
        )
    )
