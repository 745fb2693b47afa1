"""Ingest late-arriving data, delivered as compressed files that each have their own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import RECORD_TYPES, RecordType
from hearthline.functions.columns import literal, alias_expressions
from hearthline.functions.fields import is_non_blank
from hearthline.operators.linking import (
    anti_join,
    materialize_statistics,
    semi_join,
    union_by_name,
)
from hearthline.operators.sieve import BloomFilter
from hearthline.operators.versions import (
    has_complete_key,
    get_latest_records,
    find_duplicate_keys,
    deduplicate_by_key,
)
from hearthline.session import parallel_map
from hearthline.sources.compressed import explode_block_lines, unpack_payloads
from hearthline.sources.dictionary import get_declared_variables, parse_dictionaries
from hearthline.sources.parsing import (
    storage_cast_exprs,
    parse_lines,
    with_field_positions,
)
from hearthline.sources.published import PublishedTable
from hearthline.sources.scratch import stage
from hearthline.sources.tables import ensure_parallelism
from hearthline.sources.yearly import LATE, rebalance_by_year, record_table

# When a record is delivered more than once, the latest version by these columns takes precedence.
DELIVERY_ORDER = ["received_at", "archive_id", "line_no"]


class LateArchives:
    """Rows of ``wave_archives``, decompressed once into blocks so even a single large file is parsed in parallel."""

    def __init__(self, archives: DataFrame, dictionary_lines: DataFrame):
        self._archives = archives
        self._variables = get_declared_variables(parse_dictionaries(dictionary_lines))
        payloads = ensure_parallelism(
            archives.select("archive_id", "rec_type", "received_at", "payload"),
            "archive_id",
        )
        blocks = stage(
            unpack_payloads(payloads).hint("rebalance", "archive_id", "first_line_no")
        )
        self._damaged = materialize_statistics(
            blocks.filter("header_line IS NULL").select("archive_id")
        )
        self._blocks = anti_join(blocks, self._damaged)

    def unreadable(self) -> DataFrame:
        """Return the original rows of archives that can't be decompressed or decoded."""
        return semi_join(self._archives, self._damaged)

    def records(self, record_type: RecordType) -> DataFrame:
        """Return records of one type in the stored table's schema, plus the ``DELIVERY_ORDER`` columns.

        For records with a null year or id, ``keyless_line`` holds the raw line.
        """
        variables = self._variables[record_type.letter]
        blocks = with_field_positions(
            self._blocks.filter(f"rec_type = {literal(record_type.letter)}"), variables
        )
        lines = explode_block_lines(
            blocks, "received_at", "archive_id", "n_fields", "positions"
        )
        return (
            parse_lines(lines.filter(is_non_blank("line_text")), variables)
            .selectExpr(
                *alias_expressions(storage_cast_exprs(variables, record_type)),
                *DELIVERY_ORDER,
                "line_text",
            )
            .selectExpr(
                "* EXCEPT (line_text)",
                f"IF({has_complete_key(record_type.key)}, NULL, line_text) AS keyless_line",
            )
        )


def late_records_ledger(
    spark: SparkSession, out: str, kind: RecordType
) -> PublishedTable:
    """Return the table holding the latest version of each late record, with its ``DELIVERY_ORDER`` columns.

    Persisting this across runs prevents an older archive from overwriting a newer one, regardless of arrival order.
    """
    return record_table(spark, f"{out}/{LATE}", kind)


def ingest_archives(archives: DataFrame, dictionary_lines: DataFrame, out: str) -> None:
    """Load unprocessed archives into the ledger and quarantine tables under ``out``.

    Archives are marked as processed last. All earlier steps are idempotent, so an interrupted run is safe to retry.
    """
    spark = archives.sparkSession
    seen_ids = PublishedTable(spark, f"{out}/{LATE}/archive_ids")
    new_archives = _exclude_seen_archives(seen_ids, archives)
    if seen_ids.exists() and new_archives.isEmpty():
        return
    late_archives = LateArchives(new_archives, dictionary_lines)

    def ingest_record_type(kind: RecordType) -> DataFrame:
        records = stage(late_archives.records(kind))
        ledger = late_records_ledger(spark, out, kind)
        valid_records = records.filter("keyless_line IS NULL").drop("keyless_line")
        years = ledger.partitions_of(valid_records)
        all_versions = (
            union_by_name([ledger.read(years), valid_records])
            if ledger.exists()
            else valid_records
        )
        ledger.replace_partitions(
            get_latest_records(all_versions, kind.key, DELIVERY_ORDER), years
        )
        return records.filter("keyless_line IS NOT NULL").select(
            "archive_id", "line_no", "keyless_line"
        )

    rejected_by_table = {
        "archived_lines": union_by_name(
            parallel_map(spark, ingest_record_type, RECORD_TYPES)
        ),
        "archives": late_archives.unreadable(),
    }
    for table_name, rejected_rows in rejected_by_table.items():
        quarantine = PublishedTable(spark, f"{out}/quarantine/{table_name}")
        quarantine.append(_exclude_seen_archives(quarantine, rejected_rows))
    seen_ids.append(new_archives.select("archive_id"))


def upsert_late_records(
    records: DataFrame, ledger: PublishedTable, kind: RecordType, years: Sequence[int]
) -> DataFrame:
    """Upsert the ledger's late records for ``years`` into ``records`` by key."""
    if not ledger.exists():
        return records
    late_records = ledger.read(years, without=DELIVERY_ORDER)
    return anti_join(records, late_records.select(*kind.key)).unionByName(late_records)


def merge_records_for_write(
    records: DataFrame,
    ledger: PublishedTable,
    kind: RecordType,
    years: Sequence[int],
    has_copies: bool = False,
) -> DataFrame:
    """Upsert late records into a scan before writing. Only rows that may be updated or duplicated are shuffled."""
    late_keys = ledger.read(years).select(*kind.key)
    candidate_rows, unaffected_rows = BloomFilter(
        late_keys.union(find_duplicate_keys(records, kind.key))
        if has_copies
        else late_keys
    ).split(records)
    if has_copies:
        candidate_rows = deduplicate_by_key(stage(candidate_rows), kind.key)
    return unaffected_rows.unionByName(
        rebalance_by_year(
            upsert_late_records(candidate_rows, ledger, kind, years), kind.key[0]
        )
    )


def _exclude_seen_archives(table: PublishedTable, df: DataFrame) -> DataFrame:
    return anti_join(df, table.read().select("archive_id")) if table.exists() else df
