"""Apply the feed of corrections to household weights, sizes and incomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.codebook import HOUSEHOLD_KEY
from hearthline.functions.columns import alias_expressions
from hearthline.functions.recodes import classify
from hearthline.operators.versions import get_latest_records

# Maps each household column that a correction overwrites to its name in the feed.
CORRECTABLE_COLUMNS = {
    "hh_weight": "db090",
    "hh_size": "hx040",
    "hh_cunits": "hx240",
    "hh_inc": "vhrentaa",
}

# The last correction in this sort order takes precedence, regardless of arrival time.
PRECEDENCE_COLUMNS = ["issued_at", "correction_id"]


def get_latest_corrections(feed_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest correction per household, using the household table's column names.

    ``extra_aggs`` are computed over all of a household's corrections.
    """
    corrections_df = feed_df.selectExpr(
        *HOUSEHOLD_KEY,
        *PRECEDENCE_COLUMNS,
        "withdrawn",
        *alias_expressions(CORRECTABLE_COLUMNS),
    )
    return get_latest_records(
        corrections_df, HOUSEHOLD_KEY, PRECEDENCE_COLUMNS, **extra_aggs
    )


def init_ledger(households_df: DataFrame) -> DataFrame:
    """Build the initial ledger for ``apply_corrections`` from uncorrected households.

    The ledger tracks each row's source correction and retains withdrawn households as tombstones,
    so duplicate or late-arriving older corrections cannot overwrite newer state.
    """
    defaults = {
        "issued_at": "timestamp(NULL)",
        "correction_id": "bigint(NULL)",
        "withdrawn": "false",
    }
    return households_df.selectExpr(
        *HOUSEHOLD_KEY,
        "true AS in_sample",
        *alias_expressions(defaults),
        *CORRECTABLE_COLUMNS,
    )


def apply_corrections(ledger_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert a batch of corrections and return the updated ledger."""
    update_columns = [*PRECEDENCE_COLUMNS, "withdrawn", *CORRECTABLE_COLUMNS]
    updates_df = get_latest_corrections(feed_df).selectExpr(
        *HOUSEHOLD_KEY, f"struct({', '.join(update_columns)}) AS new"
    )
    is_newer = """new IS NOT NULL AND (
        correction_id IS NULL OR struct(new.issued_at, new.correction_id) > struct(issued_at, correction_id))"""
    return ledger_df.join(updates_df, HOUSEHOLD_KEY, "full").selectExpr(
        *HOUSEHOLD_KEY,
        "in_sample IS TRUE AS in_sample",
        *alias_expressions(
            {name: f"IF({is_newer}, new.{name}, {name})" for name in update_columns}
        ),
    )


def get_active_households(ledger_df: DataFrame) -> DataFrame:
    """Return the households that are not withdrawn, with their ``status`` and latest ``correction_id``."""
    status = classify(
        {"unchanged": "correction_id IS NULL", "updated": "in_sample"}, "inserted"
    )
    return ledger_df.filter("NOT withdrawn").selectExpr(
        *HOUSEHOLD_KEY, *CORRECTABLE_COLUMNS, f"{status} AS status", "correction_id"
    )
