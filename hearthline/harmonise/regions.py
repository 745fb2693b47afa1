"""Region codes, their labels and their order in reports."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthline.functions.recodes import translate
from hearthline.sources.tables import collect_metadata_rows, read_table


@dataclass(frozen=True)
class Regions:
    """Region code lookup, with ``labels`` in report order.

    Household rows carry ``region_no``, an index into ``labels``, and are labelled as the final step. An
    integer key keeps shuffle rows narrow and allows hash aggregation, where strings would force a sort.
    """

    label_of_code: dict[str, str]
    labels: list[str]

    @classmethod
    def from_table(cls, region_codes: DataFrame) -> Regions:
        rows = sorted(
            collect_metadata_rows(region_codes, "region codes"),
            key=lambda row: (row.sort_order, row.region_label),
        )
        label_of_code = {row.region_code: row.region_label for row in rows}
        return cls(label_of_code, list(dict.fromkeys(label_of_code.values())))

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def number(self, code_expr: str) -> str:
        """Return an expression that maps a region code to ``region_no``, or to null without an exact match."""
        index_by_code = {
            code: self.labels.index(label) for code, label in self.label_of_code.items()
        }
        return f"int({translate(code_expr, index_by_code)})"

    def number_of_label(self, label_expr: str) -> str:
        return f"int({translate(label_expr, {label: index for index, label in enumerate(self.labels)})})"

    def label(self, index_expr: str = "region_no") -> str:
        return f"string({translate(index_expr, dict(enumerate(self.labels)))})"

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace ``region_no`` with the label column ``region``."""
        return df.withColumn("region_no", expr(self.label())).withColumnRenamed(
            "region_no", "region"
        )


# For jobs that build the household table but don't use its region.
NO_REGIONS = Regions({}, [])


def read_regions(spark: SparkSession, data_dir: str) -> Regions:
    """Read the region code lookup from a data folder."""
    return Regions.from_table(read_table(spark, data_dir, "region_codes"))
