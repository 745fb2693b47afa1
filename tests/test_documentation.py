from pathlib import Path
from hearthline.plans.households import household_table

ROOT = Path(__file__).resolve().parent.parent


def test_all_household_table_columns_are_documented(spark, small_sample):
    doc_text = (ROOT / "docs" / "household_table.md").read_text()
    assert [
        name
        for name in household_table(spark, small_sample).columns
        if f"`{name}`" not in doc_text
    ] == []
