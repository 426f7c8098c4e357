import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.corpus import get_executed_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test, in write order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def assert_plain_sql(stored_plans):
    """Assert that the final and intermediate plans have no Python or RDD operators, cross joins or single-partition stages."""

    def check_plans(result_df):
        plan_text = "\n".join([*stored_plans, get_executed_plan(result_df)])
        assert (
            re.findall(
                "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop|SinglePartition",
                plan_text,
            )
            == []
        )

    return check_plans
