"""Test that extreme numeric or timestamp values in the input do not fail any job."""

import pytest

from forecastlake.registry import get_all_queries
from tests.extremes import write_extreme_tables

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory) -> str:
    return write_extreme_tables(tmp_path_factory.mktemp("extremes"))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "fetch_live_forecasts"]
)
def test_query_handles_values_at_type_limits(spark, extreme_dir, name):
    QUERIES[name](spark, extreme_dir).write.format("noop").mode("overwrite").save()
