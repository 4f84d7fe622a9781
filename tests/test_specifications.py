"""Check every query that can be expressed in SQL against its SQL specification."""

from importlib import resources

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from txwatch.operators.lookback import BUSY_ROWS_SETTING
from txwatch.operators.running import SLICE_ROWS_SETTING
from txwatch.plans import sql
from txwatch.plans.catalogue import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL_SPEC = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]

# Columns whose values may differ between equally correct results.
UNSPECIFIED_COLUMNS = {
    "processed_at",
    "msg_value",
    "msg_partition",
    "file_name",
    "files_before",
    "files_after",
}


def assert_matches_sql_spec(spark, query_name: str, input_dir: str) -> int:
    result_df = QUERIES[query_name](spark, input_dir)
    expected = run_sql(sql.render_specification(query_name), input_dir)
    assert set(result_df.columns) - set(expected.column_names) <= UNSPECIFIED_COLUMNS
    assert_same_rows(
        collect_rows(result_df.select(*expected.column_names)), expected.to_pylist()
    )
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_matches_sql_spec_on_sample_data(spark, data_dir, name):
    assert assert_matches_sql_spec(spark, name, str(data_dir / "sf0.01")) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_matches_sql_spec_on_edge_cases_with_skewed_keys_split(
    spark, awkward_dir, setting, name
):
    setting(BUSY_ROWS_SETTING, 60)
    setting(SLICE_ROWS_SETTING, 8)
    assert assert_matches_sql_spec(spark, name, awkward_dir) > 0
