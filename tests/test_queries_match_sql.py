"""Check that each query with DuckDB reference SQL returns the same columns, types and rows as its reference."""

import shutil
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quartercast.models.champions import RULES_PER_PASS
from quartercast.queries.catalog import all_queries
from quartercast.session import run_concurrently
from tests.support import assert_matches_sql


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if there is none."""
    sql_module = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module), query.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


QUERIES = {
    name: (query, get_reference_sql(query))
    for name, query in all_queries().items()
    if get_reference_sql(query)
}

# Together, these queries cover every code path specific to large or skewed tables.
SIZE_SENSITIVE_QUERIES = [
    "as_known_lags",
    "design_matrix",
    "extract_load",
    "extrapolation_risk",
    "forecast_rollup",
    "history_with_forecast",
    "holdout_split",
    "price_versions",
    "time_features",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_matches_sql_with_split_groups_and_salted_joins(
    spark, odd_dir, as_if_huge, name
):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_matches_sql_when_candidate_rules_need_multiple_passes(
    spark, odd_dir, tmp_path
):
    shutil.copy(f"{odd_dir}/price_history.parquet", tmp_path)
    rules = pq.read_table(f"{odd_dir}/candidate_models.parquet").to_pylist() * 3
    rule_variants = [
        rule | {"model_name": f"rule {n}", "intercept": 500.0 * (n % 2)}
        for n, rule in enumerate(rules)
    ]
    assert len(rule_variants) > RULES_PER_PASS
    pq.write_table(
        pa.Table.from_pylist(rule_variants), tmp_path / "candidate_models.parquet"
    )
    query, sql = QUERIES["candidate_champions"]
    assert_matches_sql(query(spark, str(tmp_path)), sql, tmp_path)


def test_matches_sql_on_empty_tables(spark, odd_dir, tmp_path):
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)

    def check_query(query, sql):
        assert_matches_sql(query(spark, str(tmp_path)), sql, tmp_path)

    run_concurrently(spark, *(partial(check_query, *pair) for pair in QUERIES.values()))
