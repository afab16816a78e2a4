"""Test that catalog queries return the same results on a warehouse and on its source tables."""

import pytest

from pricetrail.jobs.build import build_in_full
from pricetrail.queries.catalog import QUERIES
from pricetrail.queries.inputs import Inputs
from pricetrail.schemas import HISTORY
from pricetrail.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows

MART_QUERIES = [
    "market_kpis",
    "top_providers",
    "cheapest_alternative",
    "latest_price_moves",
    "price_changes_enriched",
    "provider_price_index",
    "price_two_weeks_ago",
]
RAW_QUERIES = ["modality_coverage", "weekly_price_cuts", "stream_model_upsert"]


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory):
    inputs = Inputs(spark, awkward)
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), inputs.history
    )
    warehouse.raw.replace_days(inputs.raw)
    build_in_full(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def same_tables(warehouse, tmp_path_factory):
    tables = awkward_tables.generate_tables() | {
        HISTORY.name: collect_rows(warehouse.published(HISTORY))
    }
    return awkward_tables.write(tmp_path_factory.mktemp("tables"), tables)


@pytest.mark.parametrize("name", MART_QUERIES + RAW_QUERIES)
def test_warehouse_results_match_duckdb_on_source_tables(
    spark, warehouse, same_tables, name
):
    result_df = QUERIES[name](spark, warehouse.root)
    assert_same_rows(
        collect_rows(result_df), run_duckdb_query(same_tables, name).fetchall()
    )


@pytest.mark.parametrize("name", ["top_providers", "latest_price_moves", "market_cube"])
def test_dashboard_queries_read_only_from_marts(spark, warehouse, name):
    input_files = QUERIES[name](spark, warehouse.root).inputFiles()
    assert input_files and all("/releases/" in path for path in input_files)
