"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import importlib

import pytest

from lakesmith.plans import reference_sql
from tests.compare import assert_same

MODULES = ["medallion_jobs", "bronze_jobs", "scd_jobs", "vault_jobs", "waiting_sales", "city_totals"]


def _job(name: str):
    for mod in MODULES:
        m = importlib.import_module(f"lakesmith.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", ["dim_customers", "clean_orders", "clean_orders_by_id", "fact_sales",
                                  "sales_summary_city", "sales_reconciliation", "products_bought_together", "vault_orphan_links", "scd2_customers", "scd3_customers",
                                  "scd2_all_batches", "link_order", "bronze_quality_profile",
                                  "enforce_order_schema", "export_customers_csv", "export_orders_json"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(_job(name)(spark, odd), odd, reference_sql.load_all()[name])
