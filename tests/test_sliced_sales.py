"""Sales queries give the same rows when the lines of frequent customers and products are cut into slices."""

from __future__ import annotations

from functools import partial

import pytest

from lakesmith.operators.frequent import frequent_keys
from lakesmith.plans import medallion_jobs, scd_jobs


@pytest.mark.parametrize("query", ["sales_summary_category_month", "sales_reconciliation", "serving_view_by_role",
                                   "sales_performance", "sales_summary_city", "sales_summary_city_at_order"])
def test_slices_do_not_change_the_rows(spark, sf001, monkeypatch, query):
    run = getattr(medallion_jobs, query, None) or getattr(scd_jobs, query)
    whole = run(spark, sf001)
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "xxhash64" not in plan(whole)
    monkeypatch.setattr(medallion_jobs, "frequent_keys", partial(frequent_keys, slice_rows=100))
    sliced = run(spark, sf001)
    assert "xxhash64" in plan(sliced)
    assert sorted(map(str, sliced.collect())) == sorted(map(str, whole.collect()))
