"""Plan checks: every job stays in JVM expressions and never forms all pairs."""

from __future__ import annotations

import inspect
import re

import pytest

from lakesmith.plans import bronze_jobs, medallion_jobs, scd_jobs, vault_jobs

# Jobs that run batch loops or full loads and return a stored table; their
# operators are checked below on hand-built rows instead.
STORED = {"scd2_all_batches", "scd2_interval_audit", "scd2_products_all_batches", "upsert_products_all_batches",
          "satellite_all_batches", "hub_incremental_load", "product_satellite_all_batches", "data_vault_load",
          "scd_framework_run", "medallion_run", "link_incremental_load"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]
UNPARTITIONED_WINDOW = re.compile(r"Window \[[^\n]*\], \[\], ")


def _jobs():
    for mod in (medallion_jobs, bronze_jobs, scd_jobs, vault_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_")
                    and name not in STORED):
                yield name, fn


def _check(name, df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)
    assert not UNPARTITIONED_WINDOW.search(plan), name


@pytest.mark.parametrize("name,job", sorted(_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_plan_shape(spark, sf001, name, job):
    _check(name, job(spark, sf001))


def test_batch_step_plans(spark, sf001):
    from pyspark.sql import functions as F

    from lakesmith.operators import scd, vault
    from lakesmith.plans.retail import CUSTOMER_ATTRS, RetailSources

    src = RetailSources(spark, sf001)
    history = scd.scd2_init(scd_jobs.customer_dim(src), F.current_timestamp())
    batch = scd_jobs.customer_batch(src, 2)
    _check("scd2 step", scd.scd2(history, batch, "customer_id", CUSTOMER_ATTRS, F.current_timestamp(), small=True))
    _check("scd2 step, shuffled", scd.scd2(history, batch, "customer_id", CUSTOMER_ATTRS, F.current_timestamp(),
                                           small=False))
    sat = vault_jobs.sat_customer_rows(src).withColumn("hash_diff", F.lit("x"))
    b = vault_jobs.customer_sat_batch(scd.prepare_batch(src.customer_updates(), "customer_id", CUSTOMER_ATTRS, 2,
                                                        hash_col=None), F.current_timestamp()).drop("customer_id")
    _check("satellite step", vault.satellite_changes(sat, b, "customer_hash_key", small=False))
    _check("replay", scd_jobs.customer_history_replay(src))
    _check("satellite replay", vault_jobs.customer_satellite_replay(src))
