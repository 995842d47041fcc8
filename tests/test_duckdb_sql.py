import os

import pytest

from starloom.plans import jobs, warehouse_jobs
from tests.duck import compare, duckdb_over, duckdb_sql

LOADS = {
    "load_dim_dist_center": warehouse_jobs.dim_dist_center_first_load,
    "load_dim_user": warehouse_jobs.dim_user_first_load,
    "load_dim_delivery_man": warehouse_jobs.dim_delivery_man_first_load,
    "load_dim_shop": warehouse_jobs.dim_shop_first_load,
    "load_dim_distributor_shop": warehouse_jobs.dim_distributor_shop_first_load,
    "load_fact_shop_order": warehouse_jobs.fact_shop_order_first_load,
    "load_fact_shop_transaction": warehouse_jobs.fact_shop_transaction_first_load,
    "payment_double_count": warehouse_jobs.payment_double_count,
    "warehouse_refresh": warehouse_jobs.refresh_empty_warehouse,
    "warehouse_rerun_noop": warehouse_jobs.rerun_refresh,
    "warehouse_reconciliation": warehouse_jobs.reconciliation,
    "warehouse_two_run_refresh": warehouse_jobs.two_run_refresh,
    "frozen_dimension_drift": warehouse_jobs.frozen_shop_drift,
    "incremental_key_gaps": warehouse_jobs.incremental_key_gaps,
    "dimension_drift_all": warehouse_jobs.dimension_drift_all,
    "load_dist_center_versions": warehouse_jobs.dist_center_versions,
}

SQL = duckdb_sql()


def _job(name):
    return LOADS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_duckdb_sql(spark, data_root, name, folder):
    source_dir = f"{data_root}/{folder}"
    if not os.path.isdir(source_dir):
        pytest.skip(f"{source_dir} missing")
    same_cols, got, want = compare(_job(name)(spark, source_dir), duckdb_over(source_dir), SQL[name])
    assert same_cols
    assert len(got) == len(want)
    assert got == want
