import glob

import pytest

from starloom.plans.refresh import refresh
from starloom.sources.jdbc import check_jdbc_columns
from starloom.sources.tables import read_sources
from starloom.sources.warehouse import ColumnMismatch, Warehouse


def test_jdbc_append_checks_names_before_writing(spark):
    df = spark.createDataFrame([(1, 2)], "shop_order_key bigint, shop_order_id bigint")
    check_jdbc_columns(df, ["SHOP_ORDER_ID", "SHOP_ORDER_KEY"], "FACT_SHOP_ORDER")
    with pytest.raises(ColumnMismatch):
        check_jdbc_columns(df, ["SHOP_ORDER_KEY", "SHOP_ORDERID"], "FACT_SHOP_ORDER")
    with pytest.raises(ColumnMismatch):
        check_jdbc_columns(df, ["SHOP_ORDER_KEY"], "FACT_SHOP_ORDER")


def test_small_increments_write_one_file_per_table(spark, sf01, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    refresh(read_sources(spark, sf01), wh)
    for table in ("dim_shop", "fact_shop_order", "fact_shop_transaction"):
        files = glob.glob(f"{wh.path(table)}/*.parquet")
        assert len(files) == 1, (table, files)
